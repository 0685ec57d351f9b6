"""Append and upsert tables with atomic, exactly-once batch commits.

Each write goes to a new subfolder (a part) and becomes visible only once its empty commit marker exists.
A job that fails mid-write leaves the committed data readable. A table supports one writer at a time.
"""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowlens.functions.values import quoted
from flowlens.session import empty_table
from flowlens.sources.storage import Location

# An append table compacts this many parts of the same size tier into one larger part.
_PARTS_PER_COMPACTION = 32
# Superseded parts are retained for this many more batches, so that in-flight readers can finish.
_GRACE_BATCHES = 100


class Commit(NamedTuple):
    """A committed write, covering all versions from ``since`` through ``version``."""

    version: int
    since: int
    batch: str
    folder: Location


class _BatchStore:
    def __init__(self, folder: Location, schema: str | StructType):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._markers = folder / "_commits"
        self._attempts = folder / "_attempts"
        self._batches: dict[str, int] = {}
        self._current: list[Commit] = []
        self._listed = False
        self._own: set[int] = set()
        self._retired: deque[tuple[int, Commit]] = deque()
        self._lock = threading.RLock()

    def applied(self) -> list[str]:
        """Return the ids of the committed batches, in commit order."""
        self.current()
        return list(self._batches)

    def has(self, batch_id: str | int) -> bool:
        self.current()
        return str(batch_id) in self._batches

    def current(self) -> list[Commit]:
        """Return the commits that make up the current snapshot.

        The commit log is listed once, and refreshed only if another writer has attempted the next version.
        """
        with self._lock:
            if not self._listed or (self._attempts / str(len(self._batches))).exists():
                for commit in self._history()[len(self._batches) :]:
                    self._note(commit)
                self._listed = True
            return list(self._current)

    def superseded(self) -> list[str]:
        """Return the paths of parts that new readers no longer need, including those of aborted writes.

        A writer deletes its own superseded parts. Those left by earlier writers need external clean-up.
        """
        active_paths = {commit.folder.path for commit in self.current()}
        parts = (name for name in self.folder.subfolders() if not name.startswith("_"))
        candidates = (
            (self.folder / name).path
            for name in parts
            if int(name.split("-")[0]) < len(self._batches)
        )
        return [path for path in candidates if path not in active_paths]

    def _history(self) -> list[Commit]:
        commits = []
        for name in self._markers.children():
            version, start_version, _, batch_id = name.split("-", 3)
            commits.append(
                Commit(
                    int(version),
                    int(start_version),
                    unquote(batch_id),
                    self.folder / name,
                )
            )
        return commits

    def _note(self, commit: Commit) -> None:
        while self._current and self._current[-1].version >= commit.since:
            superseded_commit = self._current.pop()
            if superseded_commit.version in self._own:
                self._retired.append((commit.version, superseded_commit))
        self._current.append(commit)
        self._batches[commit.batch] = commit.version

    def _fold_start(self, parts_per_compaction: int) -> int:
        """Return the first version that the next commit covers under size-tiered compaction."""
        num_batches, span = len(self._batches) + 1, 1
        while num_batches % (span * parts_per_compaction) == 0:
            span *= parts_per_compaction
        return num_batches - span

    def _commit(self, start_version: int, batch_id: str | int, df: DataFrame) -> None:
        version = len(self._batches)
        name = f"{version:010d}-{start_version}-{uuid.uuid4().hex[:12]}-{quote(str(batch_id), safe='')}"
        df.write.parquet((self.folder / name).path)
        with self._lock:
            (self._attempts / str(version)).make_folder()
            (self._markers / name).create()
            self._own.add(version)
            self._note(
                Commit(version, start_version, str(batch_id), self.folder / name)
            )
        while self._retired and self._retired[0][0] + _GRACE_BATCHES <= version:
            self._retired.popleft()[1].folder.delete()

    def _scan(self, schema: StructType, start_version: int = 0) -> DataFrame:
        part_paths = [
            commit.folder.literal
            for commit in self.current()
            if commit.version >= start_version
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*part_paths)
            if part_paths
            else empty_table(spark, schema)
        )


class AppendTable(_BatchStore):
    """An append-only table that commits each batch id exactly once.

    Appends periodically compact earlier parts, so the number of parts to read grows logarithmically.
    """

    def append(self, batch_id: str | int, df: DataFrame) -> bool:
        """Append a batch unless it is already committed. Return whether it was written.

        Columns are matched by name: extra columns are dropped and missing ones are filled with null.
        """
        if self.has(batch_id):
            return False
        start_version = self._fold_start(_PARTS_PER_COMPACTION)
        df = df.to(self.schema)
        if start_version < len(self._batches):
            df = df.union(self._scan(self.schema, start_version))
        self._commit(start_version, batch_id, df)
        return True

    def read(self) -> DataFrame:
        return self._scan(self.schema)


class UpsertTable(_BatchStore):
    """A table with one row per key that upserts each batch id exactly once.

    ``merge`` maps a column to the aggregate (sum, min or max) that combines its existing and new
    values. All other columns take the value from the latest batch.

    Rewriting the whole table for every batch would get slower as it grows. Instead, size-tiered
    compaction merges each batch with only the most recent parts. After ``n`` batches a row has been
    rewritten at most ``log2(n)`` times, and readers merge at most as many parts.
    """

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.merge = merge or {}
        self._stored_schema = StructType(
            [*self.schema.fields, StructField("_version", LongType())]
        )

    def upsert(
        self, batch_id: str | int, df: DataFrame, parts_per_compaction: int = 2
    ) -> bool:
        """Upsert a batch unless it is already committed. Return whether it was written.

        A higher ``parts_per_compaction`` reduces write amplification, but readers must merge more parts.
        This is worthwhile when batches share few keys, since compaction then eliminates few rows.
        """
        if parts_per_compaction < 2:
            raise ValueError("a fold takes at least two parts")
        if self.has(batch_id):
            return False
        version = len(self._batches)
        start_version = self._fold_start(parts_per_compaction)
        updates_df = df.withColumn("_version", F.lit(version)).to(self._stored_schema)
        self._commit(
            start_version,
            batch_id,
            self._by_key(
                updates_df.unionByName(self._scan(self._stored_schema, start_version))
            ),
        )
        return True

    def read(self) -> DataFrame:
        with self._lock:
            stored_df = self._scan(self._stored_schema)
            num_parts = len(self._current)
        return (self._by_key(stored_df) if num_parts > 1 else stored_df).drop(
            "_version"
        )

    def most_keys(self) -> int:
        """Return an upper bound on the number of distinct keys, using only the files' row counts."""
        return self._scan(self._stored_schema).count()

    def _by_key(self, df: DataFrame) -> DataFrame:
        agg_funcs = {**self.merge, "_version": F.max}
        agg_exprs = [
            agg_funcs.get(name, lambda column: F.max_by(column, "_version"))(
                quoted(name)
            ).alias(name)
            for name in self._stored_schema.names
            if name not in self.keys
        ]
        return (
            df.groupBy(*map(quoted, self.keys)).agg(*agg_exprs).to(self._stored_schema)
        )
