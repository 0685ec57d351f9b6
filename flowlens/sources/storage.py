"""File system access, checkpointing and staging on storage shared across the cluster."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()


class Location:
    """A path on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded file URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def named(self, name: str) -> "Location":
        """Return the child for a name from user input or data, escaped to a single path segment."""
        return self / re.sub(r"^\.", "%2E", quote(name, safe=""))

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so that Spark's readers don't expand them."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        fs, path = self._on_hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._on_hadoop
        return fs.exists(path)

    def size(self) -> int:
        fs, path = self._on_hadoop
        return fs.getFileStatus(path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        fs, path = self._on_hadoop
        if not fs.exists(path):
            return []
        # Format the paths as {a,b} in the JVM, which takes one Py4J call instead of several per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return (
            sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])
            if joined_paths
            else []
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        fs, path = self._on_hadoop
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        fs, path = self._on_hadoop
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        fs, path = self._on_hadoop
        fs.mkdirs(target._on_hadoop[1].getParent())
        if target.exists() or not fs.rename(path, target._on_hadoop[1]):
            raise OSError(f"cannot move {self} to {target}")

    def delete(self) -> None:
        """Recursively delete a file or folder. Use only on paths that the running job created."""
        fs, path = self._on_hadoop
        fs.delete(path, True)

    def create(self, text: str = "") -> None:
        """Create a small text file. An existing file is never overwritten."""
        fs, path = self._on_hadoop
        if fs.exists(path):
            raise FileExistsError(self.path)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self._on_hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _on_hadoop(self) -> tuple:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flowlens-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder for intermediate results: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it gets a folder that lasts for the process.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = _get_process_temp_dir().name
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return Location(spark, folder)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused path in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Prefer this to :func:`pin` for wide tables that are read repeatedly."""
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage_as_parquet`, but delete the files on exit. Materialise any results needed afterwards."""
    folder = new_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.delete()


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)
