"""Task-side resources: models cached per worker, and output file locations."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

from flowlens.llm.ragged import CHUNK_BYTES
from flowlens.sources.storage import Location

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerLocalBroadcast:
    """Broadcasts factory arguments so each Python worker builds an object once and reuses it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``CHUNK_BYTES``, unless the session already sets a limit.

    By default a batch holds up to 64 MiB and is copied several times outside the executor heap.
    The setting is not restored afterwards, because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder with {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / default_name).read_bytes()


def prepare_output_dir(output_dir: Location) -> str:
    """Create the output directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if output_dir.children():
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir.make_folder()
    return output_dir.uri


def part_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is the same across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"
