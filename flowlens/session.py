"""SparkSession configuration and session-level helpers."""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Config keys for the size limits that a session may override, and their defaults.
LOOKUP_BYTES = "spark.flowlens.lookupBytes"
FOREST_BYTES = "spark.flowlens.forestBytes"
ROWS_PER_TASK = "spark.flowlens.rowsPerTask"
MAX_CLASSES = "spark.flowlens.maxClasses"
_DEFAULT_LIMITS = {
    LOOKUP_BYTES: 32 << 20,
    FOREST_BYTES: 128 << 20,
    ROWS_PER_TASK: 250_000,
    MAX_CLASSES: 1000,
}

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config. All jobs also work with a caller's own session."""
    # Under spark-submit the JVM is already running, so its driver memory can no longer be changed.
    memory_config = (
        {} if "PYSPARK_GATEWAY_PORT" in os.environ else {"spark.driver.memory": "4g"}
    )
    config = {**_RECOMMENDED_CONFIG, **memory_config, **(overrides or {})}
    return SparkSession.builder.appName("flowlens").config(map=config).getOrCreate()


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the size limit configured for ``key``, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it starts no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any query plan."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).where(F.lit(False))


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, parallelism: int = 8
) -> list:
    """Apply ``func`` to each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    return map_concurrently(spark, lambda job: job(), jobs)
