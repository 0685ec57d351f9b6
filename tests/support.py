"""Test helpers for running DuckDB queries, inspecting Spark execution and comparing results."""

import math
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table_name)
        return pa.table(connection.sql(sql).arrow())


def to_records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the DataFrame and return (records written, uncompressed bytes) for each shuffle in its plan."""

    def walk_plan(node) -> list[tuple[int, int]]:
        if node.nodeName().endswith("QueryStage"):
            return walk_plan(node.plan())
        children = node.children()
        get_metric = node.metrics().apply
        shuffle_metrics = [
            entry
            for i in range(children.size())
            for entry in walk_plan(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            shuffle_metrics.append(
                (
                    get_metric("shuffleRecordsWritten").value(),
                    get_metric("dataSize").value(),
                )
            )
        return shuffle_metrics

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan().executedPlan())


def count_spark_jobs(spark, action: Callable) -> int:
    """Run an action and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def executor_losses(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    The interval between losses grows exponentially so that jobs can eventually finish.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> int:
        num_failures = 0
        while not stop_event.wait(0.3 * 1.1**num_failures):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            num_failures += 1
        return num_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and comparing floats within `tolerance`."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual, expected = (
        sorted(to_records(table), key=_row_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ between {actual_row} and {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _row_sort_key(row: dict) -> tuple:
    """Return a sort key that compares exact values before floats, so that rounding errors cannot reorder rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (float, int)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
