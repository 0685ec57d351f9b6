"""Exact order statistics for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions.values import feature_array, number_array, quoted
from flowlens.operators.joins import join_lookup
from flowlens.sources.storage import pin

SLICE = "_slice"

# A KLL sketch of this size has a rank error of about 0.03%; the margin is over ten times that.
_SKETCH_SIZE = 4096
_BRACKET_MARGIN = 0.004
_TASKS_PER_MERGE = 1000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition rows into consecutive, task-sized slices for :func:`running_sums`.

    ``order_col`` must be unique within a group. Range boundaries come from a sample, so the
    result is materialized to ensure that later reads and retries see the same slices.
    """
    partitioned = df.repartitionByRange(*group_cols, order_col)
    return pin(partitioned.withColumn(SLICE, F.spark_partition_id()))


def running_sums(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<name>_so_far`` and ``<name>_total`` per group for each of ``sum_cols``.

    Each slice is summed by one task and then offset by the totals of the preceding slices.
    Group columns must not be null.
    """
    num_slices = sliced.rdd.getNumPartitions()
    if num_slices <= 1:
        totals = {
            f"{name}_total": F.sum(name).over(_group_window(group_cols))
            for name in sum_cols
        }
        return running_sums_within_slices(
            sliced.coalesce(1), group_cols, order_col, sum_cols
        ).withColumns(totals)
    slice_sums = running_sums_within_slices(
        sliced.repartitionById(num_slices, SLICE), group_cols, order_col, sum_cols
    )
    return add_slice_offsets(slice_sums, sliced, group_cols, sum_cols)


def running_sums_within_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add running sums ``<name>_so_far`` that reset at the start of every slice."""
    window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in sum_cols}
    )


def add_slice_offsets(
    slice_sums: DataFrame,
    sliced: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Extend :func:`running_sums_within_slices` across slices, using totals from the materialized ``sliced``."""
    keys = [*group_cols, SLICE]
    group_window = _group_window(group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    return (
        join_lookup(slice_sums, pin(offsets), keys)
        .withColumns(
            {
                f"{name}_so_far": F.expr(f"{name}_before + {name}_so_far")
                for name in sum_cols
            }
        )
        .drop(*(f"{name}_before" for name in sum_cols))
    )


def _group_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(group_cols or [F.lit(0)]))


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 0, ordered by a column that is unique within the group."""
    sliced = slice_by_range(df, group_cols, order_col).withColumn("_one", F.lit(1))
    running_counts = running_sums(sliced, group_cols, order_col, ["_one"])
    return running_counts.select(
        *map(quoted, df.columns), (F.col("_one_so_far") - 1).alias(output_col)
    )


def group_by_task_batch(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Group for the first stage of a two-stage sketch merge, so that no single task merges every sketch."""
    batch_id = F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    return df.withColumn("_task_batch", batch_id).groupBy(*group_cols, "_task_batch")


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute each group's row count ``n`` and, per column, approximate ``quantiles`` at ``probabilities``.

    The columns must not be null. Empty input returns no rows, even without group columns.
    """
    partial_sketches = [
        F.expr(
            f"kll_sketch_agg_double(double({quoted(name)}), {_SKETCH_SIZE}) AS sketch{i}"
        )
        for i, name in enumerate(columns)
    ]
    merge_sql = ", ".join(
        f"kll_merge_agg_double(sketch{i})" for i in range(len(columns))
    )
    ranks = number_array(probabilities)
    quantiles = F.transform(
        "sketches", lambda sketch: F.kll_sketch_get_quantile_double(sketch, ranks)
    )
    return (
        group_by_task_batch(df, group_cols)
        .agg(F.count("*").alias("n"), *partial_sketches)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), F.expr(f"array({merge_sql})").alias("sketches"))
        .where("n > 0")
        .select(*group_cols, "n", quantiles.alias("quantiles"))
    )


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], parts: int
) -> DataFrame:
    """Compute the exact ``cuts`` between ``parts`` equal-frequency bins, per group and column ``position``.

    Cut ``j`` of ``n`` values is the value at 1-based rank ``ceil(j * n / parts)``. A sketch first
    brackets each cut. Values outside the brackets are then clamped to a bracket edge, which leaves
    the cuts unchanged and lets partial aggregation combine nearly all rows before the shuffle.
    """
    cut_numbers = range(1, parts)
    probabilities = [
        min(1.0, max(0.0, j / parts + margin))
        for j in cut_numbers
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    estimates = approx_quantiles(df, group_cols, columns, probabilities)
    brackets = pin(estimates.select(*group_cols, F.col("quantiles").alias("edges")))

    when_clauses = " ".join(
        f"WHEN value <= edges[position][{low + 1}] THEN greatest(value, edges[position][{low}])"
        for low in range(0, len(probabilities), 2)
    )
    clamped_value = F.expr(
        f"CASE {when_clauses} ELSE edges[position][{len(probabilities) - 1}] END"
    )
    keys = [*group_cols, "position"]
    counts = (
        join_lookup(df, brackets, group_cols)
        .select(
            *group_cols,
            "edges",
            F.posexplode(feature_array(columns)).alias("position", "value"),
        )
        .groupBy(*keys, clamped_value.alias("value"))
        .agg(F.count("*").alias("n"))
    )
    running_counts = running_sums(
        slice_by_range(counts, keys, "value"), keys, "value", ["n"]
    )
    cuts_sql = ", ".join(
        f"min(if(n_so_far * {parts} >= n_total * {j}, value, NULL))"
        for j in cut_numbers
    )
    return running_counts.groupBy(*keys).agg(F.expr(f"array({cuts_sql})").alias("cuts"))


def with_count_below(
    df: DataFrame, output_col: str, cuts_sql: str, value_sql: str, max_cuts: int
) -> DataFrame:
    """Add the number of entries in the sorted array ``cuts_sql`` below ``value_sql``, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        step = 1 << bit
        step_sql = f"if(get({cuts_sql}, {output_col} + {step - 1}) < {value_sql}, {output_col} + {step}, {output_col})"
        df = df.withColumn(output_col, F.expr(step_sql))
    return df
