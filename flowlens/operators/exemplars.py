"""Previews, working samples and example flows. "First" always means smallest ``row_id``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.cleaning import clean_flows
from flowlens.operators.joins import join_lookup
from flowlens.operators.ordered import (
    top_n_per_group,
    add_row_numbers,
    approx_quantiles,
)
from flowlens.operators.splits import filter_classes
from flowlens.schema import HELDOUT_CLASSES
from flowlens.sources.storage import pin

WORKING_SAMPLE_SIZE = 100_000
_PREFIX_FRACTIONS = [2.0**-exponent for exponent in range(14, 0, -1)]


def head_rows(flows: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows as a preview."""
    return flows.orderBy("row_id").limit(count)


def take_working_sample(flows: DataFrame, size: int = WORKING_SAMPLE_SIZE) -> DataFrame:
    """Return the first ``size`` cleaned flows, numbered from 0 in ``sample_no``.

    Deduplication keeps the earliest copy of a flow, so later rows cannot change the sample. Progressively
    longer prefixes are cleaned until one yields enough flows, falling back to the whole table.
    """
    sketch = approx_quantiles(flows, [], ["row_id"], _PREFIX_FRACTIONS).first()
    prefixes = [
        flows.where(F.col("row_id") <= F.lit(last_id).try_cast("bigint"))
        for fraction, last_id in zip(
            _PREFIX_FRACTIONS, sketch.quantiles[0] if sketch else []
        )
        if fraction * sketch.n >= 1.25 * size
    ]
    for prefix in prefixes:
        cleaned = pin(clean_flows(prefix))
        if cleaned.count() >= size:
            break
    else:
        cleaned = clean_flows(flows)
    return add_row_numbers(cleaned, [], "row_id", "sample_no").where(
        F.col("sample_no") < size
    )


def _is_correct() -> Column:
    return F.col("prediction") == F.col("gt")


def first_row_per_class(flows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first row of each true class."""
    labeled = flows.where(F.col("gt").isNotNull())
    return top_n_per_group(labeled, [*group_cols, "gt"], ["row_id"], 1, "_rank").drop(
        "_rank"
    )


def first_correct_per_class(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first correctly predicted row of each class that has one."""
    return first_row_per_class(scored.where(_is_correct()), group_cols)


def class_exemplars(
    scored: DataFrame,
    classes: Iterable[int] = HELDOUT_CLASSES,
    group_cols: Sequence[str] = (),
    must_be_correct: Column | bool = True,
) -> DataFrame:
    """Select one example to explain per requested class, omitting classes without a candidate."""
    candidates = filter_classes(scored, classes).where(
        _is_correct() | ~F.lit(must_be_correct)
    )
    return first_row_per_class(candidates, group_cols)


def first_correct_positions(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each class's first row, its first correct row, and the number of rows preceding the latter.

    Duplicate rows count once. To avoid sorting the input, rows are bucketed against a small array of
    their group's first-correct row IDs. Only rows before the last of these boundaries are counted.
    """
    first_rows = pin(
        scored.where(F.col("gt").isNotNull())
        .groupBy(*group_cols, "gt")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min_by("prediction", "row_id").cast("int").alias("first_prediction"),
            F.min(F.when(_is_correct(), F.col("row_id"))).alias("first_correct_row_id"),
        )
    )
    boundaries = pin(
        first_rows.groupBy(*group_cols).agg(
            F.sort_array(F.collect_set("first_correct_row_id")).alias("marks")
        )
    )
    next_boundary = F.get(
        F.filter("marks", lambda boundary: boundary > F.col("row_id")), 0
    )
    bucket_counts = (
        join_lookup(scored, boundaries, group_cols)
        .where(F.col("row_id") < F.array_max("marks"))
        .select(*scored.columns, next_boundary.alias("first_correct_row_id"))
        .distinct()
        .groupBy(*group_cols, "first_correct_row_id")
        .agg(F.count("*").alias("n"))
    )
    preceding_count = F.zeroifnull(
        F.sum("n").over(Window.partitionBy(*group_cols).orderBy("first_correct_row_id"))
    )
    return (
        first_rows.unionByName(bucket_counts, allowMissingColumns=True)
        .withColumn(
            "first_correct_position",
            F.when(F.col("first_correct_row_id").isNotNull(), preceding_count),
        )
        .where(F.col("gt").isNotNull())
        .drop("n")
    )
