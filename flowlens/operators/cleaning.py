"""Clean captured flows into complete, deduplicated rows for model training."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import (
    all_finite,
    content_hash,
    label_contains,
    plain_name,
    quoted,
)
from flowlens.schema import (
    ATTEMPT_LABELS,
    METADATA_COLUMNS,
    IDENTIFIERS,
    MODEL_COLUMNS,
    TARGET_COLUMNS,
)

_NON_FEATURE_COLUMNS = frozenset(
    (*IDENTIFIERS, *METADATA_COLUMNS, *TARGET_COLUMNS, *MODEL_COLUMNS)
)


def is_feature(column: str) -> bool:
    """Return True for any named column except identifiers, metadata, targets and model outputs."""
    return bool(column) and plain_name(column) not in _NON_FEATURE_COLUMNS


def feature_columns(flows: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return list(filter(is_feature, flows.columns))


def select_features(flows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, followed by the feature columns."""
    return flows.selectExpr(*map(quoted, [*keep, *feature_columns(flows)]))


def trim_column_names(flows: DataFrame) -> DataFrame:
    """Strip the whitespace that flow meters add around column names."""
    return flows.toDF(*(name.strip() for name in flows.columns))


def drop_duplicate_columns(flows: DataFrame) -> DataFrame:
    """Deduplicate columns by normalized name, keeping the first occurrence."""
    select_exprs = {}
    for position, name in enumerate(flows.columns):
        select_exprs.setdefault(plain_name(name), f"_{position} AS {quoted(name)}")
    positional_df = flows.toDF(
        *(f"_{position}" for position in range(len(flows.columns)))
    )
    return positional_df.selectExpr(*select_exprs.values())


def drop_identifiers(flows: DataFrame) -> DataFrame:
    """Drop the flow id, address and timestamp columns, if present."""
    return flows.drop(
        *(name for name in flows.columns if plain_name(name) in IDENTIFIERS)
    )


def replace_infinities_with_null(flows: DataFrame) -> DataFrame:
    """Replace infinite values, which occur in the rates of zero-duration flows, with null."""
    return flows.withColumns(
        {
            name: F.expr(
                f"if(abs({quoted(name)}) = double('inf'), NULL, {quoted(name)})"
            )
            for name, dtype in flows.dtypes
            if dtype in ("float", "double")
        }
    )


def is_complete(flows: DataFrame) -> Column:
    """Return a predicate that is true for flows with a label and only finite features."""
    return all_finite(flows, feature_columns(flows)) & F.col("label").isNotNull()


def drop_incomplete_rows(flows: DataFrame) -> DataFrame:
    """Drop flows without a label or with a null, NaN or infinite feature."""
    return flows.where(is_complete(flows))


def exclude_labels(
    flows: DataFrame, excluded: Iterable[str] = ATTEMPT_LABELS
) -> DataFrame:
    """Drop flows whose label contains an excluded substring. Unlabelled flows are kept."""
    return flows.where(F.col("label").isNull() | ~label_contains(excluded))


def filter_usable_flows(
    flows: DataFrame, excluded: Iterable[str] = ATTEMPT_LABELS
) -> DataFrame:
    """Drop incomplete flows and excluded labels (failed attempts by default). Keep identifiers and duplicates."""
    return exclude_labels(drop_incomplete_rows(flows), excluded)


def deduplicate(flows: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the smallest ``row_id`` if that column exists.

    Partial aggregation collapses duplicates before the shuffle, so heavily duplicated rows cause no skew.
    """
    if "row_id" not in flows.columns:
        return flows.distinct()
    content_columns = [quoted(name) for name in flows.columns if name != "row_id"]
    deduplicated_df = flows.groupBy(*content_columns).agg(
        F.min("row_id").alias("row_id")
    )
    return deduplicated_df.selectExpr(*map(quoted, flows.columns))


def clean_flows(
    flows: DataFrame, excluded: Iterable[str] = ATTEMPT_LABELS
) -> DataFrame:
    """Apply all cleaning steps in one scan and one shuffle, deduplicating across source files."""
    return deduplicate(
        filter_usable_flows(drop_identifiers(flows).drop("file_name"), excluded)
    )


def with_row_id(flows: DataFrame) -> DataFrame:
    """Add a content hash as ``row_id`` to deduplicated flows if the column is missing.

    The id makes splitting and ordering deterministic, regardless of the source files.
    """
    if "row_id" in flows.columns:
        return flows
    return flows.select(
        content_hash([*feature_columns(flows), "label"]).alias("row_id"), "*"
    )
