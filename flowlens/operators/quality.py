"""Data quality reports on the rows that cleaning drops and the issues that remain afterwards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.values import (
    content_id_columns,
    is_attempted_attack,
    quoted,
    sum_where,
    string_array_literal,
    to_nine_decimals,
)
from flowlens.operators.cleaning import (
    clean_flows,
    feature_columns,
    is_complete,
    filter_usable_flows,
)
from flowlens.operators.labels import encode_labels, build_label_dictionary
from flowlens.operators.statistics import fill_missing_features
from flowlens.schema import TEST, TRAIN
from flowlens.sources.storage import pin


def cleaning_funnel(flows: DataFrame) -> DataFrame:
    """Return each label's class id, the flow count dropped by each cleaning step, and the count kept."""
    complete = is_complete(flows)
    raw_counts = (
        flows.groupBy("label", complete.alias("complete"))
        .agg(F.count("*").alias("raw_rows"))
        .withColumn("attempt", is_attempted_attack())
    )
    clean_counts = (
        clean_flows(flows.drop("row_id"))
        .groupBy("label")
        .agg(F.count("*").alias("kept"))
    )
    counts = pin(
        raw_counts.unionByName(clean_counts, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            sum_where(~F.col("complete"), "raw_rows").alias("incomplete"),
            sum_where(F.col("complete") & F.col("attempt"), "raw_rows").alias(
                "attempted"
            ),
            F.zeroifnull(F.sum("kept")).alias("kept"),
        )
    )
    has_clean_rows = F.col("kept") > 0
    return encode_labels(
        counts, build_label_dictionary(counts.where(has_clean_rows))
    ).select(
        "label",
        "raw_rows",
        "incomplete",
        "attempted",
        F.expr("raw_rows - incomplete - attempted - kept").alias("duplicates"),
        "kept",
        "gt",
        (has_clean_rows & F.col("label").rlike("(?i)attempted")).alias(
            "surviving_attempt"
        ),
    )


def profile_invalid_values(flows: DataFrame) -> DataFrame:
    """Count each feature's null, NaN, infinite and negative values, and the rows only it invalidates."""
    features = feature_columns(flows)
    # Encode each row as a string with one status code per feature. Few distinct strings occur, so count those.
    float_cases = "WHEN isnan({0}) THEN 'n' WHEN {0} = double('inf') THEN 'p' WHEN {0} = double('-inf') THEN 'm'"
    status_exprs = (
        f"CASE WHEN {quoted(name)} IS NULL THEN 'u'"
        f" {float_cases.format(quoted(name)) if dtype in ('float', 'double') else ''}"
        f" WHEN {quoted(name)} < 0 THEN '-' ELSE '+' END"
        for name, dtype in flows.dtypes
        if name in features
    )
    status = F.col("letter")
    is_finite = status.isin("-", "+")
    counts = (
        flows.groupBy(F.expr(f"concat({', '.join(status_exprs)})").alias("word"))
        .agg(F.count("*").alias("n"))
        .withColumn("spoilers", F.length(F.translate("word", "-+", "")))
        .select(
            "n",
            "spoilers",
            F.posexplode(F.split("word", "")).alias("position", "letter"),
        )
        .groupBy("position")
        .agg(
            sum_where(status == "u", "n").alias("nulls"),
            sum_where(status == "n", "n").alias("nans"),
            sum_where(status == "p", "n").alias("plus_infinite"),
            sum_where(status == "m", "n").alias("minus_infinite"),
            sum_where(is_finite, "n").alias("finite"),
            sum_where(status == "-", "n").alias("negative"),
            sum_where(~is_finite & (F.col("spoilers") == 1), "n").alias("sole_cause"),
        )
    )
    return fill_missing_features(counts, features).fillna(0)


def find_duplicate_groups(flows: DataFrame) -> DataFrame:
    """Return each group of duplicate flows with its number of distinct flow ids and source IPs.

    Scans the flows once and shuffles a 128-bit content id instead of the feature columns.
    """
    content_ids = content_id_columns(feature_columns(flows))
    return (
        filter_usable_flows(flows)
        .withColumns(content_ids)
        .groupBy(*content_ids, "label")
        .agg(
            F.min("row_id").alias("row_id"),
            F.count("*").alias("copies"),
            F.count_distinct("flow_id").alias("flow_ids"),
            F.count_distinct("src_ip").alias("sources"),
            F.min("flow_time").alias("first_time"),
            F.max("flow_time").alias("last_time"),
        )
        .where("copies > 1")
        .select(
            "row_id",
            "label",
            "copies",
            "flow_ids",
            "sources",
            "first_time",
            "last_time",
        )
    )


def find_conflicting_labels(flows: DataFrame) -> DataFrame:
    """Return the clean flows whose feature values also appear with a different label."""
    content_ids = content_id_columns(feature_columns(flows))
    content_window = Window.partitionBy(*content_ids)
    return (
        filter_usable_flows(flows)
        .withColumns(content_ids)
        .groupBy(*content_ids, "label")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select(
            "row_id",
            "label",
            F.min("row_id").over(content_window).alias("group_row_id"),
            F.count("*").over(content_window).cast("int").alias("n_labels"),
            "copies",
        )
        .where("n_labels > 1")
    )


def measure_label_leakage(flows: DataFrame) -> DataFrame:
    """Measure how well each identifier or port column predicts the label on its own."""
    candidates = {
        "flow_id": "flow_id",
        "src_ip": "src_ip",
        "dst_ip": "dst_ip",
        "flow_hour": "unix_date(date(flow_time)) * 24L + hour(flow_time)",
        "src_port": "src_port",
        "dst_port": "dst_port",
    }
    # Append a constant column: it carries no information, so its metrics are the baseline for the others.
    values = F.expr(
        f"array({', '.join(f'string({expr})' for expr in candidates.values())}, '')"
    )
    column_stats = (
        filter_usable_flows(flows)
        .select("label", F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("position", "value")
        .agg(
            F.sum("n").alias("rows"),
            F.max("n").alias("commonest"),
            F.count("*").alias("labels"),
            F.expr("sum(n) * log2(sum(n)) - sum(n * log2(n))").alias("bits"),
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(F.col("labels") == 1).alias("pure_values"),
            F.expr("sum(commonest) / sum(rows)").alias("lookup_accuracy"),
            F.expr("sum(bits) / sum(rows)").alias("entropy_left"),
        )
    )
    return (
        column_stats.agg(
            F.sort_array(F.collect_list(F.struct(*column_stats.columns))).alias(
                "figures"
            )
        )
        .selectExpr(
            f"figures[{len(candidates)}] AS baseline",
            f"inline(slice(figures, 1, {len(candidates)}))",
        )
        .select(
            string_array_literal(candidates)[F.col("position")].alias("column_name"),
            "n_values",
            "pure_values",
            "lookup_accuracy",
            F.col("baseline.lookup_accuracy").alias("baseline_accuracy"),
            to_nine_decimals(F.expr("baseline.entropy_left - entropy_left")).alias(
                "information_bits"
            ),
        )
    )


def measure_split_overlap(
    flows: DataFrame, ignored_features: Sequence[str] = ("src_port",)
) -> DataFrame:
    """Count, per label, the test flows that match a training flow on all but the ignored features.

    Deduplication keeps flows that differ only in their random source port. A forest can memorize
    these near-duplicates, which inflates the metrics of a random split.
    """
    key_columns = [
        quoted(name) for name in feature_columns(flows) if name not in ignored_features
    ]
    return (
        flows.groupBy(*key_columns, "label")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in (TRAIN, TEST)))
        .groupBy("label")
        .agg(
            F.sum(TRAIN).alias("n_train"),
            F.sum(TEST).alias("n_test"),
            sum_where(F.col(TRAIN) > 0, TEST).alias("twins"),
        )
        .withColumn("twin_share", F.try_divide("twins", "n_test"))
    )
