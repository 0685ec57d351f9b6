"""Generate and aggregate alerts for analysts. An alert is any flow predicted as an attack."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.values import is_attempted_attack, string_array_literal
from flowlens.operators.cleaning import filter_usable_flows
from flowlens.operators.forests import Forest
from flowlens.operators.joins import join_lookup
from flowlens.operators.scoring import score_flows
from flowlens.schema import (
    ATTEMPT_SUFFIX,
    ATTEMPTED_ATTACKS,
    BENIGN_CLASS,
    BENIGN_LABEL,
)
from flowlens.session import local_table
from flowlens.sources.storage import pin

EPISODE_GAP = timedelta(minutes=10)
ALERT_WINDOW = timedelta(minutes=15)


def is_alert() -> Column:
    return F.col("prediction") > BENIGN_CLASS


def generate_alerts(flows: DataFrame, forest: Forest) -> DataFrame:
    """Score flows and return those that the forest classifies as attacks."""
    return score_flows(flows, forest).where(is_alert())


def _filter_with_source_and_time(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("src_ip").isNotNull() & F.col("flow_time").isNotNull())


def _time_window(duration: timedelta) -> Column:
    return F.window(
        "flow_time", f"{duration // timedelta(microseconds=1)} microseconds"
    )


def alert_windows(
    flows: DataFrame, forest: Forest, duration: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Count scored flows and alerts per source IP and tumbling window, including windows with no alerts."""
    return (
        score_flows(_filter_with_source_and_time(flows), forest)
        .withColumn("window_start", _time_window(duration)["start"])
        .groupBy("window_start", "src_ip")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(is_alert()).alias("alerts"),
            F.max(F.when(is_alert(), F.col("confidence"))).alias("max_confidence"),
        )
    )


def alert_episodes(
    flows: DataFrame, forest: Forest, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each source's alerts into episodes, split by inactivity longer than ``gap``.

    An episode boundary cannot fall inside a time slot of length ``gap``, so alerts are pre-aggregated
    to one row per source and slot. Only those rows are sorted, which avoids skew from busy sources.
    """
    slot_keys = ["src_ip", "slot"]
    episode_keys = ["src_ip", "started_at", "ended_at"]
    alerts = pin(
        generate_alerts(_filter_with_source_and_time(flows), forest).select(
            "src_ip",
            _time_window(gap)["start"].alias("slot"),
            "flow_time",
            "dst_ip",
            "dst_port",
            "prediction",
        )
    )
    source_window = Window.partitionBy("src_ip").orderBy("slot")
    is_new_episode = F.col("first_time") > F.lag("last_time").over(
        source_window
    ) + F.lit(gap)
    episode_window = Window.partitionBy("src_ip", "episode_no")
    slots = (
        alerts.groupBy(*slot_keys)
        .agg(
            F.min("flow_time").alias("first_time"),
            F.max("flow_time").alias("last_time"),
        )
        .withColumn("after_silence", is_new_episode)
        .withColumn("episode_no", F.count_if("after_silence").over(source_window))
        .select(
            *slot_keys,
            F.min("first_time").over(episode_window).alias("started_at"),
            F.max("last_time").over(episode_window).alias("ended_at"),
        )
    )
    dimensions = ["dst_ip", "dst_port", "prediction"]
    class_count = F.when(F.col("prediction").isNotNull(), F.col("n"))
    top_class = F.max(
        F.struct(class_count.alias("votes"), (-F.col("prediction")).alias("smallest"))
    )
    episodes = (
        join_lookup(alerts, pin(slots), slot_keys)
        .groupingSets(
            [[*episode_keys, dimension] for dimension in dimensions],
            *episode_keys,
            *dimensions,
        )
        .agg(F.count("*").alias("n"))
        .groupBy(*episode_keys)
        .agg(
            F.sum(class_count).alias("alerts"),
            F.count("dst_ip").alias("targets"),
            F.count("dst_port").alias("ports"),
            (-top_class["smallest"]).alias("main_class"),
        )
    )
    main_label = string_array_literal(forest.card.class_labels)[F.col("main_class")]
    return episodes.withColumn("main_label", main_label).drop("main_class")


def detection_delays(flows: DataFrame, forest: Forest) -> DataFrame:
    """Compute the delay from first flow to first alert per source, attack label and day.

    A single alert is enough to detect an attack, so this can differ greatly from per-flow recall.
    """
    attacks = _filter_with_source_and_time(filter_usable_flows(flows)).where(
        F.col("label") != BENIGN_LABEL
    )
    delay = F.expr("(first_alert_at - started_at)::decimal(24, 6)::double")
    return (
        score_flows(attacks, forest)
        .groupBy("src_ip", "label", F.col("flow_time").cast("date").alias("flow_day"))
        .agg(
            F.count("*").alias("flows"),
            F.count_if(is_alert()).alias("alerts"),
            F.min("flow_time").alias("started_at"),
            F.min(F.when(is_alert(), F.col("flow_time"))).alias("first_alert_at"),
        )
        .withColumn("delay_seconds", delay)
    )


def attempted_attack_alerts(flows: DataFrame, forest: Forest) -> DataFrame:
    """Count alerts and correctly predicted labels for each type of failed attack attempt."""
    counts = (
        score_flows(flows.where(is_attempted_attack()), forest)
        .withColumn("attack", F.explode(string_array_literal(ATTEMPTED_ATTACKS)))
        .where(F.col("label").contains(F.concat("attack", F.lit(ATTEMPT_SUFFIX))))
        .groupBy("attack")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(is_alert()).alias("alerts"),
            F.count_if(F.col("predicted_label") == F.col("attack")).alias(
                "named_right"
            ),
        )
    )
    attack_types = local_table(
        flows.sparkSession, zip(ATTEMPTED_ATTACKS), "attack string"
    )
    filled_counts = attack_types.join(counts, "attack", "left").fillna(0)
    return filled_counts.withColumn("alert_share", F.try_divide("alerts", "flows"))
