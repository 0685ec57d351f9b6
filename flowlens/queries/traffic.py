"""Queries that apply saved random forest models to newly captured flows."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import alerts, explain, importance, scoring, structure
from flowlens.operators.cleaning import filter_usable_flows
from flowlens.operators.splits import DEFAULT_SEED
from flowlens.queries.inputs import SERVING_MODEL, load_live_traffic, load_saved_forests
from flowlens.sources.tables import load
from flowlens.sources.workspace import Workspace


def score_new_flows(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Classify every flow and write the predictions; flows with an invalid value get nulls."""
    scored_df = scoring.score_flows_or_null(
        *load_live_traffic(spark, data_dir, model)
    ).select("row_id", "raw_prediction", "probability", "prediction", "predicted_label")
    return Workspace.scratch(spark).write_report(model, "predictions", scored_df)


def saved_models_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved forest on each day's labelled traffic."""
    flows = filter_usable_flows(load(spark, data_dir, "raw_flows"))
    return scoring.evaluate_by_day(flows, load_saved_forests(spark, data_dir))


def leaf_traffic(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compare each leaf's share of live traffic with its share of training data to detect drift."""
    return structure.leaf_traffic(*load_live_traffic(spark, data_dir, model))


def alert_episodes(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Sessionize alerts by source IP, so that one scan or brute-force run is one incident."""
    return alerts.alert_episodes(*load_live_traffic(spark, data_dir, model))


def alert_top_reasons(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Return the top three contributing features for each alert."""
    flows, forest = load_live_traffic(spark, data_dir, model)
    return explain.top_contributing_features(
        alerts.generate_alerts(flows, forest), forest
    )


def detection_delays(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compute the delay from the start of each source's attack to its first alert, if any."""
    return alerts.detection_delays(*load_live_traffic(spark, data_dir, model))


def attempted_attack_alerts(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Summarise alerts on the failed attack attempts that cleaning excludes from training."""
    return alerts.attempted_attack_alerts(*load_live_traffic(spark, data_dir, model))


def approx_shap_importance(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate SHAP feature importance on live traffic without explaining every flow."""
    return importance.estimate_shap_importance(
        *load_live_traffic(spark, data_dir, model), seed=seed
    )
