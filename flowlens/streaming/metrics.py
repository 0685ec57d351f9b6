"""Incrementally update metrics from a stream of logged predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.metrics import alert_report, confusion_counts
from flowlens.sources.storage import Location
from flowlens.sources.stores import UpsertTable
from flowlens.streaming.job import (
    StreamingJob,
    consume_batch,
    deduplicate_stream,
    read_table_stream,
)


class RunMetrics(StreamingJob):
    """Merges new predictions into each run's confusion matrix and recomputes the affected runs' metrics."""

    output_mode = "update"

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.confusion = UpsertTable(
            folder / "confusion",
            "run_id bigint, gt int, prediction int, n_rows bigint, last_batch bigint",
            keys=["run_id", "gt", "prediction"],
            merge={"n_rows": F.sum},
        )
        self.metrics = UpsertTable(
            folder / "metrics",
            "run_id bigint, n_rows bigint, accuracy double, f1 double, false_alarms bigint, "
            "missed bigint",
            keys=["run_id"],
        )

    def stream(self, inbox: Location) -> DataFrame:
        labeled_df = read_table_stream(inbox, "scored_rows").where(
            F.col("gt").isNotNull()
        )
        return deduplicate_stream(
            labeled_df.select("run_id", "row_id", "gt", "prediction")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = confusion_counts(batch_df, ["run_id"]).withColumn(
            "last_batch", F.lit(batch_id)
        )
        if not self.confusion.upsert(batch_id, counts_df):
            consume_batch(batch_df)
        is_run_updated = (
            F.max("last_batch").over(Window.partitionBy("run_id")) == batch_id
        )
        confusion_df = (
            self.confusion.read().withColumn("changed", is_run_updated).where("changed")
        )
        self.metrics.upsert(batch_id, alert_report(confusion_df, ["run_id"]))
