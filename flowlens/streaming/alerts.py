"""Streaming jobs that score flows and generate alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.alerts import ALERT_WINDOW, alert_windows, generate_alerts
from flowlens.operators.forests import Forest
from flowlens.operators.scoring import select_unscorable_flows
from flowlens.schema import TABLE_SCHEMAS
from flowlens.session import run_concurrently
from flowlens.sources.storage import Location
from flowlens.sources.stores import AppendTable, UpsertTable
from flowlens.streaming.job import StreamingJob, read_table_stream


class AlertFeed(StreamingJob):
    """Appends an alert for each flow classified as an attack and quarantines unscorable flows."""

    def __init__(self, folder: Location, forest: Forest):
        super().__init__(folder)
        self.forest = forest
        self.alerts = AppendTable(
            folder / "alerts",
            "row_id bigint, src_ip string, dst_ip string, flow_time timestamp_ntz, "
            "predicted_label string, confidence double",
        )
        self.unscorable = AppendTable(folder / "unscorable", TABLE_SCHEMAS["raw_flows"])

    def stream(self, inbox: Location) -> DataFrame:
        return read_table_stream(inbox, "raw_flows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(
                batch_id, generate_alerts(batch_df, self.forest)
            ),
            lambda: self.unscorable.append(
                batch_id, select_unscorable_flows(batch_df, self.forest)
            ),
        )


class AlertWindows(StreamingJob):
    """Maintains flow and alert counts per source IP and time window.

    Arbitrarily late flows must still update their window, so no watermark could evict Spark
    state. Instead, each micro-batch's counts are upserted into the output table.
    """

    def __init__(
        self, folder: Location, forest: Forest, length: timedelta = ALERT_WINDOW
    ):
        super().__init__(folder)
        self.forest = forest
        self.length = length
        self.windows = UpsertTable(
            folder / "windows",
            "window_start timestamp_ntz, src_ip string, flows bigint, alerts bigint, max_confidence double",
            keys=["window_start", "src_ip"],
            merge={"flows": F.sum, "alerts": F.sum, "max_confidence": F.max},
        )

    def stream(self, inbox: Location) -> DataFrame:
        return read_table_stream(inbox, "raw_flows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, alert_windows(batch_df, self.forest, self.length))

    def alerting_windows(self) -> DataFrame:
        """Return the windows that currently have at least one alert."""
        return self.windows.read().where("alerts > 0")
