"""Clean and deduplicate flows as they arrive."""

from pyspark.sql import DataFrame

from flowlens.operators.cleaning import drop_identifiers, filter_usable_flows
from flowlens.schema import FEATURE_COLUMNS
from flowlens.sources.storage import Location
from flowlens.sources.stores import AppendTable
from flowlens.streaming.job import (
    StreamingJob,
    consume_batch,
    deduplicate_stream,
    read_table_stream,
)


class FlowCleaner(StreamingJob):
    """Appends cleaned, deduplicated flows. Class ids are omitted because new labels could change them."""

    output_mode = "update"

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.flows = AppendTable(folder / "flows", f"{FEATURE_COLUMNS}, label string")

    def stream(self, inbox: Location) -> DataFrame:
        flows_df = drop_identifiers(read_table_stream(inbox, "raw_flows")).drop(
            "row_id"
        )
        return deduplicate_stream(filter_usable_flows(flows_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.flows.append(batch_id, batch_df):
            consume_batch(batch_df)
