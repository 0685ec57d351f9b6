"""Ingest capture files as they land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import all_finite, is_attempted_attack, quoted
from flowlens.operators.parsing import FILE_KEY, parse_lines
from flowlens.schema import FEATURES
from flowlens.session import run_concurrently
from flowlens.sources.captures import numbered_data_lines, scan_lines
from flowlens.sources.storage import Location, cached, pin
from flowlens.sources.stores import AppendTable
from flowlens.streaming.job import StreamingJob, create_inbox_reader

LINE_STATUSES = ("quarantined", "incomplete", "attempted", "stored")
_FILE_COLUMNS = "dataset string, file_name string"


class FileIngest(StreamingJob):
    """Stores usable flows from new CSV files, quarantines malformed lines and logs per-file counts."""

    def __init__(self, folder: Location, features: Sequence[str] = FEATURES):
        super().__init__(folder)
        self.features = features
        feature_ddl = ", ".join(f"{quoted(name)} double" for name in features)
        self.flows = AppendTable(
            folder / "flows", f"{_FILE_COLUMNS}, {feature_ddl}, label string"
        )
        self.quarantine = AppendTable(
            folder / "quarantine",
            f"{_FILE_COLUMNS}, line_no bigint, line_text string, reason string, bad_column string",
        )
        counts_ddl = ", ".join(f"{status} bigint" for status in LINE_STATUSES)
        self._log = AppendTable(folder / "log", f"{_FILE_COLUMNS}, {counts_ddl}")

    def stream(self, inbox: Location) -> DataFrame:
        return scan_lines(create_inbox_reader(self.spark), inbox)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df, lines_df = numbered_data_lines(batch_df, self.features)
        parsed_df = parse_lines(lines_df, self.features)
        status = (
            F.when(F.col("reason").isNotNull(), "quarantined")
            .when(
                F.col("label").isNull() | ~all_finite(parsed_df, self.features),
                "incomplete",
            )
            .when(is_attempted_attack(), "attempted")
            .otherwise("stored")
        )
        malformed_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        with cached(
            parsed_df.withColumns({"fate": status, "line_text": malformed_text})
        ) as classified_df:
            # Count first to populate the cache. Concurrent writes on a cold cache would each parse the lines.
            status_counts_df = pin(
                classified_df.select(*FILE_KEY, "fate")
                .unionByName(files_df, allowMissingColumns=True)
                .groupBy(*FILE_KEY)
                .agg(
                    *(
                        F.count_if(F.col("fate") == name).alias(name)
                        for name in LINE_STATUSES
                    )
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.flows.append(
                    batch_id, classified_df.where("fate = 'stored'")
                ),
                lambda: self.quarantine.append(
                    batch_id, classified_df.where("fate = 'quarantined'")
                ),
            )
            self._log.append(batch_id, status_counts_df)

    def log(self) -> DataFrame:
        """Return one row per ingested file, with its data line counts by status."""
        # Chunks of a large restored file may arrive in different micro-batches.
        totals_df = (
            self._log.read()
            .groupBy(*FILE_KEY)
            .agg(*(F.sum(status).alias(status) for status in LINE_STATUSES))
        )
        return totals_df.select(
            *FILE_KEY,
            F.expr(" + ".join(LINE_STATUSES)).alias("data_lines"),
            *LINE_STATUSES,
        )
