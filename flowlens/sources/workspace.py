"""Storage layout for datasets, models, test sets and reports."""

import json
import logging
import threading
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.values import quoted
from flowlens.operators.cleaning import feature_columns
from flowlens.operators.forests import Forest, ModelMetadata
from flowlens.schema import RUN_ID_FORMAT, RUN_ID_LENGTH, TEST_SET_PREFIX
from flowlens.session import run_concurrently
from flowlens.sources.captures import list_dataset_folders
from flowlens.sources.storage import Location, new_scratch_folder
from flowlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)
_run_id_lock = threading.Lock()
# The leading underscore makes readers skip this folder when loading the flows.
_LABEL_DICTIONARY_PATH = "_dictionary/labels"


class Workspace:
    """A folder on shared storage, laid out as::

        raw/<dataset>/                  CSV capture files
        processed/<dataset>/            cleaned flows and their label dictionary
        models/<dataset>-<run id>/      a forest's nodes, feature order and labels
        test_sets/test_data-<run id>/   the run's test flows as CSV
        reports/<subject>/<report>/     metrics, explanations and other results
        run_ids/<run id>                markers for reserved run ids
        drafts/, history/               staged output and archived previous versions

    Processed flows, test sets and reports are plain folders of CSV or Parquet files that any tool can
    read. Each is written to a staging folder and then moved into place, so an interrupted job leaves
    the previous output intact. Replaced output is archived under ``history/``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.raw = self.root / "raw"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared folder."""
        return cls(spark, new_scratch_folder(spark, "workspace").path)

    def datasets(self) -> list[str]:
        """Return the names of the datasets that have raw files."""
        return sorted(list_dataset_folders(self.raw))

    def raw_folder(self, dataset: str) -> Location:
        folders = list_dataset_folders(self.raw)
        if dataset not in folders:
            raise FileNotFoundError(f"no dataset {dataset!r} under {self.raw}")
        return folders[dataset]

    def write_flows(
        self,
        dataset: str,
        flows_df: DataFrame,
        labels_df: DataFrame,
        file_format: str = "parquet",
    ) -> Location:
        """Overwrite a dataset's processed flows and label dictionary, publishing both or neither."""
        staging_dir = self._draft()
        labels_staging_dir = self._draft()
        target_dir = self._processed(dataset)
        run_concurrently(
            self.spark,
            lambda: write_table(flows_df, staging_dir, file_format),
            lambda: write_table(labels_df.hint("rebalance"), labels_staging_dir),
        )
        labels_staging_dir.move_to(staging_dir / _LABEL_DICTIONARY_PATH)
        self._publish(staging_dir, target_dir)
        log.info("processed flows and labels of %s are in %s", dataset, target_dir)
        return target_dir

    def processed_flows(self, dataset: str) -> tuple[DataFrame, DataFrame]:
        """Read a dataset's processed flows and the label dictionary written with them."""
        folder = self._processed(dataset)
        return read_table(folder), read_table(folder / _LABEL_DICTIONARY_PATH)

    def claim_run_id(self, run_id: str | None = None) -> str:
        """Reserve the given run id, defaulting to the first unreserved UTC minute from now.

        Run ids must be unique because test sets are keyed by run id alone.
        """
        run_ids_dir = self.root / "run_ids"
        with _run_id_lock:
            if run_id is None:
                run_time = datetime.now(UTC)
                while (run_ids_dir / run_time.strftime(RUN_ID_FORMAT)).exists():
                    run_time += timedelta(minutes=1)
                run_id = run_time.strftime(RUN_ID_FORMAT)
            (run_ids_dir / _validate_run_id(run_id)).create()
        return run_id

    def save_model(self, forest: Forest) -> Forest:
        """Save a forest under its model name and return the reloaded copy. Never overwrites a model."""
        name = forest.card.model_name
        if self._model(name).exists():
            raise FileExistsError(f"model {name!r} exists already")
        staging_dir = self._draft()
        write_table(forest.nodes.drop("model_name"), staging_dir / "nodes")
        (staging_dir / "card.json").create(json.dumps(asdict(forest.card), indent=2))
        staging_dir.move_to(self._model(name))
        log.info("saved model %s in %s", name, self._model(name))
        return self.load_model(name)

    def load_model(self, model_name: str) -> Forest:
        folder = self._model(model_name)
        if not folder.exists():
            raise FileNotFoundError(f"no model {model_name!r} under {self.root}")
        metadata = ModelMetadata(**json.loads((folder / "card.json").read_text()))
        return Forest(metadata, read_table(folder / "nodes"))

    def model_names(self) -> list[str]:
        """Return the names of all fully saved models."""
        return list(map(unquote, (self.root / "models").subfolders()))

    def export_test_set(
        self, run_id: str, flows_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Write the ``keep``, feature and ``gt`` columns as CSV with a header, then read them back.

        Overwrites any previous export for the run id.
        """
        columns = map(quoted, [*keep, *feature_columns(flows_df), "gt"])
        return self._replace(
            self._test_set(run_id), flows_df.selectExpr(*columns), "csv"
        )

    def load_test_set(self, model_name: str) -> DataFrame:
        """Load the test set saved in the same run as the given model."""
        return read_table(self._test_set(model_name[-RUN_ID_LENGTH:]))

    def write_report(self, subject: str, name: str, df: DataFrame) -> DataFrame:
        """Write a report for a model, dataset or study, then read it back."""
        report_df = self._replace(self._report(subject, name), df)
        log.info("wrote %s of %s under %s", name, subject, self.root / "reports")
        return report_df

    def read_report(self, subject: str, name: str) -> DataFrame:
        return read_table(self._report(subject, name))

    def _draft(self) -> Location:
        return self.root / "drafts" / uuid.uuid4().hex

    def _publish(self, staging_dir: Location, target_dir: Location) -> None:
        if target_dir.exists():
            relative_path = target_dir.path.removeprefix(f"{self.root}/")
            target_dir.move_to(
                self.root
                / "history"
                / relative_path
                / datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
            )
        staging_dir.move_to(target_dir)

    def _replace(
        self, target_dir: Location, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        staging_dir = self._draft()
        write_table(df, staging_dir, file_format)
        self._publish(staging_dir, target_dir)
        return read_table(target_dir)

    def _processed(self, dataset: str) -> Location:
        return (self.root / "processed").named(dataset)

    def _model(self, model_name: str) -> Location:
        return (self.root / "models").named(model_name)

    def _test_set(self, run_id: str) -> Location:
        return self.root / "test_sets" / (TEST_SET_PREFIX + _validate_run_id(run_id))

    def _report(self, subject: str, name: str) -> Location:
        return (self.root / "reports").named(subject).named(name)


def _validate_run_id(run_id: str) -> str:
    if datetime.strptime(run_id, RUN_ID_FORMAT).strftime(RUN_ID_FORMAT) != run_id:
        raise ValueError(f"a run id looks like 31-12-2024-2359, not {run_id!r}")
    return run_id
