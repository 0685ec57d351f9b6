"""Preprocessing: clean, encode and store captured flows for use in experiments."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.operators.cleaning import clean_flows
from flowlens.operators.labels import encode_labels, build_label_dictionary
from flowlens.schema import FEATURES
from flowlens.session import run_concurrently
from flowlens.sources.captures import CaptureFolder
from flowlens.sources.storage import pin
from flowlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"


class NoUsableFilesError(ValueError):
    """Raised when none of a dataset's files has all the required columns."""


def prepare_table(
    workspace: Workspace, dataset: str, flows: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Clean and label-encode flows, write them as ``dataset``, and return the stored table."""
    return _encode_and_store(
        workspace, dataset, clean_flows(flows.drop("gt")), file_format
    )


def prepare_folder(
    workspace: Workspace,
    dataset: str,
    features: Sequence[str] | None = FEATURES,
    file_format: str = "csv",
    require_usable_file: bool = True,
) -> DataFrame:
    """Preprocess a dataset's raw CSV files, write the flows, and return the stored table.

    If ``features`` is None, they are inferred from the file headers. Files missing the label or a
    feature are listed in the dataset's ``rejected_files`` report. If every file is rejected, the job
    fails without overwriting existing processed flows, unless ``require_usable_file`` is False.
    """
    captures = CaptureFolder(workspace.raw_folder(dataset), features)
    flows, file_counts, _ = run_concurrently(
        workspace.spark,
        captures.flows,
        lambda: dict(captures.files().groupBy("usable").count().collect()),
        lambda: workspace.write_report(
            dataset, REJECTED_FILES, captures.files().where("NOT usable")
        ),
    )
    if False in file_counts:
        log.warning(
            "%d files of %s lack the label or a feature; see %s",
            file_counts[False],
            dataset,
            REJECTED_FILES,
        )
    if require_usable_file and True not in file_counts:
        raise NoUsableFilesError(
            f"no file of {dataset!r} has the label and all {len(captures.features)} features"
        )
    # The labels are needed before the flows can be written; materialize so the CSV is parsed only once.
    return _encode_and_store(
        workspace, dataset, pin(clean_flows(flows.drop("dataset"))), file_format
    )


def _encode_and_store(
    workspace: Workspace, dataset: str, cleaned_df: DataFrame, file_format: str
) -> DataFrame:
    label_dictionary = build_label_dictionary(cleaned_df)
    if label_dictionary.isLocal():
        log.info("class ids of %s: %s", dataset, dict(label_dictionary.collect()))
    workspace.write_flows(
        dataset,
        encode_labels(cleaned_df, label_dictionary),
        label_dictionary,
        file_format,
    )
    flows, _ = workspace.processed_flows(dataset)
    return flows
