"""Input loaders shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.cleaning import clean_flows
from flowlens.operators.forests import Forest, Forests
from flowlens.operators.labels import encode_labels
from flowlens.operators.parsing import (
    select_data_lines,
    parse_lines,
    select_valid_flows,
)
from flowlens.plans.prepare import prepare_table
from flowlens.sources.captures import restore_captures
from flowlens.sources.tables import load
from flowlens.sources.workspace import Workspace

# The dataset name under which the raw flow table is processed.
DATASET = "flows"
# The default saved model for scoring live traffic.
SERVING_MODEL = "corrected-02-04-2024-0930"


def load_prepared_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated flows with their class ids, computed on demand."""
    return encode_labels(clean_flows(load(spark, data_dir, "raw_flows")))


def build_processed_workspace(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Workspace:
    """Return a workspace (new unless ``root`` is given) with the prepared flows as :data:`DATASET`."""
    workspace = Workspace(spark, root) if root else Workspace.scratch(spark)
    prepare_table(workspace, DATASET, load(spark, data_dir, "raw_flows"))
    return workspace


def create_capture_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace with raw capture files restored from the ``csv_lines`` table."""
    workspace = Workspace.scratch(spark)
    restore_captures(load(spark, data_dir, "csv_lines"), workspace.raw)
    return workspace


def load_captured_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and deduplicate each dataset's flows directly from the ``csv_lines`` table."""
    return clean_flows(
        select_valid_flows(
            parse_lines(select_data_lines(load(spark, data_dir, "csv_lines")))
        )
    )


def load_saved_forests(spark: SparkSession, data_dir: str) -> Forests:
    return Forests(
        load(spark, data_dir, "saved_models"), load(spark, data_dir, "forest_nodes")
    )


def load_saved_test_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forests]:
    """Return each saved forest's test rows as model inputs, along with the forests."""
    forests = load_saved_forests(spark, data_dir)
    return forests.paired_inputs(load(spark, data_dir, "test_rows")), forests


def load_live_traffic(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, Forest]:
    """Return the raw flows and the saved forest to score them with."""
    return load(spark, data_dir, "raw_flows"), load_saved_forests(
        spark, data_dir
    ).named(model_name)
