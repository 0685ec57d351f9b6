"""End-to-end experiment pipelines: split, fit, score, evaluate, explain and save."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators import metrics
from flowlens.operators.cleaning import with_row_id
from flowlens.operators.exemplars import class_exemplars, take_working_sample
from flowlens.operators.explain import (
    contribution_table,
    with_base_value,
    with_shapley_values,
)
from flowlens.operators.forests import Forest
from flowlens.operators.labels import resolve_class_ids, class_labels
from flowlens.operators.scoring import score_flows
from flowlens.operators.splits import (
    DEFAULT_WEIGHTS,
    HOLDOUT,
    RANDOM,
    class_counts,
    select_test_rows,
    random_split,
    split_flows,
    select_train_rows,
)
from flowlens.operators.training import (
    FULL_FOREST,
    QUICK_FOREST,
    ForestSettings,
    fit_forest,
)
from flowlens.operators.tuning import Grid, best_params, tune_forest
from flowlens.schema import HELDOUT_CLASSES
from flowlens.session import run_concurrently
from flowlens.sources.storage import stage_as_parquet
from flowlens.sources.workspace import Workspace

# Default split weights and seed for the explanation job.
EXPLANATION_WEIGHTS = (0.7, 0.3)
EXPLANATION_FOREST = replace(QUICK_FOREST, seed=2024)

_FLOW_COLUMNS = ["row_id", "gt", "side"]


@dataclass(frozen=True)
class ExperimentResult:
    """Outputs of an experiment. The DataFrames are also stored as reports under the model name."""

    forest: Forest
    predictions: DataFrame
    class_counts: DataFrame
    metrics: DataFrame
    confusion: DataFrame
    contributions: DataFrame
    grid_scores: DataFrame | None

    @property
    def model_name(self) -> str:
        return self.forest.card.model_name


def load_processed(
    workspace: Workspace, dataset: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a dataset's processed flows with a ``row_id`` column, and its labels ordered by class id."""
    processed_df, label_dictionary = workspace.processed_flows(dataset)
    flows = with_row_id(processed_df)
    # An experiment scans its flows many times, so stage CSV as Parquet to avoid reparsing it on every scan.
    if any(path.endswith(".csv") for path in processed_df.inputFiles()):
        flows = stage_as_parquet(flows)
    return flows, class_labels(label_dictionary)


def with_unscored_train_rows(scored_df: DataFrame, flows: DataFrame) -> DataFrame:
    """Union the scored test rows with the training rows, whose score columns are null."""
    return scored_df.unionByName(
        select_train_rows(flows).select(*_FLOW_COLUMNS), allowMissingColumns=True
    )


def run_experiment(
    workspace: Workspace,
    dataset: str,
    split: str = RANDOM,
    *,
    settings: ForestSettings = FULL_FOREST,
    grid: Grid | None = None,
    classes: Sequence[int | str] = HELDOUT_CLASSES,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    run_id: str | None = None,
) -> ExperimentResult:
    """Train and test a forest on a processed dataset and save it as ``<dataset>-<run id>``.

    If ``grid`` is given, a grid search on the training rows selects the depth and number of trees.
    ``classes`` are counted in the test set and explained; the hold-out split excludes them from training.
    A hold-out run also scores the training rows, since those are the only rows it can predict correctly.

    An untuned run on a random split explains each class's first correctly predicted test flow. A tuned
    or hold-out run explains each class's first test flow, whether or not the prediction is correct.
    """
    flows, labels = load_processed(workspace, dataset)
    class_ids = resolve_class_ids(classes, labels)
    flows = split_flows(
        flows, split, weights=weights, seed=settings.seed, classes=class_ids
    )
    train_df = select_train_rows(flows)
    test_df = select_test_rows(flows)
    run_id = workspace.claim_run_id(run_id)
    model_name = f"{dataset}-{run_id}"

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return workspace.write_report(model_name, name, df)

    grid_scores = None
    if grid is not None:
        grid_scores = write_report(
            "grid_scores", tune_forest(train_df, labels, grid, settings)
        )
        settings = best_params(grid_scores, settings)
    # A random split is recomputed on every read; a hold-out split only filters the stored table.
    fitted_forest = fit_forest(
        train_df,
        labels,
        settings,
        model_name=model_name,
        split_mode=split,
        cheap_to_read=split == HOLDOUT,
    )
    saved_forest = workspace.save_model(fitted_forest)
    forest = Forest(saved_forest.card, saved_forest.nodes, fitted_forest.trees)

    scored_df = score_flows(flows if split == HOLDOUT else test_df, forest)
    scored_df = scored_df.select(
        *_FLOW_COLUMNS, "prediction", "confidence", "probability"
    )
    predictions = write_report(
        "predictions",
        scored_df if split == HOLDOUT else with_unscored_train_rows(scored_df, flows),
    )
    test_predictions = select_test_rows(predictions)

    def evaluate() -> tuple[DataFrame, DataFrame]:
        confusion = write_report(
            "confusion",
            metrics.confusion_table(metrics.confusion_counts(test_predictions)),
        )
        return write_report("metrics", metrics.metric_report(confusion)), confusion

    def explain() -> DataFrame:
        exemplars_df = class_exemplars(
            test_predictions,
            class_ids,
            must_be_correct=split != HOLDOUT and grid is None,
        )
        # Safe to collect: at most one row per requested class.
        row_ids = [row.row_id for row in exemplars_df.select("row_id").collect()]
        inputs_df = forest.inputs(
            test_df.where(F.col("row_id").isin(row_ids))
        ).repartition(1)
        return write_report("contributions", contribution_table(inputs_df, forest))

    (metrics_df, confusion), contributions, counts_df, _ = run_concurrently(
        workspace.spark,
        evaluate,
        explain,
        lambda: write_report("class_counts", class_counts(test_predictions, class_ids)),
        lambda: workspace.export_test_set(run_id, test_df),
    )
    return ExperimentResult(
        forest,
        predictions,
        counts_df,
        metrics_df,
        confusion,
        contributions,
        grid_scores,
    )


def explain_test_set(
    workspace: Workspace,
    dataset: str,
    *,
    sample_size: int | None = None,
    settings: ForestSettings = EXPLANATION_FOREST,
    weights: Sequence[float] = EXPLANATION_WEIGHTS,
) -> DataFrame:
    """Fit a small forest and compute Shapley values for each test flow's true class.

    ``phi`` follows the table's feature column order. ``sample_size`` limits the input to the first
    flows of the dataset, for a quick trial run.
    """
    flows, labels = load_processed(workspace, dataset)
    if sample_size is not None:
        flows = take_working_sample(flows, sample_size)
    flows = random_split(flows, weights, settings.seed)
    forest = fit_forest(select_train_rows(flows), labels, settings)
    shapley_df = with_shapley_values(
        score_flows(select_test_rows(flows), forest), forest, F.col("gt")
    )
    test_explanations = with_base_value(shapley_df, forest, "gt").select(
        *_FLOW_COLUMNS,
        "prediction",
        F.col("probability")[F.col("gt")].alias("probability"),
        "base_value",
        "phi",
    )
    return with_unscored_train_rows(test_explanations, flows)


def save_run(
    workspace: Workspace,
    dataset: str,
    forest: Forest,
    test_df: DataFrame,
    run_id: str | None = None,
) -> str:
    """Save a forest and its test set under a new run id, and return the model name."""
    run_id = workspace.claim_run_id(run_id)
    model_card = replace(forest.card, model_name=f"{dataset}-{run_id}")
    run_concurrently(
        workspace.spark,
        lambda: workspace.save_model(Forest(model_card, forest.nodes)),
        lambda: workspace.export_test_set(run_id, test_df, keep=["row_id"]),
    )
    return model_card.model_name


def rescore_run(workspace: Workspace, model_name: str) -> DataFrame:
    """Load a saved run's model and test set by model name, and rescore the test set."""
    return score_flows(
        workspace.load_test_set(model_name), workspace.load_model(model_name)
    )
