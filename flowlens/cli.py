"""Command line for the batch jobs. Cluster settings come from ``spark-submit`` as usual."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowlens.operators.metrics import confusion_counts, metric_report
from flowlens.operators.splits import HOLDOUT, RANDOM, select_test_rows
from flowlens.operators.training import FULL_FOREST, ForestSettings
from flowlens.operators.tuning import Grid
from flowlens.plans.experiment import explain_test_set, rescore_run, run_experiment
from flowlens.plans.prepare import NoUsableFilesError, prepare_folder
from flowlens.schema import FEATURES, HELDOUT_CLASSES
from flowlens.session import build_session
from flowlens.sources.workspace import Workspace

_MAX_DISPLAY_ROWS = 100


def _prepare(workspace: Workspace, options: argparse.Namespace) -> None:
    try:
        prepare_folder(
            workspace,
            options.dataset,
            None if options.all_columns else FEATURES,
            options.format,
        )
    except NoUsableFilesError as exc:
        raise SystemExit(
            f"{exc}; for the files of another flow meter, use --all-columns"
        ) from exc
    _, label_mapping_df = workspace.processed_flows(options.dataset)
    label_mapping_df.orderBy("gt").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_experiment_command(workspace: Workspace, options: argparse.Namespace) -> None:
    run = run_experiment(
        workspace,
        options.dataset,
        options.split,
        settings=ForestSettings(
            options.trees, options.depth, options.seed, options.min_leaf_share
        ),
        grid=Grid() if options.tune else None,
        classes=options.classes,
        run_id=options.run_id,
    )
    print(f"model: {run.model_name}")
    top_features_df = run.contributions.where(
        "class_id IN (0, gt) AND feature_rank <= 3 AND direction != 0"
    )
    sorted_features_df = top_features_df.drop("model_name").orderBy(
        "gt", "class_id", "feature_rank"
    )
    for df in (run.grid_scores, run.class_counts, run.metrics, sorted_features_df):
        if df is not None:
            df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_explain_command(workspace: Workspace, options: argparse.Namespace) -> None:
    explanations_df = explain_test_set(
        workspace, options.dataset, sample_size=options.sample
    )
    select_test_rows(
        workspace.write_report(options.dataset, "explanations", explanations_df)
    ).show(10)


def _run_rescore_command(workspace: Workspace, options: argparse.Namespace) -> None:
    metric_report(confusion_counts(rescore_run(workspace, options.model))).show(
        truncate=False
    )


def _parse_class(text: str) -> int | str:
    return int(text) if text.isdecimal() else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__)
    parser.add_argument(
        "workspace", help="folder that holds raw/<dataset>/ and receives all output"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, positional_arg: str, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(positional_arg)
        subparser.set_defaults(job=handler)
        return subparser

    prepare = add_command(
        "prepare", _prepare, "dataset", "clean and encode a dataset's raw CSV files"
    )
    prepare.add_argument(
        "--all-columns", action="store_true", help="take the features from the headers"
    )
    prepare.add_argument("--format", choices=["csv", "parquet"], default="csv")

    experiment = add_command(
        "experiment",
        _run_experiment_command,
        "dataset",
        "train, test, explain and save a forest",
    )
    experiment.add_argument("--split", choices=[RANDOM, HOLDOUT], default=RANDOM)
    experiment.add_argument(
        "--tune", action="store_true", help="search for depth and number of trees"
    )
    experiment.add_argument("--trees", type=int, default=FULL_FOREST.num_trees)
    experiment.add_argument("--depth", type=int, default=FULL_FOREST.max_depth)
    experiment.add_argument("--seed", type=int, default=FULL_FOREST.seed)
    experiment.add_argument(
        "--min-leaf-share",
        type=float,
        default=FULL_FOREST.min_leaf_share,
        help="bounds the size of trees",
    )
    experiment.add_argument(
        "--classes",
        nargs="+",
        type=_parse_class,
        default=HELDOUT_CLASSES,
        help="ids or labels to watch",
    )
    experiment.add_argument(
        "--run-id", help="dd-mm-YYYY-HHMM; the current minute by default"
    )

    explain = add_command(
        "explain",
        _run_explain_command,
        "dataset",
        "give Shapley values for every test flow",
    )
    explain.add_argument(
        "--sample", type=int, help="use only this many flows, for a quick trial"
    )

    add_command(
        "rescore", _run_rescore_command, "model", "score a saved model's test set again"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flowlens").setLevel(logging.INFO)
    options.job(Workspace(spark or build_session(), options.workspace), options)


if __name__ == "__main__":
    main()
