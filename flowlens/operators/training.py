"""Fit random forests and return them as node tables.

A quantile pass computes each feature's split thresholds, then trees are trained in groups on the binned features.
MLlib trains shallow trees. It shuffles a histogram per node and partition, and for deep trees both counts scale
with the number of rows, so those use :mod:`flowlens.operators.deep_trees`. A forest depends only on its training
rows and settings, not on row order, the cluster, or the number of concurrent fits.
"""

import logging
import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.gini import NUM_BINS, SplitConfig
from flowlens.functions.values import all_finite, feature_array, in_sample, number_array
from flowlens.operators.cleaning import feature_columns
from flowlens.operators.deep_trees import build_binned_blocks, grow_deep_trees
from flowlens.operators.forests import (
    NON_FINITE_ERROR_MESSAGE,
    Forest,
    ModelMetadata,
    packed_features,
)
from flowlens.operators.splits import DEFAULT_SEED, RANDOM
from flowlens.schema import NODE_COLUMNS
from flowlens.session import local_table, map_concurrently
from flowlens.sources.mllib import read_saved_nodes
from flowlens.sources.storage import Location, pin, new_scratch_folder

log = logging.getLogger(__name__)

# Sampling is done per partition, so this is a constant rather than a session config.
PARTITION_BYTES = 32 << 20
# Storage overhead per example, excluding features: id, class, headers and offsets.
_ROW_BYTES = 96
_MAX_CONCURRENT_FITS = 3


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest of Gini trees, each trained on its own bootstrap sample of all rows.

    ``min_leaf_share`` is the minimum fraction of rows per leaf, which caps a tree at ``1 / min_leaf_share``
    leaves regardless of row count. Thresholds are quantiles of about ``threshold_rows`` sampled rows,
    matching MLlib's sample size. Trees are trained ``trees_per_fit`` at a time to bound memory and shuffle
    file usage. MLlib is used when ``max_depth`` is at most ``mllib_depth``.
    """

    num_trees: int = 100
    max_depth: int = 30
    seed: int = DEFAULT_SEED
    min_leaf_share: float = 0.0
    threshold_rows: int = 10_000
    trees_per_fit: int = 13
    mllib_depth: int = 8


FULL_FOREST = ForestSettings()
QUICK_FOREST = ForestSettings(num_trees=20, max_depth=5, trees_per_fit=20)


class _UnwrappedModel(RandomForestClassificationModel):
    """A model used only for saving. Skips the seconds PySpark would spend creating a wrapper for each tree."""

    trees = None


class _Classifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _UnwrappedModel(java_model)


class Examples:
    """Clean flows, sorted and materialized once for reuse across fits. ``gt`` is an index into ``labels``.

    Class sizes and thresholds are order-independent, so they use ``unordered`` (the same rows, unsorted) if given.
    """

    def __init__(
        self,
        ordered: DataFrame,
        labels: Sequence[str],
        features: Sequence[str],
        unordered: DataFrame | None = None,
    ):
        self.rows = ordered
        self._unordered = ordered if unordered is None else unordered
        self.labels = list(labels)
        self.features = list(features)
        self._preparing = threading.Lock()
        self._prepared = cache(self._prepare)

    @classmethod
    def of(
        cls,
        flows: DataFrame,
        labels: Sequence[str],
        features: Sequence[str] | None = None,
        keep: Sequence[str] = (),
        partition_bytes: int = PARTITION_BYTES,
        store: bool = True,
    ) -> "Examples":
        """Build training examples from clean flows.

        ``keep`` lists extra columns to retain for :meth:`where`. If ``store`` is false, each pass rereads the flows.
        """
        features = list(features or feature_columns(flows))
        packed = packed_features(flows, features)
        values = F.when(all_finite(flows, features), packed).otherwise(
            F.raise_error(NON_FINITE_ERROR_MESSAGE)
        )
        num_partitions = max(
            1,
            math.ceil(
                flows.count() * (_ROW_BYTES + 8 * len(features)) / partition_bytes
            ),
        )
        # Sampling depends on row position, so reruns and task retries must see the same order.
        examples = flows.select("row_id", "gt", *keep, values.alias("features"))
        ordered = examples.repartition(num_partitions, "row_id").sortWithinPartitions(
            "gt", "row_id", "features"
        )
        return (
            cls(pin(ordered), labels, features)
            if store
            else cls(ordered, labels, features, examples)
        )

    def where(self, condition: Column) -> "Examples":
        """Filter the examples without a shuffle. Excluded rows do not affect thresholds or trees."""
        return Examples(self.rows.where(condition), self.labels, self.features)

    def fit(
        self,
        settings: ForestSettings = FULL_FOREST,
        model_name: str = "forest",
        split_mode: str = RANDOM,
        fits_at_once: int = 1,
    ) -> Forest:
        """Fit a forest, limiting parallelism so that ``fits_at_once`` concurrent fits share the cores."""
        spark = self.rows.sparkSession
        is_deep = settings.max_depth > settings.mllib_depth
        with self._preparing:
            class_sizes, thresholds, binned = self._prepared(
                settings.threshold_rows, settings.seed, is_deep
            )
        num_trees = settings.num_trees if any(class_sizes) else 0
        metadata = ModelMetadata(
            model_name,
            split_mode,
            num_trees,
            settings.max_depth,
            self.features,
            self.labels,
        )
        if not num_trees:
            log.warning("%s has no training rows, so it has no trees", model_name)
            return Forest(metadata, local_table(spark, [], NODE_COLUMNS))

        num_groups = math.ceil(num_trees / settings.trees_per_fit)
        if is_deep:
            min_leaf_rows = settings.min_leaf_share * sum(class_sizes)
            config = SplitConfig(
                settings.seed,
                len(thresholds),
                len(class_sizes),
                settings.max_depth,
                min_leaf_rows,
            )
            tree_groups = [
                range(group, num_trees, num_groups) for group in range(num_groups)
            ]
            concurrency = math.ceil(_MAX_CONCURRENT_FITS / fits_at_once)
            return Forest.of_trees(
                metadata,
                grow_deep_trees(
                    binned, config, tree_groups, thresholds, class_sizes, concurrency
                ),
            )

        seeds = np.random.SeedSequence(settings.seed).generate_state(num_groups)
        scratch_dir = new_scratch_folder(spark, "fit")

        def fit_group(group: int) -> None:
            classifier = _Classifier(
                labelCol="gt",
                numTrees=len(range(group, num_trees, num_groups)),
                maxDepth=settings.max_depth,
                minWeightFractionPerNode=settings.min_leaf_share,
                maxBins=NUM_BINS,
                featureSubsetStrategy="sqrt",
                seed=int(seeds[group]),
            )
            classifier.fit(binned).save((scratch_dir / str(group)).path)

        # Run only as many groups concurrently as are needed to keep all cores busy.
        num_tasks = fits_at_once * max(1, self.rows.rdd.getNumPartitions())
        map_concurrently(
            spark,
            fit_group,
            range(num_groups),
            math.ceil(spark.sparkContext.defaultParallelism / num_tasks),
        )
        return Forest(
            metadata, _read_nodes(scratch_dir, num_groups, thresholds, class_sizes)
        )

    def _prepare(
        self, threshold_rows: int, seed: int, is_deep: bool
    ) -> tuple[list[int], list[list[float]], DataFrame | None]:
        """Return the class sizes, the thresholds for each feature, and the binned examples."""
        class_sizes = _count_rows_per_class(self._unordered, len(self.labels))
        if not any(class_sizes):
            return class_sizes, [], None
        is_sampled = in_sample(F.col("row_id"), threshold_rows / sum(class_sizes), seed)
        thresholds = quantile_thresholds(self._unordered.where(is_sampled))
        if not thresholds:
            raise ValueError(
                f"a sample of {threshold_rows} rows is too small to place thresholds"
            )
        if is_deep:
            return class_sizes, thresholds, build_binned_blocks(self.rows, thresholds)
        return (
            class_sizes,
            thresholds,
            _bucketize_features(self.rows, thresholds, len(self.labels)),
        )


def fit_forest(
    train: DataFrame,
    labels: Sequence[str],
    settings: ForestSettings = FULL_FOREST,
    features: Sequence[str] | None = None,
    model_name: str = "forest",
    split_mode: str = RANDOM,
    fits_at_once: int = 1,
    cheap_to_read: bool = False,
) -> Forest:
    """Fit one forest on clean flows to predict ``gt``, an index into ``labels``.

    If the flows are ``cheap_to_read``, such as a stored table, a deep forest materializes only the binned features.
    """
    store = not cheap_to_read or settings.max_depth <= settings.mllib_depth
    return Examples.of(train, labels, features, store=store).fit(
        settings, model_name, split_mode, fits_at_once
    )


def quantile_thresholds(sample: DataFrame) -> list[list[float]]:
    """Return the distinct quantiles that split each feature in the ``features`` array into ``NUM_BINS`` bins."""
    quantiles = F.percentile(
        "value", number_array(i / NUM_BINS for i in range(1, NUM_BINS))
    )
    values = sample.select(F.posexplode("features").alias("position", "value"))
    return [
        sorted(set(edges))
        for _, edges in sorted(values.groupBy("position").agg(quantiles).collect())
    ]


def _count_rows_per_class(train: DataFrame, classes: int) -> list[int]:
    valid_class = F.when(F.col("gt").between(0, classes - 1), F.col("gt"))
    counts = dict(train.groupBy(valid_class).count().collect())
    if None in counts:
        raise ValueError(f"gt must be a position among the {classes} labels")
    return [counts.get(gt, 0) for gt in range(classes)]


def _bucketize_features(
    examples: DataFrame, thresholds: list[list[float]], classes: int
) -> DataFrame:
    value_cols, bin_cols = (
        [f"{prefix}{i}" for i in range(len(thresholds))] for prefix in ("value", "bin")
    )
    # Bucket upper bounds are exclusive, but a value equal to a threshold must go to the left child.
    splits = [
        sorted(
            {-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf}
        )
        for edges in thresholds
    ]
    unpacked = examples.selectExpr(
        "gt", *(f"features[{i}] AS {name}" for i, name in enumerate(value_cols))
    )
    # Declare the number of classes so that classes absent from the training data keep their ids.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, classes)}}
    return (
        Bucketizer(splitsArray=splits, inputCols=value_cols, outputCols=bin_cols)
        .transform(unpacked)
        .select(
            array_to_vector(feature_array(bin_cols)).alias("features"),
            F.col("gt").cast("double").alias("gt", metadata=label_metadata),
        )
    )


def _read_nodes(
    folder: Location, groups: int, thresholds: list[list[float]], class_sizes: list[int]
) -> DataFrame:
    """Read the trees of all groups into one node table, mapping bin indices back to thresholds."""
    threshold = F.array(*map(number_array, thresholds))[F.col("feature_no")][
        F.col("threshold").cast("int")
    ]
    # A bootstrap sample of a tiny dataset can be empty; such a tree falls back to the overall class counts.
    node_counts = F.when(
        F.array_max("class_counts") > 0, F.slice("class_counts", 1, len(class_sizes))
    )
    updates = {
        "tree_no": F.expr(f"tree_no * {groups} + int(folder)"),
        "threshold": F.when(F.col("left_no") < 0, 0.0).otherwise(threshold),
        "class_counts": node_counts.otherwise(number_array(class_sizes)),
    }
    return (
        read_saved_nodes([folder / str(group) for group in range(groups)])
        .withColumns(updates)
        .drop("folder")
    )
