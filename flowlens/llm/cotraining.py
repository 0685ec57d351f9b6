"""A semi-supervised quality classifier that co-trains two views of each document from few labels.

One classifier uses the document text and the other its page metadata. In each round, both score the
whole corpus and pass high-confidence predictions to each other as pseudo-labels. The final score
multiplies their calibrated odds, assuming the views are conditionally independent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowlens.functions.batches import to_list_array
from flowlens.llm.columns import wrap_rows, column, text_of, unwrap_rows
from flowlens.llm.linear import LinearModel, prior_log_odds, probability
from flowlens.llm.ragged import Ragged, chunks
from flowlens.llm.resources import configure_arrow_batch_size
from flowlens.llm.views import (
    content_features,
    metadata_features,
    pack_features,
    unpack_features,
)
from flowlens.operators.ordered import top_n_per_group
from flowlens.sources.storage import staged

VIEWS = ("content", "metadata")

# Hold out one in every N labelled texts to calibrate the views.
_HOLDOUT_MODULUS = 4
_TASKS_PER_MERGE = 1000


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. ``wanted`` maps each binary label column to the value required to keep a document.

    Models are fitted on at most ``max_labelled`` labelled documents, sampled by key hash. In each of the
    ``exchanges`` rounds, a view pseudo-labels at most ``pseudo_labels`` documents per label and class
    with a predicted probability of at least ``confidence``. Only these samples are collected to the driver.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    metadata: Sequence[str] = ("lang", "source", "n_chars")
    max_labelled: int = 10_000
    exchanges: int = 2
    pseudo_labels: int = 250
    confidence: float = 0.97
    key: str = "doc_id"
    text: str = "text"


@dataclass(frozen=True)
class ViewPair:
    """The calibrated per-view classifiers for one label, and the number of pseudo-labels each was trained on."""

    models: dict[str, LinearModel]
    prior: float
    pseudo_labels: dict[str, int]

    def log_odds(self, features: Mapping[str, Ragged]) -> np.ndarray:
        return (
            sum(model.log_odds(features[view]) for view, model in self.models.items())
            - self.prior
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted models keyed by label. They are small, picklable, and score any DataFrame without a shuffle."""

    settings: CoTrainingConfig
    pairs: dict[str, ViewPair]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``<label>_score`` column with the positive-class probability of each label, and a ``kept`` flag.

        A document is kept if every ``wanted`` value has a probability of at least 0.5 and its text
        is neither null nor blank. Null metadata is treated as a regular feature value.
        """
        score_columns = {
            f"{label}_score": F.col("scores")[label] for label in self.pairs
        }
        return unwrap_rows(self._scored(docs), **score_columns, kept=self._is_kept())

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that :meth:`score` marks as ``kept``, with their original columns."""
        return unwrap_rows(self._scored(docs).where(self._is_kept()))

    def _scored(self, docs: DataFrame) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)
        view_pairs = self.pairs

        @F.arrow_udf(
            StructType([StructField(label, DoubleType()) for label in view_pairs])
        )
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            def score_chunk(chunk: slice) -> pa.Array:
                features = {
                    "content": content_features(texts[chunk]),
                    "metadata": Ragged.of_lists(metadata[chunk]),
                }
                scores = [
                    probability(pair.log_odds(features)) for pair in view_pairs.values()
                ]
                return pa.StructArray.from_arrays(scores, list(view_pairs))

            return pa.concat_arrays([score_chunk(chunk) for chunk in chunks(texts)])

        text = text_of(self.settings.text)
        scores = score(text, metadata_features(docs, self.settings.metadata))
        return wrap_rows(docs, scores=scores, has_words=text.rlike(r"\S"))

    def _is_kept(self) -> Column:
        condition = F.col("has_words")
        for label, required_value in self.settings.wanted.items():
            condition &= F.abs(F.col("scores")[label] - required_value) <= 0.5
        return condition


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Co-train a classifier on ``docs``, a subset of which have a matching key in ``labels``.

    Null labels and labels with a null or unmatched key are ignored. Duplicate labels are resolved by
    majority vote, and ties are discarded. Rows that share a key count once. A label with no examples
    rejects no documents. The result is independent of row order and partitioning.
    """

    @F.arrow_udf("binary")
    def extract_content_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pack_features(content_features(texts[chunk])) for chunk in chunks(texts)]
        )

    configure_arrow_batch_size(docs.sparkSession)
    text = text_of(config.text)
    metadata = metadata_features(docs, config.metadata)
    features = docs.select(
        column(config.key).alias("key"),
        F.xxhash64(text, metadata).alias("example"),
        (F.pmod(F.xxhash64(text), F.lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
        extract_content_features(text).alias("content"),
        metadata.alias("metadata"),
    )
    with staged(features) as corpus:
        return QualityClassifier(config, _cotrain(corpus, labels, config))


def _cotrain(
    corpus: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> dict[str, ViewPair]:
    labelled = _sample_labelled(corpus, labels, config)
    pseudo_labelled = {(label, view): [] for label in config.wanted for view in VIEWS}
    view_pairs = _fit_view_pairs(labelled, pseudo_labelled, config)
    for _ in range(config.exchanges):
        used_tables = [
            labelled,
            *(table for tables in pseudo_labelled.values() for table in tables),
        ]
        used_examples = corpus.sparkSession.createDataFrame(
            pa.concat_tables(table.select(["example"]) for table in used_tables)
        )
        unlabelled = corpus.join(F.broadcast(used_examples), "example", "left_anti")
        new_pseudo_labels = _sample_pseudo_labels(unlabelled, view_pairs, config)
        if not new_pseudo_labels.num_rows:
            break
        for teacher_index, (label, view) in enumerate(pseudo_labelled):
            (student_view,) = set(VIEWS) - {view}
            pseudo_labelled[label, student_view].append(
                new_pseudo_labels.filter(pc.field("teacher") == teacher_index)
            )
        view_pairs = _fit_view_pairs(labelled, pseudo_labelled, config)
    return view_pairs


def _sample_labelled(
    corpus: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    """Collect up to ``max_labelled`` distinct examples, with their ground-truth labels in the ``truths`` struct."""

    def majority_vote(label: str) -> Column:
        positive_rate = F.avg((column(label).cast("int") > 0).cast("int"))
        return F.when(positive_rate != 0.5, positive_rate > 0.5).alias(label)

    sampled_labels = (
        labels.groupBy(column(config.key).alias("key"))
        .agg(F.struct(*map(majority_vote, config.wanted)).alias("truths"))
        .where(
            F.coalesce(*(F.col("truths")[label] for label in config.wanted)).isNotNull()
        )
        .join(corpus.select("key").distinct(), "key")
        .orderBy(F.xxhash64("key"), "key")
        .limit(config.max_labelled)
    )
    labelled_rows = corpus.join(F.broadcast(sampled_labels), "key")
    deduplicated = labelled_rows.groupBy("key").agg(
        F.min(F.struct("example", "held_out", *VIEWS, "truths")).alias("first")
    )
    sample = (
        deduplicated.select("key", "first.*")
        .toArrow()
        .sort_by([("example", "ascending"), ("key", "ascending")])
    )
    return sample.take(np.unique(sample["example"].to_numpy(), return_index=True)[1])


def _sample_pseudo_labels(
    unlabelled: DataFrame, view_pairs: Mapping[str, ViewPair], config: CoTrainingConfig
) -> pa.Table:
    """Score all examples with each (label, view) model, indexed by ``teacher``, and sample confident predictions.

    Sampling is by hash rather than by score, because the most confident examples would lack diversity.
    """
    teacher_models = [
        (view, pair.models[view]) for pair in view_pairs.values() for view in VIEWS
    ]

    @F.arrow_udf("array<double>")
    def predict_probabilities(content: pa.Array, metadata: pa.Array) -> pa.Array:
        def score_chunk(chunk: slice) -> np.ndarray:
            features = {
                "content": unpack_features(content[chunk]),
                "metadata": Ragged.of_lists(metadata[chunk]),
            }
            return np.stack(
                [
                    probability(model.log_odds(features[view]))
                    for view, model in teacher_models
                ],
                axis=1,
            )

        return to_list_array(
            np.concatenate([score_chunk(chunk) for chunk in chunks(content)])
        )

    confident_predictions = (
        unlabelled.select(
            "example",
            F.posexplode_outer(predict_probabilities(*VIEWS)).alias(
                "teacher", "chance"
            ),
        )
        .where(F.greatest("chance", 1 - F.col("chance")) >= config.confidence)
        .select("example", "teacher", (F.col("chance") > 0.5).alias("truth"))
    )
    # Reduce the per-partition top N in two stages so that no single task receives every partition's candidates.
    sampled = confident_predictions.withColumn(
        "tasks", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    for group_keys in (["teacher", "truth", "tasks"], ["teacher", "truth"]):
        sampled = top_n_per_group(
            sampled, group_keys, ["example"], config.pseudo_labels, "rank"
        )
    return (
        unlabelled.join(
            F.broadcast(sampled.drop("tasks", "rank").distinct()), "example"
        )
        .select("example", "teacher", "truth", *VIEWS)
        .distinct()
        .toArrow()
        .sort_by("example")
    )


def _fit_view_pairs(
    labelled: pa.Table,
    pseudo_labelled: Mapping[tuple[str, str], list[pa.Table]],
    config: CoTrainingConfig,
) -> dict[str, ViewPair]:
    """Fit each view on true labels and the other view's pseudo-labels, then calibrate on held-out true labels."""
    holdout_mask = np.asarray(labelled["held_out"], bool)

    def fit_view(
        label: str, view: str, has_label: np.ndarray, targets: np.ndarray
    ) -> LinearModel:
        train_mask = has_label & ~holdout_mask
        calibration_mask = has_label & holdout_mask
        pseudo_tables = pseudo_labelled[label, view]
        train_features = _unpack_view_features(
            [
                labelled[view].filter(train_mask),
                *(table[view] for table in pseudo_tables),
            ]
        )
        train_targets = np.concatenate(
            [
                targets[train_mask],
                *(np.asarray(table["truth"], bool) for table in pseudo_tables),
            ]
        )
        model = LinearModel.fit(train_features, train_targets)
        return model.calibrated(
            _unpack_view_features([labelled[view].filter(calibration_mask)]),
            targets[calibration_mask],
        )

    view_pairs = {}
    for label in config.wanted:
        label_values = pc.struct_field(labelled["truths"], [label])
        has_label, targets = np.asarray(label_values.is_valid(), bool), np.asarray(
            label_values.fill_null(False), bool
        )
        view_pairs[label] = ViewPair(
            models={view: fit_view(label, view, has_label, targets) for view in VIEWS},
            prior=prior_log_odds(targets[has_label]),
            pseudo_labels={
                view: sum(table.num_rows for table in pseudo_labelled[label, view])
                for view in VIEWS
            },
        )
    return view_pairs


def _unpack_view_features(columns: Sequence[pa.ChunkedArray]) -> Ragged:
    """Concatenate one view's feature columns in order and unpack them into a ragged array."""
    values = pa.chunked_array(
        [chunk for feature_column in columns for chunk in feature_column.chunks],
        columns[0].type,
    )
    return (Ragged.of_lists if pa.types.is_nested(values.type) else unpack_features)(
        values.combine_chunks()
    )
