"""Train/test splits, represented by a ``side`` column that is computed without a shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import deterministic_uniform
from flowlens.operators.labels import resolve_class_ids
from flowlens.schema import TEST, TRAIN, HELDOUT_CLASSES

RANDOM = "random"
HOLDOUT = "holdout"
DEFAULT_SEED = 42
DEFAULT_WEIGHTS = (0.75, 0.25)


def _in_classes(classes: Iterable[int | str], labels: Sequence[str]) -> Column:
    return F.col("gt").isNotNull() & F.col("gt").isin(
        resolve_class_ids(classes, labels)
    )


def filter_classes(
    flows: DataFrame, classes: Iterable[int | str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return the flows of the given classes. Listing a class twice does not duplicate its flows."""
    return flows.where(_in_classes(classes, labels))


def exclude_classes(
    flows: DataFrame, classes: Iterable[int | str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return the complement of :func:`filter_classes`, including duplicates and flows with a null class."""
    return flows.where(~_in_classes(classes, labels))


def random_split(
    flows: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side`` using the train and test weights. Assignment depends only on ``row_id`` and the seed."""
    if len(weights) != 2 or min(weights) < 0 or not sum(weights) > 0:
        raise ValueError(
            f"expected a train and a test weight with a positive sum, not {weights}"
        )
    in_train = deterministic_uniform(F.col("row_id"), seed) < weights[0] / sum(weights)
    return flows.withColumn("side", F.when(in_train, TRAIN).otherwise(TEST))


def holdout_split(
    flows: DataFrame,
    classes: Iterable[int | str] = HELDOUT_CLASSES,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add ``side``, holding out entire classes as the test set to simulate unseen attacks.

    Classes are given as ids, or as names to look up in ``labels``.
    """
    return flows.withColumn(
        "side", F.when(_in_classes(classes, labels), TEST).otherwise(TRAIN)
    )


def split_flows(
    flows: DataFrame,
    mode: str = RANDOM,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    classes: Iterable[int | str] = HELDOUT_CLASSES,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add ``side`` using the split strategy selected by ``mode``."""
    if mode == RANDOM:
        return random_split(flows, weights, seed)
    if mode == HOLDOUT:
        return holdout_split(flows, classes, labels)
    raise ValueError(f"unknown split {mode!r}; choose {RANDOM!r} or {HOLDOUT!r}")


def assign_folds(
    flows: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, a deterministic pseudo-random integer from 0 to ``num_folds - 1``."""
    return flows.withColumn(
        "fold", (deterministic_uniform(F.col("row_id"), seed) * num_folds).cast("int")
    )


def select_train_rows(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("side") == TRAIN)


def select_test_rows(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("side") == TEST)


def class_counts(
    flows: DataFrame, classes: Iterable[int] = HELDOUT_CLASSES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the flows of the given classes in each ``by`` group, reporting 0 for absent classes."""
    class_ids = resolve_class_ids(classes)
    counts = F.array(*(F.count_if(F.col("gt") == gt) for gt in class_ids)).cast(
        "array<bigint>"
    )
    group_counts = flows.groupBy(*by).agg(
        counts.alias("counts"),
        F.count("*").alias("set_rows"),
        F.count_if(F.col("gt").isin(class_ids)).alias("chosen_rows"),
    )
    return group_counts.select(
        "*", F.posexplode("counts").alias("position", "class_rows")
    ).select(
        *by,
        F.lit(class_ids).cast("array<int>")[F.col("position")].alias("gt"),
        "class_rows",
        "set_rows",
        F.try_divide("class_rows", "set_rows").alias("class_share"),
        (F.col("chosen_rows") == F.col("set_rows")).alias("only_held_out"),
    )
