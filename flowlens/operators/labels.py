"""Encode labels as integer class ids."""

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.values import quoted, string_array_literal
from flowlens.operators.joins import join_lookup
from flowlens.operators.ordered import add_row_numbers
from flowlens.schema import BENIGN_CLASS, BENIGN_LABEL, HELDOUT_ATTACKS
from flowlens.session import MAX_CLASSES, local_table, get_size_limit
from flowlens.sources.storage import pin

# Dictionaries with up to this many labels are inlined in the query plan as literals.
_MAX_LITERAL_LABELS = 1000


def build_label_dictionary(
    flows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per label, with ``gt`` as its 0-based rank in code-point order within ``group_cols``.

    Small label sets, the usual case, become a local table; larger ones are ranked on the cluster.
    """
    labels = (
        flows.select(*group_cols, "label").where(F.col("label").isNotNull()).distinct()
    )
    label_rows = labels.take(_MAX_LITERAL_LABELS + 1)
    if len(label_rows) > _MAX_LITERAL_LABELS:
        numbered = add_row_numbers(labels, group_cols, "label", "gt")
        return pin(numbered.withColumn("gt", F.col("gt").cast("int")))
    entries = [
        (*row, gt)
        for _, group in groupby(sorted(label_rows), key=lambda row: row[:-1])
        for gt, row in enumerate(group)
    ]
    return local_table(
        flows.sparkSession, entries, labels.withColumn("gt", F.lit(0)).schema
    )


def encode_labels(flows: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Add the class id ``gt``, using the given dictionary or one built from the flows' own labels.

    Labels missing from the dictionary are encoded as null.
    """
    flows = flows.drop("gt")
    if dictionary is None:
        dictionary = build_label_dictionary(flows)
    join_keys = [name for name in dictionary.columns if name != "gt"]
    if join_keys == ["label"] and dictionary.isLocal():
        entries = dictionary.take(_MAX_LITERAL_LABELS + 1)
        if len(entries) <= _MAX_LITERAL_LABELS:
            class_ids = F.expr(
                f"cast(array({', '.join(str(entry.gt) for entry in entries)}) AS array<int>)"
            )
            label_to_id = F.map_from_arrays(
                string_array_literal(entry.label for entry in entries), class_ids
            )
            return flows.withColumn("gt", label_to_id[F.col("label")])
    return join_lookup(flows, dictionary, join_keys, "left").selectExpr(
        *map(quoted, flows.columns), "gt"
    )


def class_labels(dictionary: DataFrame) -> tuple[str, ...]:
    """Return the labels ordered by class id, as a model stores them.

    A forest keeps a count per class in every node, so the session limits the number of classes.
    """
    max_classes = get_size_limit(dictionary.sparkSession, MAX_CLASSES)
    entries = dictionary.select("gt", "label").take(max_classes + 1)
    if len(entries) > max_classes:
        raise ValueError(
            f"more than {max_classes} labels; unless the label is free text, raise {MAX_CLASSES}"
        )
    return tuple(label for _, label in sorted(entries))


def resolve_class_ids(
    classes: Iterable[int | str], labels: Sequence[str] = ()
) -> list[int]:
    """Resolve classes given by id or label to a sorted list of distinct ids."""
    classes = list(classes)
    unknown_labels = [
        name for name in classes if isinstance(name, str) and name not in labels
    ]
    if unknown_labels:
        raise ValueError(f"no class is labelled {unknown_labels}")
    return sorted(
        {labels.index(name) if isinstance(name, str) else int(name) for name in classes}
    )


def compare_dictionaries(flows: DataFrame) -> DataFrame:
    """Return each dataset's label dictionary, flagging ids that do not map to their expected label.

    Ids are ranks, so one missing or misspelled label shifts all the ids after it.
    """
    counts = pin(flows.groupBy("dataset", "label").agg(F.count("*").alias("flows")))
    totals = counts.groupBy("dataset").agg(F.sum("flows").alias("dataset_flows"))
    encoded = encode_labels(counts, build_label_dictionary(counts, ["dataset"]))
    id_to_label = {BENIGN_CLASS: BENIGN_LABEL, **HELDOUT_ATTACKS}
    expected = F.map_from_arrays(
        F.lit(list(id_to_label)), string_array_literal(id_to_label.values())
    )[F.col("gt")]
    num_matching_datasets = F.count("*").over(Window.partitionBy("label", "gt"))
    return join_lookup(encoded, totals, ["dataset"]).select(
        "dataset",
        "label",
        "gt",
        "flows",
        (F.col("flows") / F.col("dataset_flows")).alias("flow_share"),
        expected.alias("intended_label"),
        F.coalesce(expected != F.col("label"), F.lit(False)).alias("shifted"),
        (num_matching_datasets == totals.count()).alias("same_everywhere"),
    )
