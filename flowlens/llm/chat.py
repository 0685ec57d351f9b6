"""Render chat logs for training, after collapsing the snapshots that a growing chat leaves behind.

A service that logs the whole history with every request stores a chat of ten turns ten times. Each
turn gets a rolling hash of its conversation up to there. A conversation whose last hash turns up
inside another is a snapshot of that one, and is dropped. Only built-in functions run.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import column, content_key, text_of
from flowlens.llm.spans import prefix_scan
from flowlens.operators.joins import join_sparse
from flowlens.operators.key_filter import apply_bloom_filter
from flowlens.operators.ordered import running_sums, slice_by_range
from flowlens.sources.storage import pin, stage_as_parquet

_HASH_LANES = ("low", "high")
_HEX_DIGITS_PER_LANE = 15
_PART_KEYS = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing`` and ``gap``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, turn: Column) -> Column:
        """A struct of ``role`` and ``text`` with its markup."""
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))
        return F.concat(header, turn["text"], F.lit(self.closing + self.gap))

    def trained_spans(self, turns: Column, rendered: Column) -> Column:
        """Where the trained role's texts and closing markers lie once the rendered turns are joined."""

        def span(turn: Column, reach: Column) -> Column:
            end = reach.cast("long") - len(self.gap)
            start = end - len(self.closing) - F.length(turn["text"])
            return F.when(
                turn["role"] == self.trained_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        reaches = prefix_scan(F.transform(rendered, F.length), add)
        return F.filter(F.zip_with(turns, reaches, span), F.isnotnull)

    def is_imitated(self, turn: Column) -> Column:
        """Whether a turn's own content holds a marker, and so could pass for several turns."""
        markers = F.lit([self.opening.strip(), self.closing.strip()])
        content = F.concat(turn["role"], turn["text"])
        return F.exists(
            markers, lambda marker: (marker != "") & content.contains(marker)
        )


def _turn_with_sort_key(turn: Column) -> Column:
    """A struct of ``turn``, ``role`` and ``text`` with a sortable, non-null ``place`` for its number."""
    number = turn["turn"]
    role = turn["role"]
    text = turn["text"]
    said = content_key(F.concat_ws(":", F.length(role), role, text))
    place = F.struct(
        number.isNull().alias("unnumbered"), number.alias("turn"), said.alias("said")
    )
    return F.struct(place.alias("place"), role.alias("role"), text.alias("text"))


def _normalize_turns(logs: DataFrame) -> DataFrame:
    """The logs with non-null keys: the ``conversation``, and the turn's ``place`` in it."""
    role = F.coalesce(F.make_valid_utf8("role"), F.lit("unknown"))
    turn = F.struct(
        column("turn").alias("turn"), role.alias("role"), text_of("text").alias("text")
    )
    conversation = F.struct(column("conv_id").isNull().alias("unnamed"), "conv_id")
    return logs.select(
        conversation.alias("conversation"), _turn_with_sort_key(turn).alias("turn")
    ).select("conversation", "turn.*")


def _compute_prefix_hashes(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each distinct turn its rendered ``start``, and the hash of the ``prefix`` that it ends.

    The hash rolls on by adding a digest of each turn and its position. Being a sum, it is computed
    in slices of bounded size however long a conversation is, and no text is shuffled for it.
    """
    chars = F.length(template.render(F.struct("role", "text")))
    slim = turns.select("conversation", "place", chars.alias("chars")).distinct()
    sliced = slice_by_range(slim, ["conversation"], "place").withColumn(
        "turns", F.lit(1)
    )
    counted = running_sums(sliced, ["conversation"], "place", ["turns", "chars"])
    digest = F.sha2(F.concat_ws(":", "turns_so_far", F.hex("place.said")), 256)
    lanes = {
        lane: F.conv(
            F.substring(
                digest, 1 + number * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE
            ),
            16,
            10,
        ).cast("decimal(28,0)")
        for number, lane in enumerate(_HASH_LANES)
    }
    rolled = running_sums(
        pin(counted.withColumns(lanes)), ["conversation"], "place", _HASH_LANES
    )
    return stage_as_parquet(
        rolled.select(
            "conversation",
            "place",
            (F.col("chars_so_far") - F.col("chars")).alias("start"),
            content_key(
                F.concat_ws(":", "turns_so_far", "low_so_far", "high_so_far")
            ).alias("prefix"),
            (F.col("turns_so_far") == F.col("turns_total")).alias("is_last"),
        )
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    """The first of each set of equal conversations that no longer one starts with."""
    whole = prefixes.where("is_last").groupBy("prefix")
    continued = prefixes.where("NOT is_last").select("prefix").distinct()
    return (
        whole.agg(
            F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
        )
        .join(continued, "prefix", "left_anti")
        .drop("prefix")
    )


def maximal_conversations(logs: DataFrame) -> DataFrame:
    """The ``conv_id`` and ``n_copies`` of the conversations that :func:`format_chats` keeps."""
    return _filter_maximal(
        _compute_prefix_hashes(_normalize_turns(logs), ChatTemplate())
    ).select("conversation.conv_id", "n_copies")


def format_chats(
    logs: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """Render the maximal conversations among rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations are compared by their roles and texts in order of ``turn``, whatever the numbers.
    Branches of one beginning all stay, and of ``n_copies`` equal conversations that with the smallest
    id. Repeated rows count once. Turns without a number come last, and those that share one are put
    in a fixed order by their content. Rows without an id form one conversation, a null role is
    ``unknown``, a null text is empty, and other columns are ignored.

    A conversation is one row, unless it exceeds ``part_chars`` characters. Then it goes on in further
    rows of whole turns, whose ``start`` says where their ``text`` belongs. ``trained_spans`` are the
    offsets in ``text`` of what the trained role says, closing marker included. ``imitates_markup``
    warns that some turn holds a marker of the template.
    """
    turns = _normalize_turns(logs)
    prefixes = _compute_prefix_hashes(turns, template).withColumn(
        "part", F.expr(f"start DIV {int(part_chars)}")
    )
    parts = prefixes.groupBy(*_PART_KEYS).agg(F.min("start").alias("start"))
    kept = stage_as_parquet(parts.join(_filter_maximal(prefixes), "conversation"))
    overflow = prefixes.where("part > 0").select("conversation", "place", "part")
    dealt = join_sparse(turns, overflow, ["conversation", "place"]).withColumn(
        "part", F.zeroifnull("part")
    )

    # With the key in its stored type, the join reuses the grouping's partitions: text is shuffled once.
    gathered = (
        apply_bloom_filter(dealt, kept, _PART_KEYS)
        .withColumn(
            "conversation",
            F.col("conversation").cast(kept.schema["conversation"].dataType),
        )
        .groupBy(*_PART_KEYS)
        .agg(F.collect_set(F.struct("place.turn", "role", "text")).alias("turns"))
        .join(kept.hint("shuffle_hash"), _PART_KEYS)
        .withColumn("turns", F.sort_array(F.transform("turns", _turn_with_sort_key)))
    )
    return gathered.withColumn(
        "rendered", F.transform("turns", template.render)
    ).select(
        "conversation.conv_id",
        "start",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join("rendered", "").alias("text"),
        template.trained_spans(F.col("turns"), F.col("rendered")).alias(
            "trained_spans"
        ),
        F.exists("turns", template.is_imitated).alias("imitates_markup"),
    )
