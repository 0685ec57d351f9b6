"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

Under any global shingle ordering, two similar sets must have overlapping prefixes. Each ordering
therefore gives a filter with no false negatives, and a candidate pair must pass all of them:

1. Hash order. This needs no statistics and reads a third of each set. It prunes most documents,
   because too few of their prefix shingles occur in other prefixes. Exact duplicates are collapsed.
2. Ascending frequency among the remaining texts, which keeps boilerplate out of the prefixes. Texts are
   assigned to blocks of bounded size and compared with members of other blocks that share a prefix shingle.
3. Additional independent hash orders, applied pairwise within each block pair. The remaining
   candidates are verified by counting their overlap.

Shingles are compared as 64-bit hashes. Joins on them rely on adaptive query execution to handle skew.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import wrap_rows, column, content_key, text_of, unwrap_rows
from flowlens.llm.components import connected_components, merge_priority
from flowlens.llm.ragged import Ragged, chunks
from flowlens.llm.resources import configure_arrow_batch_size
from flowlens.llm.shingles import PairwiseSetComparator, shingle_sets
from flowlens.operators.joins import join_lookup, join_sparse, join_wide
from flowlens.operators.ordered import top_n_per_group
from flowlens.sources.storage import stage_as_parquet, staged

# The hash-order prefix is extended beyond its minimum length by one shingle per this many in the set.
_PREFIX_EXTENSION = 12
# Approximate maximum number of texts per block, regardless of how short they are.
_MAX_BLOCK_SIZE = 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Texts match if their ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings affect the execution plan but never the result. Pairs are filtered under
    ``orders`` orderings. A block holds about ``block_shingles`` shingles. Blocks that share a prefix
    shingle are first compared with only ``hosts`` of those blocks; a second pass covers any that
    are still unconnected.
    """

    words: int = 5
    threshold: float = 0.75
    orders: int = 3
    block_shingles: int = 1 << 17
    hosts: int = 24

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.orders, self.block_shingles, self.hosts) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the other settings be positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with a match."""
        return _ceil_div(size * self.ratio.numerator, self.ratio.denominator)


class JaccardJoin:
    """Find near-duplicate texts in a DataFrame of documents.

    Each row is a separate document, regardless of its key. Exact duplicates match each other; null
    texts and texts without words match nothing. The input is scanned several times and must not change.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: JaccardJoinConfig = JaccardJoinConfig(),
        key: str = "doc_id",
        text: str = "text",
    ):
        configure_arrow_batch_size(docs.sparkSession)
        self._settings = settings
        self._docs = wrap_rows(
            docs,
            doc_id=column(key),
            text=text_of(text),
            content=content_key(text_of(text)),
        )
        with _eager_shuffle_cleanup(docs.sparkSession):
            with staged(_compute_fingerprints(self._docs, settings)) as fingerprints:
                self._texts = stage_as_parquet(
                    _flag_candidate_texts(fingerprints, settings)
                )
                self._prints = stage_as_parquet(
                    fingerprints.select("doc_id", "content", "size")
                )
            with staged(
                _load_candidate_shingles(
                    self._docs, self._texts.where("suspect"), settings
                )
            ) as sets:
                self._sets = stage_as_parquet(
                    _order_shingles_by_frequency(sets, settings)
                )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

        A component contains all transitively matching documents. Its id is their smallest key, and is
        null only if all keys are null. Comparisons within an already connected group are skipped, so
        the cost of a large cluster of near-duplicates is linear in its size.
        """
        doc_sizes = self._prints.select(
            "doc_id", "content", F.col("size").alias("n_shingles")
        )
        return join_lookup(doc_sizes, self._groups, ["content"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            F.coalesce("documents", F.lit(1)).alias("component_size"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest key in each component, with its original columns.

        Null keys sort last. Ties are broken by a hash of the text, then arbitrarily.
        """
        grouped = join_sparse(self._docs.drop("text"), self._groups, ["content"])
        is_singleton = F.col("leader").isNull()
        is_representative = F.col("leader") == _representative_sort_key()
        if (
            self._prints.groupBy("content", "doc_id")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return unwrap_rows(grouped.where(is_singleton | is_representative))
        return unwrap_rows(
            grouped.where(is_singleton).unionByName(
                grouped.where(is_representative).dropDuplicates(["content"])
            )
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as ``a``, ``b`` and ``similarity``.

        Each text is identified by the smallest key among its exact duplicates. Unlike
        :meth:`components`, this is quadratic in the size of a cluster.
        """
        keys = self._texts.select("node", "standing.doc_id")
        return (
            self._links.join(keys.toDF("a", "x"), "a")
            .join(keys.toDF("b", "y"), "b")
            .select(
                F.least("x", "y").alias("a"),
                F.greatest("x", "y").alias("b"),
                "similarity",
            )
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``first_copy`` and ``n_links`` for each document.

        ``first_copy`` is the key that identifies its text in :meth:`pairs`. ``n_links`` is the number of
        other documents it matches, including exact duplicates. A text without words has no matches and
        is its own ``first_copy``. Exact duplicates are counted rather than paired; otherwise the cost
        is the same as for :meth:`pairs`.
        """
        directed_edges = self._links.selectExpr(
            "stack(2, a, b, b, a) AS (node, partner)"
        )
        neighbor_counts = (
            directed_edges.join(
                self._texts.select(F.col("node").alias("partner"), "copies"), "partner"
            )
            .groupBy("node")
            .agg(F.sum("copies").alias("partners"))
        )
        match_counts = self._texts.join(neighbor_counts, "node", "left").select(
            "content",
            "standing",
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
        return join_lookup(
            self._prints, stage_as_parquet(match_counts), ["content"], "left"
        ).select(
            "doc_id",
            F.coalesce("standing.doc_id", "doc_id").alias("first_copy"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All pairs of nodes that meet the similarity threshold."""
        postings = _build_postings(self._sets, self._settings)
        cells = stage_as_parquet(_aggregate_posting_cells(postings, F.lit(0)))
        block_pairs = _build_block_pairs(self._sets, postings, cells, cells)
        return stage_as_parquet(
            _compare_block_pairs(
                block_pairs,
                self._settings,
                _all_edges,
                "a long, b long, similarity double",
            )
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """The component's representative (``leader``) and size for each text in a multi-document component."""
        with _eager_shuffle_cleanup(self._docs.sparkSession):
            members = stage_as_parquet(
                self._texts.join(
                    _find_components(self._sets, self._settings), "node", "left"
                )
                .where("component IS NOT NULL OR copies > 1")
                .select(
                    "content",
                    "standing",
                    "copies",
                    F.coalesce("component", "node").alias("component"),
                )
            )
            representatives = members.groupBy("component").agg(
                F.min("standing").alias("leader"), F.sum("copies").alias("documents")
            )
            return stage_as_parquet(
                members.join(stage_as_parquet(representatives), "component").select(
                    "content", "leader", "documents"
                )
            )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its result is written, instead of at the next GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _representative_sort_key() -> Column:
    """Return the sort key used to pick a component's representative document, with null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")


def _compute_fingerprints(docs: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    """Compute each document's ``node`` id, shingle set ``size`` and extended hash-order ``prefix``."""

    @F.arrow_udf("size long, prefix array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        def fingerprint_chunk(rows: slice) -> pa.Array:
            sets = shingle_sets(texts[rows], settings.words)
            max_missing = (
                sets.lengths
                * (1 - settings.ratio).numerator
                // (1 - settings.ratio).denominator
            )
            prefixes = sets.heads(
                max_missing
                + (sets.lengths + _PREFIX_EXTENSION - 1) // _PREFIX_EXTENSION
            )
            return pa.StructArray.from_arrays(
                [sets.lengths, prefixes.as_lists()], ["size", "prefix"]
            )

        return pa.concat_arrays([fingerprint_chunk(rows) for rows in chunks(texts)])

    fingerprints = docs.select("doc_id", "content", fingerprint("text").alias("print"))
    return fingerprints.select(
        F.monotonically_increasing_id().alias("node"), "doc_id", "content", "print.*"
    )


def _flag_candidate_texts(
    fingerprints: DataFrame, settings: JaccardJoinConfig
) -> DataFrame:
    """Return one row per distinct non-empty text, flagged ``suspect`` if it passes the hash-order filter.

    If prefixes are ``k`` shingles longer than the number that a match may be missing, matching sets
    share at least ``k`` prefix shingles. The smallest possible match gives the lower bound on ``k``.
    """
    content_hash = F.xxhash64("content").alias("owner")
    unshared_counts = (
        fingerprints.select(content_hash, "prefix")
        .select("owner", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .where("owner = other")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    distinct_texts = (
        fingerprints.where("size > 0")
        .groupBy(content_hash, "content", "size")
        .agg(
            F.min("node").alias("node"),
            F.min(_representative_sort_key()).alias("standing"),
            F.count("*").alias("copies"),
        )
    )
    size = F.col("size")
    prefix_length = F.least(
        size, size - settings.least_overlap(size) + _ceil_div(size, _PREFIX_EXTENSION)
    )
    is_candidate = prefix_length - F.zeroifnull("unshared") >= _ceil_div(
        settings.least_overlap(size), _PREFIX_EXTENSION
    )
    return (
        distinct_texts.join(unshared_counts, "owner", "left")
        .withColumn("suspect", is_candidate)
        .drop("owner", "unshared")
    )


def _load_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, settings: JaccardJoinConfig
) -> DataFrame:
    """Compute the full ``shingles`` set of each candidate text from its representative document."""

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shingle_sets(texts[rows], settings.words).as_lists()
                for rows in chunks(texts)
            ]
        )

    texts = join_wide(
        docs.select(_representative_sort_key().alias("standing"), "text"),
        candidates.select("standing", "node", "size"),
        ["standing"],
    )
    return texts.select("node", "size", compute_shingles("text").alias("shingles"))


def _order_shingles_by_frequency(
    sets: DataFrame, settings: JaccardJoinConfig
) -> DataFrame:
    """Sort each set's ``shared`` shingles by ascending frequency and drop sets that share too few to match.

    Also adds ``prefix_length``, the number of shared shingles in the prefix, and the blocking key
    ``anchor``. Shingles unique to one set come first in every ordering, so they only shorten the prefix.
    """
    shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = stage_as_parquet(
        shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    )
    ranked = (
        shingles.join(frequencies.hint("shuffle_hash"), "shingle")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_set(F.struct("texts", "shingle"))).alias("ranked"))
        .withColumn(
            "prefix_length",
            (F.size("ranked") - settings.least_overlap(F.col("size")) + 1).cast("int"),
        )
        .where("prefix_length > 0")
    )

    # Near-duplicates usually share their largest shingle of near-median frequency, a range that excludes edits and boilerplate.
    median = "ranked[int(size(ranked) / 2)].texts"
    near_median = F.expr(
        f"filter(ranked, entry -> 2 * entry.texts >= {median} AND entry.texts <= 2 * {median})"
    )
    anchor = F.array_max(near_median["shingle"]).alias("anchor")
    return ranked.select(
        "node", "size", "prefix_length", anchor, F.col("ranked.shingle").alias("shared")
    )


def _assign_blocks(sets: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    """Add a ``block`` id per anchor, salting oversized anchors into as few blocks as needed."""
    weight = F.greatest("size", F.lit(settings.block_shingles // _MAX_BLOCK_SIZE))
    block_counts = sets.groupBy("anchor").agg(
        _ceil_div(F.sum(weight), settings.block_shingles).alias("blocks")
    )
    with_block_counts = join_lookup(
        sets, stage_as_parquet(block_counts.where("blocks > 1")), ["anchor"], "left"
    )
    return with_block_counts.withColumn(
        "block", F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )


def _build_postings(sets: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    """Build an inverted index with one row per text and prefix shingle.

    ``reach`` is an upper bound on the size of any match whose first common shingle is this one.
    """
    numerator, denominator = settings.ratio.as_integer_ratio()
    remaining = F.col("n_shared").cast("long") - F.col("place")
    max_match_size = _ceil_div(
        remaining * (numerator + denominator), numerator
    ) - F.col("size")
    prefix = F.posexplode(F.slice("shared", 1, F.col("prefix_length"))).alias(
        "place", "shingle"
    )
    return (
        _assign_blocks(sets, settings)
        .select("node", "size", "block", F.size("shared").alias("n_shared"), prefix)
        .select("shingle", "block", "node", "size", max_match_size.alias("reach"))
    )


def _aggregate_posting_cells(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Aggregate postings into one cell per shingle and block. The aggregate ``sort_key`` orders cells for pairing."""
    return postings.groupBy("shingle", "block").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        sort_key.alias("turn"),
    )


def _build_block_pairs(
    sets: DataFrame, postings: DataFrame, cells: DataFrame, host_cells: DataFrame
) -> DataFrame:
    """Pair each host cell with itself and with later cells of the same shingle, and return the sets to compare.

    Two blocks form one group for all the shingles they share, containing only the members of those cells.
    """
    guest, host = F.col("guest"), F.col("host")
    cell = F.struct("turn", "block", "members", "size", "reach")
    paired_cells = (
        cells.select("shingle", cell.alias("guest"))
        .join(host_cells.select("shingle", cell.alias("host")), "shingle")
        .where((guest > host) | ((guest == host) & (host["members"] > 1)))
        .where((guest["reach"] >= host["size"]) & (host["reach"] >= guest["size"]))
        .select(
            "shingle",
            F.least(guest["block"], host["block"]).alias("first_block"),
            F.greatest(guest["block"], host["block"]).alias("second_block"),
        )
        .withColumn(
            "block", F.explode(F.array_distinct(F.array("first_block", "second_block")))
        )
    )
    pair_members = (
        paired_cells.join(postings, ["shingle", "block"])
        .select("first_block", "second_block", "node")
        .distinct()
    )
    return pair_members.join(sets.drop("anchor"), "node")


def _compare_block_pairs(
    block_pairs: DataFrame,
    settings: JaccardJoinConfig,
    build_edges: Callable[[np.ndarray, PairwiseSetComparator], dict],
    schema: str,
) -> DataFrame:
    def compare(members: pa.Table) -> pa.Table:
        members = members.sort_by("precedence").combine_chunks().to_batches()[0]
        sizes = members["size"].to_numpy()
        prefix_lengths = members["prefix_length"].to_numpy()
        shared = Ragged.of_lists(members["shared"])
        comparison = PairwiseSetComparator(
            shared, sizes, prefix_lengths, settings.ratio, settings.orders
        )
        return pa.table(build_edges(members["node"].to_numpy(), comparison))

    with_priority = block_pairs.withColumn("precedence", merge_priority(F.col("node")))
    return (
        with_priority.groupBy("first_block", "second_block")
        .applyInArrow(compare, schema)
        .distinct()
    )


def _spanning_edges(nodes: np.ndarray, comparison: PairwiseSetComparator) -> dict:
    edges = [
        (root, member) for root, *members in comparison.groups() for member in members
    ]
    a, b = np.array(edges, int).reshape(-1, 2).T
    return {"a": nodes[a], "b": nodes[b]}


def _all_edges(nodes: np.ndarray, comparison: PairwiseSetComparator) -> dict:
    indices = np.arange(len(nodes))
    neighbors, similarities = zip(
        *(comparison.partners(index, indices > index) for index in indices)
    )
    return {
        "a": np.repeat(nodes, [len(matches) for matches in neighbors]),
        "b": nodes[np.concatenate(neighbors)],
        "similarity": np.concatenate(similarities),
    }


def _find_components(sets: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""

    def find_edges(
        postings: DataFrame, cells: DataFrame, host_cells: DataFrame
    ) -> DataFrame:
        return stage_as_parquet(
            _compare_block_pairs(
                _build_block_pairs(sets, postings, cells, host_cells),
                settings,
                _spanning_edges,
                "a long, b long",
            )
        )

    postings = _build_postings(sets, settings)
    cells = stage_as_parquet(_aggregate_posting_cells(postings, -F.count("*")))
    top_cells = stage_as_parquet(
        top_n_per_group(
            cells, ["shingle"], ["turn", "block"], settings.hosts + 1, "rank"
        )
    )
    edges = find_edges(
        postings, cells, top_cells.where(F.col("rank") <= settings.hosts)
    )
    components = connected_components(edges)
    hot_shingles = top_cells.where(F.col("rank") > settings.hosts).select("shingle")
    if hot_shingles.isEmpty():
        return components

    # For a hot shingle, only texts outside its largest component can still merge components.
    labelled_postings = stage_as_parquet(
        postings.join(hot_shingles, "shingle", "left_semi")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    largest_component = F.max(F.struct("members", "component"))["component"]
    shingle_stats = stage_as_parquet(
        labelled_postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            largest_component.alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    postings = stage_as_parquet(
        labelled_postings.join(shingle_stats, "shingle")
        .where("reach >= least_size AND size <= most_reach")
        .withColumn("settled", (F.col("component") == F.col("largest")).cast("int"))
        .withColumn("block", F.xxhash64("block", "settled"))
    )
    cells = stage_as_parquet(_aggregate_posting_cells(postings, F.min("settled")))
    second_pass_edges = find_edges(postings, cells, cells.where("turn = 0"))
    return (
        components
        if second_pass_edges.isEmpty()
        else connected_components(edges.union(second_pass_edges))
    )
