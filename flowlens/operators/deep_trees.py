"""Train deep trees in two phases whose cost is linear in the number of rows.

1. The *top tree* consists of the nodes with more rows than one task should hold. It is grown level by level:
   tasks compute class histograms of their local rows, which are summed per tree to choose the splits.
2. The rows of the remaining branches are shuffled, in *branch groups* of at most ``spark.flowlens.rowsPerTask``,
   to tasks that train those branches locally down to the leaves.

Each level scans all rows, even if few of them contribute to its histograms. So once most of a tree's rows have left
the top tree, the last branches are trained locally too, provided none exceeds four times the group size limit.

The many small nodes never shuffle histograms. The boundary between the phases does not affect the resulting trees.
A tree with few nodes relative to its rows uses only phase 1, since its histograms are far smaller than the rows.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.batches import pack, to_list_array, to_matrix, unpack
from flowlens.functions.gini import (
    NUM_BINS,
    Nodes,
    SplitConfig,
    gather_bins,
    take_unchecked,
)
from flowlens.operators.forests import TREE_SCHEMA, serialize_tree
from flowlens.session import (
    ROWS_PER_TASK,
    local_table,
    map_concurrently,
    get_size_limit,
)
from flowlens.sources.storage import pin

MAX_DEPTH = 30
_BLOCKS_PER_TASK = 8
_BINS_OF_BRANCHES_PER_TASK = 8
_BRANCH_GROUPS_PER_LAST_BRANCH = 4
_CACHE_BLOCK_ROWS = 1000
# Fully distributed training limits for the deepest level: total class counts, and nodes per full branch group.
_MOST_COUNTS, _MOST_NODES_PER_LOT = 1 << 15, 128
_TREE_PARTS_SCHEMA = "tree_no int, part binary"
# Bootstrap weights are drawn from the Poisson(1) CDF, scaled to 16 bits.
_POISSON_CDF = (
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(8)])
    .round()
    .astype(np.uint16)
)
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(2**16), "right").astype(
    np.uint8
)


def build_binned_blocks(
    examples: DataFrame, thresholds: list[list[float]]
) -> DataFrame:
    """Materialize each partition of ordered examples as one row: partition ID, labels and binned features."""

    def to_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_chunks, bin_chunks = [], []
        for batch in filter(len, batches):
            partition_id = batch["number"][0].as_py()
            values = to_matrix(batch["features"]).T
            label_chunks.append(batch["gt"].to_numpy())
            bin_chunks.append(
                np.array(list(map(np.searchsorted, thresholds, values)), np.uint8)
            )
        if label_chunks:
            labels = np.concatenate(label_chunks)
            block = (
                partition_id,
                labels.astype(np.min_scalar_type(labels.max())),
                np.hstack(bin_chunks),
            )
            yield pa.record_batch({"block": [pack(block)]})

    with_partition_id = examples.select(
        F.spark_partition_id().alias("number"), F.col("gt").cast("int"), "features"
    )
    return pin(with_partition_id.mapInArrow(to_block, "block binary"))


def grow_deep_trees(
    blocks: DataFrame,
    rule: SplitConfig,
    groups: Sequence[Sequence[int]],
    thresholds: list[list[float]],
    class_sizes: list[int],
    max_concurrent_groups: int,
) -> DataFrame:
    """Train the trees in ``groups`` and materialize them as ``TREE_SCHEMA`` rows. Each group shares one shuffle."""
    if rule.max_depth > MAX_DEPTH:
        raise ValueError(
            f"a tree can have depth {MAX_DEPTH} at most, not {rule.max_depth}"
        )
    spark = blocks.sparkSession
    max_rows = get_size_limit(spark, ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    blocks = blocks.coalesce(
        cores * math.ceil(blocks.rdd.getNumPartitions() / _BLOCKS_PER_TASK / cores)
    )
    # A tiny dataset can yield an empty bootstrap sample; that tree keeps this root and predicts the overall class mix.
    root = Nodes.leaves(np.ones(1, np.int64), np.array([class_sizes], float))
    top_trees = {tree: root for group in groups for tree in group}
    frontier = top_trees
    fully_distributed = _can_grow_fully_distributed(rule, sum(class_sizes) // max_rows)
    while oversized := _find_oversized_nodes(
        frontier, rule, 0 if fully_distributed else max_rows, sum(class_sizes)
    ):
        splits = _split_level(
            blocks,
            rule,
            {
                tree: (_splits_by_path(top_trees[tree]), oversized[tree])
                for tree in oversized
            },
        )
        top_trees = top_trees | {
            tree: Nodes.joined([*parts, top_trees[tree]])
            for tree, parts in splits.items()
        }
        frontier = {tree: Nodes(*children) for tree, (_, children) in splits.items()}

    def train_branches(group: Sequence[int]) -> DataFrame:
        plans = {
            tree: (
                _splits_by_path(top_trees[tree]),
                _assign_branch_groups(top_trees[tree], rule, max_rows),
            )
            for tree in group
        }
        num_branch_groups = math.ceil(len(group) * sum(class_sizes) / max_rows)
        return _finish_branches(
            blocks,
            rule,
            plans,
            max(
                min(num_branch_groups, cores),
                num_branch_groups // _BINS_OF_BRANCHES_PER_TASK,
            ),
        )

    branch_dfs = (
        []
        if fully_distributed
        else map_concurrently(spark, train_branches, groups, max_concurrent_groups)
    )
    top_df = local_table(
        spark,
        [(tree, pack(top_tree)) for tree, top_tree in top_trees.items()],
        _TREE_PARTS_SCHEMA,
    )
    parts = reduce(
        DataFrame.union,
        (df.withColumn("is_top", F.lit(df is top_df)) for df in [*branch_dfs, top_df]),
    )
    num_partitions = min(len(top_trees), max(cores, sum(class_sizes) // max_rows))
    return pin(
        _assemble_trees(parts.repartition(num_partitions, "tree_no"), thresholds)
    )


def _can_grow_fully_distributed(rule: SplitConfig, num_branch_groups: int) -> bool:
    max_leaves = 1 << rule.max_depth
    return (
        max_leaves * rule.classes <= _MOST_COUNTS
        and max_leaves <= num_branch_groups * _MOST_NODES_PER_LOT
    )


def _find_oversized_nodes(
    frontier: dict[int, Nodes], rule: SplitConfig, max_rows: int, total_rows: int
) -> dict[int, list[int]]:
    """Return the paths of splittable nodes above ``max_rows``, for each tree that needs another distributed level."""
    paths = {}
    for tree, nodes in frontier.items():
        sizes = nodes.counts.sum(axis=1)
        oversized = rule.may_split(nodes) & (sizes > max_rows)
        if (
            2 * sizes[oversized].sum() > total_rows
            or (sizes[oversized] > _BRANCH_GROUPS_PER_LAST_BRANCH * max_rows).any()
        ):
            paths[tree] = nodes.path[oversized].tolist()
    return paths


def _splits_by_path(top_tree: Nodes) -> dict[int, tuple[int, int]]:
    columns = top_tree.path.tolist(), top_tree.feature.tolist(), top_tree.cut.tolist()
    return {
        path: (feature, cut) for path, feature, cut in zip(*columns) if feature >= 0
    }


def _assign_branch_groups(
    top_tree: Nodes, rule: SplitConfig, max_rows: int
) -> dict[int, int]:
    """Map each unfinished branch's path to a branch group ID, bin-packing small branches together."""
    sizes = top_tree.counts.sum(axis=1)
    unfinished = (
        (top_tree.feature < 0)
        & rule.may_split(top_tree)
        & (sizes <= _BRANCH_GROUPS_PER_LAST_BRANCH * max_rows)
    )
    group_by_path = {}
    group_id = 0
    remaining = max_rows
    for size, path in sorted(
        zip(sizes[unfinished].tolist(), top_tree.path[unfinished].tolist())
    ):
        if size > remaining:
            group_id, remaining = group_id + 1, max_rows
        group_by_path[path], remaining = group_id, remaining - size
    return group_by_path


def _bootstrap_weights(seed: int, tree: int, block: int, num_rows: int) -> np.ndarray:
    """Return how many times each row of a block occurs in a tree's bootstrap sample."""
    draws = (
        np.random.PCG64([seed, tree, block, 1])
        .random_raw(num_rows // 4 + 1)
        .view(np.uint16)[:num_rows]
    )
    return take_unchecked(_POISSON_LOOKUP, draws)


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For sparse bitmaps, only nonzero bytes are unpacked."""
    nonzero_mask = bitmap != 0
    if np.count_nonzero(nonzero_mask) * 2 > len(bitmap):
        return np.unpackbits(bitmap).view(bool).nonzero()[0]
    byte_indices = nonzero_mask.nonzero()[0]
    bit_indices = (
        np.unpackbits(take_unchecked(bitmap, byte_indices)).view(bool).nonzero()[0]
    )
    bit_indices += take_unchecked(
        (byte_indices - np.arange(len(byte_indices))) * 8, bit_indices >> 3
    )
    return bit_indices


class _TaskLocalRows:
    """The concatenated blocks of one task. Row sets are bitmaps, so splits are vectorized bitwise operations."""

    def __init__(self, blocks: list[tuple]):
        block_ids, labels, bins = zip(*blocks)
        self._sizes = dict(zip(block_ids, map(len, labels)))
        self._above: dict[tuple[int, int], np.ndarray] = {}
        self.gt = np.concatenate(labels)
        self.bins = np.hstack(bins)

    def sample(self, seed: int, tree: int) -> np.ndarray:
        """Return each row's bootstrap weight for a tree."""
        return np.concatenate(
            [
                _bootstrap_weights(seed, tree, block, num_rows)
                for block, num_rows in self._sizes.items()
            ]
        )

    def at(
        self,
        target_paths: Collection[int],
        splits: dict[int, tuple[int, int]],
        weights: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each target path reached by sampled rows, with the indices of those rows."""
        ancestors = {
            path >> shift
            for path in target_paths
            for shift in range(1, path.bit_length())
        }
        stack = [(1, np.packbits(weights))]
        while stack:
            path, bitmap = stack.pop()
            if path in ancestors:
                right = bitmap & self._going_right(*splits[path])
                stack += [(2 * path, bitmap ^ right), (2 * path + 1, right)]
            elif path in target_paths and len(row_indices := _set_bit_indices(bitmap)):
                yield path, row_indices

    def all_bins(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the features-by-rows bin matrix for the given rows, reading each row from contiguous memory."""
        bins = np.empty((len(self.bins), len(row_indices)), np.uint8)
        for start in range(0, len(row_indices), _CACHE_BLOCK_ROWS):
            chunk = slice(start, start + _CACHE_BLOCK_ROWS)
            bins[:, chunk] = self._by_row.take(
                row_indices[chunk], axis=0, mode="clip"
            ).T
        return bins

    @cached_property
    def _by_row(self) -> np.ndarray:
        row_major = np.empty(self.bins.T.shape, np.uint8)
        for start in range(0, len(row_major), _CACHE_BLOCK_ROWS):
            row_major[start : start + _CACHE_BLOCK_ROWS] = self.bins[
                :, start : start + _CACHE_BLOCK_ROWS
            ].T
        return row_major

    def _going_right(self, feature: int, cut: int) -> np.ndarray:
        if (feature, cut) not in self._above:
            self._above[feature, cut] = np.packbits(self.bins[feature] > cut)
        return self._above[feature, cut]


def _load_task_rows(batches: Iterator[pa.RecordBatch]) -> _TaskLocalRows | None:
    blocks = [
        unpack(block) for batch in batches for block in batch["block"].to_pylist()
    ]
    return _TaskLocalRows(blocks) if blocks else None


def _split_level(
    blocks: DataFrame, rule: SplitConfig, plans: dict[int, tuple]
) -> dict[int, tuple]:
    """Return each tree's newly split nodes and their children, given its existing splits and the paths to split."""
    broadcast_plans = blocks.sparkSession.sparkContext.broadcast(plans)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (task_rows := _load_task_rows(batches)):
            return
        for tree, (existing_splits, paths) in broadcast_plans.value.items():
            candidate_features = rule.tried(tree, np.array(paths))
            index_by_path = {path: i for i, path in enumerate(paths)}
            histogram = np.zeros(
                (len(paths), rule.classes, candidate_features.shape[1], NUM_BINS)
            )
            weights = task_rows.sample(rule.seed, tree)
            for path, rows in task_rows.at(index_by_path, existing_splits, weights):
                bins = gather_bins(
                    task_rows.bins, candidate_features[index_by_path[path]], rows
                )
                histogram[index_by_path[path]] = rule.histogram(
                    bins,
                    take_unchecked(task_rows.gt, rows),
                    take_unchecked(weights, rows),
                )
            nonzero_mask = histogram > 0
            yield pa.record_batch(
                {
                    "tree_no": np.int32([tree]),
                    "part": [pack((nonzero_mask, histogram[nonzero_mask]))],
                }
            )

    def find_best_splits(parts: pa.Table) -> pa.Table:
        tree = parts["tree_no"][0].as_py()
        histogram = None
        for nonzero_mask, weights in map(unpack, parts["part"].to_pylist()):
            histogram = np.zeros(nonzero_mask.shape) if histogram is None else histogram
            histogram[nonzero_mask] += weights
        paths = np.array(broadcast_plans.value[tree][1])
        class_present = histogram.any(axis=(2, 3))
        if not class_present.any():
            return parts.slice(0, 0)
        split = rule.split(
            paths, rule.tried(tree, paths), class_present, histogram[class_present]
        )
        return pa.table(
            {"tree_no": np.int32([tree]), "part": [pack(map(tuple, split))]}
        )

    splits_df = (
        blocks.mapInArrow(compute_histograms, _TREE_PARTS_SCHEMA)
        .groupBy("tree_no")
        .applyInArrow(find_best_splits, _TREE_PARTS_SCHEMA)
    )
    splits = {tree: unpack(part) for tree, part in splits_df.collect()}
    splits_df.rdd.cleanShuffleDependencies()
    broadcast_plans.destroy()
    return splits


def _finish_branches(
    blocks: DataFrame, rule: SplitConfig, plans: dict[int, tuple], num_partitions: int
) -> DataFrame:
    """Train the remaining branches from each tree's splits and branch groups; materialize one row of nodes per group."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (task_rows := _load_task_rows(batches)):
            return
        for tree, (splits, group_by_path) in plans.items():
            weights = task_rows.sample(rule.seed, tree)
            chunks_by_group = {}
            for path, rows in task_rows.at(group_by_path, splits, weights):
                chunk = (
                    path,
                    take_unchecked(task_rows.gt, rows),
                    take_unchecked(weights, rows),
                    task_rows.all_bins(rows),
                )
                chunks_by_group.setdefault(group_by_path[path], []).append(chunk)
            if chunks_by_group:
                keys = {
                    "tree_no": np.full(len(chunks_by_group), tree, np.int32),
                    "lot": np.int32(list(chunks_by_group)),
                }
                yield pa.record_batch(
                    {**keys, "part": list(map(pack, chunks_by_group.values()))}
                )

    def train_branch_group(branch_group: pa.Table) -> pa.Table:
        tree = branch_group["tree_no"][0].as_py()
        # Sort by path so that each branch's rows are contiguous and stay in the CPU cache.
        chunks = sorted(
            chain.from_iterable(map(unpack, branch_group["part"].to_pylist())),
            key=itemgetter(0),
        )
        paths, labels, weights, bins = zip(*chunks)
        nodes = rule.finish(
            tree,
            np.repeat(paths, list(map(len, labels))),
            *map(np.hstack, (labels, weights, bins)),
        )
        return pa.table({"tree_no": np.int32([tree]), "part": [pack(nodes)]})

    shuffled = blocks.mapInArrow(
        route_rows, "tree_no int, lot int, part binary"
    ).repartition(num_partitions, "tree_no", "lot")
    trained = shuffled.groupBy("tree_no", "lot").applyInArrow(
        train_branch_group, _TREE_PARTS_SCHEMA
    )
    materialized = pin(trained)
    # Delete shuffle files now; waiting for garbage collection would leave every tree group's rows on disk at once.
    trained.rdd.cleanShuffleDependencies()
    return materialized


def _assemble_trees(parts: DataFrame, thresholds: list[list[float]]) -> DataFrame:
    """Merge each tree's parts, number its nodes breadth-first and convert bin indices back to thresholds."""
    threshold_matrix = np.array(
        [np.pad(cuts, (0, NUM_BINS - len(cuts))) for cuts in thresholds]
    )

    def assemble_tree(tree: pa.Table) -> pa.Table:
        nodes = Nodes.joined(
            list(map(unpack, tree.sort_by("is_top")["part"].to_pylist()))
        )
        is_leaf = nodes.feature < 0
        left = np.searchsorted(nodes.path, 2 * nodes.path).astype(np.int32)
        columns = {
            "tree_no": pa.repeat(tree["tree_no"][0], len(left)),
            "node_no": np.arange(len(left), dtype=np.int32),
            "left_no": np.where(is_leaf, -1, left),
            "right_no": np.where(is_leaf, -1, left + 1),
            "feature_no": nodes.feature.astype(np.int32),
            "threshold": np.where(
                is_leaf, 0.0, threshold_matrix[nodes.feature, nodes.cut]
            ),
            "gain": nodes.gain,
            "class_counts": to_list_array(nodes.counts),
        }
        return serialize_tree(pa.record_batch(columns))

    return parts.groupBy("tree_no").applyInArrow(assemble_tree, TREE_SCHEMA)
