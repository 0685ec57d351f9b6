"""Random forests stored as DataFrames, and the shared mechanism for evaluating them on flows.

Votes, leaf numbers and Shapley values are all sums over trees. The trees are broadcast in size-limited
shards, and each task adds up the per-shard results for its own flows, which avoids shuffling the flows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowlens.functions.batches import pack, to_list_array, to_matrix, to_numpy, unpack
from flowlens.functions.trees import Trees, forest_votes
from flowlens.functions.values import feature_array, string_array_literal
from flowlens.operators.joins import (
    join_lookup,
    measure_size_bytes,
    repartition_if_small,
)
from flowlens.schema import (
    FEATURES,
    NODE_COLUMNS,
    RUN_ID_LENGTH,
    TABLE_SCHEMAS,
    TEST_SET_PREFIX,
)
from flowlens.session import FOREST_BYTES, LOOKUP_BYTES, local_table, get_size_limit
from flowlens.sources.storage import pin

# Maps trees, a flows-by-features matrix and any per-flow arguments to one row of sums per flow.
TreeSumFn = Callable[..., np.ndarray]
# Like TreeSumFn, but takes an iterator over all shards of a forest.
_ForestSumFn = Callable[..., np.ndarray]

NON_FINITE_ERROR_MESSAGE = "a feature is null, NaN or infinite; clean the flows first"

# One row per tree. `nodes` holds the tree's serialized rows of the node table.
TREE_SCHEMA = "tree_no int, n_nodes bigint, classes bigint, nodes binary"

# Models differ widely in cost. With only one input split per core, test sets are repartitioned to avoid skew.
_MIXED_SETS_MAX_BYTES = 128 << 20
# Building a shard takes several times its size in memory.
_SHARDS_PER_LIMIT = 4
_NODE_BYTES_PER_TASK = 64 << 20
_ROWS_PER_SHARD_PASS = 100_000
_SUMS_ARROW_TYPE = pa.list_(pa.float64())
_TREE_KEYS = ["model_name", "tree_no"]


@dataclass(frozen=True)
class ModelMetadata:
    """A forest's row in the model catalogue."""

    model_name: str
    split_mode: str
    num_trees: int
    max_depth: int
    feature_names: Sequence[str]
    class_labels: Sequence[str]


def model_test_dir() -> Column:
    """Return the name of the test set saved in the same run as ``model_name``."""
    run_id = F.right("model_name", F.lit(RUN_ID_LENGTH))
    return F.concat(F.lit(TEST_SET_PREFIX), run_id).alias("test_dir")


def packed_features(flows: DataFrame, features: Sequence[str]) -> Column:
    """Build the ``features`` array after validating that every feature column exists and is numeric."""
    numeric_cols = {
        field.name for field in flows.schema if isinstance(field.dataType, NumericType)
    }
    invalid_features = [name for name in features if name not in numeric_cols]
    if invalid_features:
        raise ValueError(f"features are missing or not numeric: {invalid_features}")
    return feature_array(features)


class Forests:
    """A catalogue of forests with their nodes.

    Its *inputs* are rows with a ``model_name`` and a ``features`` array in the order of
    :attr:`features`, regardless of each model's training order. Newly trained forests also have ``trees``:
    the same nodes stored as one row per tree, from which shards are much cheaper to build.
    """

    def __init__(
        self,
        models: DataFrame,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        trees: DataFrame | None = None,
    ):
        self.models = models
        self.nodes = nodes
        self.trees = trees
        self.features = tuple(features)
        self.spark = nodes.sparkSession

    @staticmethod
    def of(forests: Sequence["Forest"]) -> "Forests":
        """Combine forests with distinct names and the same features so they can be applied in one pass."""
        models = reduce(DataFrame.unionByName, (forest.models for forest in forests))
        nodes = reduce(DataFrame.unionByName, (forest.nodes for forest in forests))
        features, trees = forests[0].features, None
        if all(
            forest.trees is not None and forest.features == features
            for forest in forests
        ):
            trees = reduce(DataFrame.unionByName, (forest.trees for forest in forests))
        return Forests(models, nodes, features, trees)

    def where(self, condition: Column) -> "Forests":
        """Return the forests whose catalogue row satisfies ``condition``."""
        return Forests(self.models.where(condition), self.nodes, self.features)

    def named(self, model_name: str) -> "Forest":
        name_filter = F.col("model_name") == model_name
        row = self.models.where(name_filter).first()
        if row is None:
            raise LookupError(f"no model is named {model_name!r}")
        return Forest(ModelMetadata(**row.asDict()), self.nodes.where(name_filter))

    def assigned_inputs(self, flows: DataFrame, model_name: Column) -> DataFrame:
        """Convert flows to inputs for the model that ``model_name`` gives for each row. Features must be finite."""
        features = packed_features(flows, self.features)
        if "row_id" in flows.columns:
            flows = repartition_if_small(flows)
        return flows.withColumn("features", features).withColumn(
            "model_name", model_name
        )

    def paired_inputs(self, test_rows: DataFrame) -> DataFrame:
        """Join each model to its saved test rows to form its inputs. Models from one run share a test set."""
        repartitioned = repartition_if_small(
            test_rows, bytes_per_core=_MIXED_SETS_MAX_BYTES
        )
        with_features = repartitioned.withColumn(
            "features", packed_features(test_rows, self.features)
        )
        model_lookup = self.models.select(model_test_dir(), "model_name")
        return self._join_catalogue(with_features, model_lookup, "test_dir")

    def with_catalogue(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given catalogue columns by joining on ``model_name``."""
        return self._join_catalogue(
            df, self.models.select("model_name", *columns), "model_name"
        )

    @cached_property
    def aligned_nodes(self) -> DataFrame:
        """The nodes, with ``feature_no`` remapped to an index into :attr:`features`."""
        name = F.get("feature_names", "feature_no")
        position = (
            F.array_position(string_array_literal(self.features), name).cast("int") - 1
        )
        aligned_index = (
            F.when(F.col("feature_no") < 0, -1)
            .when(position >= 0, position)
            .otherwise(
                F.raise_error(
                    F.concat(F.lit("a model splits on unknown feature "), name)
                )
            )
        )
        nodes_with_names = self.with_catalogue(self.nodes, "feature_names")
        return nodes_with_names.withColumn("feature_no", aligned_index).drop(
            "feature_names"
        )

    def sum_over_trees(
        self, inputs: DataFrame, output: str, tree_sum: TreeSumFn, *arguments: Column
    ) -> DataFrame:
        """Add the array column ``output``: ``tree_sum`` over all trees of each row's model."""
        sum_udf = _build_tree_sum_udf(self._shards, _sum_across_shards(tree_sum))
        return inputs.withColumn(output, sum_udf("model_name", "features", *arguments))

    def with_votes(self, inputs: DataFrame, output: str) -> DataFrame:
        """Like :meth:`sum_over_trees`, for votes. Large trees are faster per row when given larger batches."""
        votes_udf = _build_tree_sum_udf(
            self._shards, forest_votes, in_bulk=self._shards.most_per_model() > 1
        )
        return inputs.withColumn(output, votes_udf("model_name", "features"))

    def sum_over_shards(
        self, inputs: DataFrame, output: str, tree_sum: TreeSumFn, *arguments: Column
    ) -> DataFrame:
        """Like :meth:`sum_over_trees`, for small inputs: parallelize over shards instead of rows."""
        num_shards = self._shards.most_per_model()
        if num_shards <= 1:
            return self.sum_over_trees(inputs, output, tree_sum, *arguments)
        inputs_with_id = pin(
            inputs.withColumn("input_no", F.monotonically_increasing_id())
        )
        replicated = inputs_with_id.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        sum_udf = _build_tree_sum_udf(
            self._shards.apart(), _sum_across_shards(tree_sum)
        )
        ordered_sums = F.sort_array(
            F.collect_list(F.when(F.isnotnull("sums"), F.struct("shard", "sums")))
        )["sums"]
        total_expr = "aggregate(slice(sums, 2, size(sums)), get(sums, 0), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
        totals = (
            replicated.repartitionById(num_shards, "shard")
            .withColumn(
                "sums",
                sum_udf(
                    F.concat_ws(":", "shard", "model_name"), "features", *arguments
                ),
            )
            .groupBy("input_no")
            .agg(ordered_sums.alias("sums"))
            .select("input_no", F.expr(total_expr).alias(output))
        )
        return inputs_with_id.join(totals, "input_no").drop("input_no")

    def mean_over_inputs(self, inputs: DataFrame, tree_sum: TreeSumFn) -> DataFrame:
        """Return the ``mean`` and ``mean_abs`` of the ``tree_sum`` result per model and ``position``.

        Each batch is pre-aggregated in the Python worker, so per-row results are never sent back.
        """
        shards = self._shards

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, row_indices, sums in shards.sums_by_model(
                    _sum_across_shards(tree_sum), *batch.columns
                ):
                    yield pa.record_batch(
                        {
                            "model_name": pa.repeat(name, sums.shape[1]),
                            "position": np.arange(sums.shape[1], dtype=np.int32),
                            "n": np.full(sums.shape[1], len(row_indices)),
                            "total": sums.sum(axis=0),
                            "size": np.abs(sums).sum(axis=0),
                        }
                    )

        return (
            inputs.select("model_name", "features")
            .mapInArrow(
                aggregate_batches,
                "model_name string, position int, n bigint, total double, size double",
            )
            .groupBy("model_name", "position")
            .agg(
                F.expr("sum(total) / sum(n) AS mean"),
                F.expr("sum(size) / sum(n) AS mean_abs"),
            )
        )

    @cached_property
    def _catalogue_is_small(self) -> bool:
        return measure_size_bytes(self.models) <= get_size_limit(
            self.spark, LOOKUP_BYTES
        )

    def _join_catalogue(self, df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if self._catalogue_is_small:
            return df.join(F.broadcast(lookup), key)
        return join_lookup(df, lookup, [key])

    @cached_property
    def _shards(self) -> "_Shards":
        """Broadcast the shards one at a time. Large forests are packed on executors before the driver fetches them."""
        nodes = self.aligned_nodes.drop("gain")
        max_bytes = get_size_limit(self.spark, FOREST_BYTES)
        max_shard_bytes = max_bytes / _SHARDS_PER_LIMIT
        if self.trees is not None:
            shards = _pack_trees(self.trees, len(nodes.columns), max_shard_bytes)
        elif (size := measure_size_bytes(nodes)) <= max_shard_bytes:
            shards = _pack_models(nodes.toArrow())
        else:
            shards = _pack_nodes(nodes, size, max_shard_bytes)
        shards_by_model = {}
        for name, packed in shards:
            shards_by_model.setdefault(name, []).append(
                self.spark.sparkContext.broadcast(packed)
            )
        return _Shards(shards_by_model, max_bytes)


class Forest(Forests):
    """A single forest. If fitted on an empty dataset, it has no trees and predicts null."""

    def __init__(
        self, card: ModelMetadata, nodes: DataFrame, trees: DataFrame | None = None
    ):
        models = local_table(
            nodes.sparkSession, [astuple(card)], TABLE_SCHEMAS["saved_models"]
        )
        name = F.lit(card.model_name)
        named_trees = None if trees is None else trees.withColumn("model_name", name)
        super().__init__(
            models,
            nodes.withColumn("model_name", name),
            card.feature_names,
            named_trees,
        )
        self.card = card

    @classmethod
    def of_trees(cls, card: ModelMetadata, trees: DataFrame) -> "Forest":
        """Build a forest from materialized :func:`serialize_tree` rows. Its node table is deserialized lazily."""

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _deserialize_trees(batch)

        return cls(card, trees.mapInArrow(deserialize_batches, NODE_COLUMNS), trees)

    def inputs(self, flows: DataFrame) -> DataFrame:
        """Convert flows to inputs for this forest. Features are matched by name and must be finite."""
        return self.assigned_inputs(flows, F.lit(self.card.model_name))

    def with_catalogue(self, df: DataFrame, *columns: str) -> DataFrame:
        values = {name: getattr(self.card, name) for name in columns}
        return df.withColumns(
            {
                name: F.lit(v) if isinstance(v, (int, str)) else string_array_literal(v)
                for name, v in values.items()
            }
        )

    @property
    def aligned_nodes(self) -> DataFrame:
        return self.nodes


def serialize_tree(nodes: pa.RecordBatch) -> pa.Table:
    """Serialize one tree's nodes into a single :data:`TREE_SCHEMA` row."""
    shape = {"n_nodes": [len(nodes)], "classes": [len(nodes["class_counts"][0])]}
    return pa.table(
        {"tree_no": nodes["tree_no"][:1], **shape, "nodes": [pack([nodes])]}
    )


def _deserialize_trees(trees: pa.Table | pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (unpack(packed.as_py())[0] for packed in trees["nodes"])


def _pack_models(nodes: pa.Table) -> Iterator[tuple[str, bytes]]:
    for name in nodes["model_name"].unique():
        yield name.as_py(), Trees(
            nodes.filter(pc.equal(nodes["model_name"], name))
        ).packed()


def _pack_nodes(
    nodes: DataFrame, size: int, max_shard_bytes: float
) -> Iterator[tuple[str, bytes]]:
    """Pack consecutive whole trees into shards of at most ``max_shard_bytes``. A larger tree gets its own shard."""
    # One row per tree, weighted by the number of values in its nodes.
    weights = (
        nodes.groupBy(*_TREE_KEYS)
        .agg(F.sum(F.size("class_counts") + len(nodes.columns)))
        .collect()
    )
    return _pack_on_executors(nodes, weights, size, max_shard_bytes, _pack_models)


def _pack_trees(
    trees: DataFrame, num_columns: int, max_shard_bytes: float
) -> Iterator[tuple[str, bytes]]:
    """Pack serialized trees into the same shards as :func:`_pack_nodes`, so a reloaded forest votes identically."""

    def pack_models(shard_rows: pa.Table) -> Iterator[tuple[str, bytes]]:
        for name in shard_rows["model_name"].unique():
            nodes = _deserialize_trees(
                shard_rows.filter(pc.equal(shard_rows["model_name"], name)).sort_by(
                    "tree_no"
                )
            )
            yield name.as_py(), Trees(pa.Table.from_batches(nodes)).packed()

    shapes = trees.select(*_TREE_KEYS, "n_nodes", "classes").collect()
    weights = [
        (name, tree, num_nodes * (num_classes + num_columns))
        for name, tree, num_nodes, num_classes in shapes
    ]
    # Match `measure_size_bytes` for each node: 8 bytes per value, 16 bytes of row overhead, and the model name.
    size = sum(
        num_nodes * (8 * (num_classes + num_columns + 2) + len(name.encode()))
        for name, _, num_nodes, num_classes in shapes
    )
    return _pack_on_executors(trees, weights, size, max_shard_bytes, pack_models)


def _pack_on_executors(
    df: DataFrame,
    weights: list[tuple],
    size: int,
    max_shard_bytes: float,
    pack_models: Callable,
) -> Iterator[tuple[str, bytes]]:
    spark = df.sparkSession
    capacity = max_shard_bytes * sum(weight for *_, weight in weights) / size
    assignments, shard, remaining = [], 0, 0
    for *key, weight in sorted(weights):
        if weight > remaining:
            shard, remaining = shard + 1, capacity
        assignments.append((*key, shard))
        remaining -= weight

    def pack_shard(shard_rows: pa.Table) -> pa.Table:
        names, packed = zip(*pack_models(shard_rows))
        return pa.table(
            {
                "shard": shard_rows["shard"][: len(names)],
                "model_name": names,
                "packed": packed,
            }
        )

    assigned = df.join(
        F.broadcast(
            local_table(spark, assignments, "model_name string, tree_no int, shard int")
        ),
        _TREE_KEYS,
    )
    num_partitions = min(
        shard, max(spark.sparkContext.defaultParallelism, size // _NODE_BYTES_PER_TASK)
    )
    grouped = assigned.repartition(num_partitions, "shard").groupBy("shard")
    shards = pin(
        grouped.applyInArrow(pack_shard, "shard int, model_name string, packed binary")
    )
    # Keep the shard order deterministic, because floating-point sums depend on it.
    return shards.orderBy("shard").drop("shard").toLocalIterator()


class _Shards:
    """Per-task access to each model's broadcast shards.

    The task caches up to ``max_cache_bytes`` of deserialized shards. The rest are reloaded for each batch
    from the executor's local disk, so a forest need not fit in memory.
    """

    def __init__(
        self, shards_by_model: dict[str, list[Broadcast]], max_cache_bytes: int
    ):
        self._by_model = shards_by_model
        self._room = max_cache_bytes
        self._kept: dict[Broadcast, Trees] = {}
        self._overflowed = False

    def most_per_model(self) -> int:
        return max(map(len, self._by_model.values()), default=0)

    def apart(self) -> "_Shards":
        """Return a copy that treats each shard as a separate model named ``<position>:<model>``."""
        models = self._by_model.items()
        return _Shards(
            {
                f"{i}:{name}": [shard]
                for name, shards in models
                for i, shard in enumerate(shards)
            },
            self._room,
        )

    def worth_reading_for(
        self, batches: Iterator[tuple[pa.Array, ...]], in_bulk: bool
    ) -> Iterator[tuple[pa.Array, ...]]:
        """Yield the batches, coalescing them if ``in_bulk`` is set or once cache overflow forces shard reloads."""
        buffer, num_rows = [], 0
        for columns in batches:
            buffer.append(columns)
            num_rows += len(columns[0])
            if num_rows >= _ROWS_PER_SHARD_PASS or not (in_bulk or self._overflowed):
                yield (
                    tuple(map(pa.concat_arrays, zip(*buffer)))
                    if buffer[1:]
                    else columns
                )
                buffer, num_rows = [], 0
        if buffer:
            yield tuple(map(pa.concat_arrays, zip(*buffer)))

    def sums_by_model(
        self,
        forest_sum: _ForestSumFn,
        names: pa.Array,
        features: pa.Array,
        *arguments: pa.Array,
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield the name, row indices and sums for each model in the batch that has trees."""
        values = to_matrix(features)
        encoded_names = names.dictionary_encode()
        if not np.isfinite(values).all():
            raise ValueError(NON_FINITE_ERROR_MESSAGE)
        for code, name in enumerate(encoded_names.dictionary.to_pylist()):
            if name in self._by_model:
                row_indices = np.flatnonzero(encoded_names.indices.to_numpy() == code)
                selector = (
                    row_indices if len(row_indices) < len(values) else slice(None)
                )
                model_args = [
                    values[selector],
                    *(to_numpy(argument)[selector] for argument in arguments),
                ]
                yield name, row_indices, forest_sum(
                    map(self._trees, self._by_model[name]), *model_args
                )

    def _trees(self, shard: Broadcast) -> Trees:
        if shard in self._kept:
            return self._kept[shard]
        # Avoid `Broadcast.value`, which would keep the shard in memory for the worker's lifetime.
        trees = Trees.unpacked(shard.load_from_path(shard._path))
        size = sum(np.asarray(value).nbytes for value in vars(trees).values())
        if size <= self._room:
            self._kept[shard] = trees
            self._room -= size
        else:
            self._overflowed = True
        return trees


def _sum_across_shards(tree_sum: TreeSumFn) -> _ForestSumFn:
    return lambda shards, *args: reduce(
        np.add, (tree_sum(trees, *args) for trees in shards)
    )


def _build_tree_sum_udf(
    shards: _Shards, forest_sum: _ForestSumFn, in_bulk: bool = False
) -> Callable[..., Column]:
    def sum_over_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in shards.worth_reading_for(batches, in_bulk):
            # Rows whose model has no trees keep index 0, which points to a null result.
            result_indices = np.zeros(len(columns[0]), int)
            chunks = [pa.nulls(1, _SUMS_ARROW_TYPE)]
            for _, row_indices, sums in shards.sums_by_model(forest_sum, *columns):
                result_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                    len(row_indices)
                )
                chunks.append(to_list_array(sums))
            yield pa.concat_arrays(chunks).take(result_indices)

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return F.arrow_udf(sum_over_trees, "array<double>").asNondeterministic()
