"""Join and partitioning strategies that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flowlens.functions.values import quoted
from flowlens.operators.key_filter import KeyFilter, apply_bloom_filter
from flowlens.session import LOOKUP_BYTES, get_size_limit
from flowlens.sources.storage import Location, pin

_WORD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Spark's minimum file split size; with less input per core, some cores stay idle.
_MIN_SPLIT_BYTES = 4 << 20


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size in bytes, summed over the rows rather than estimated."""
    row_bytes = " + ".join(
        [
            f"{2 * _WORD_BYTES}L",
            *(_byte_size_expr(quoted(f.name), f.dataType) for f in df.schema),
        ]
    )
    if df.isLocal():
        return sum(size for (size,) in df.selectExpr(row_bytes).collect())
    return df.selectExpr(f"sum({row_bytes})").collect()[0][0] or 0


def _byte_size_expr(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_expr(f"{value_sql}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = f"octet_length({value_sql})"
    elif isinstance(data_type, MapType):
        payload_bytes = f"octet_length(to_json({value_sql}))"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _VARIABLE_WIDTH_TYPES
    ):
        payload_bytes = f"aggregate({value_sql}, 0L, (n, item) -> n + {_byte_size_expr('item', data_type.elementType)})"
    elif isinstance(data_type, ArrayType):
        payload_bytes = f"{_WORD_BYTES}L * array_size({value_sql})"
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({payload_bytes}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the session's lookup size limit."""
    return measure_size_bytes(df) <= get_size_limit(df.sparkSession, LOOKUP_BYTES)


def join_wide(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join wide rows to a narrow lookup on mostly unique keys, without sorting the rows.

    The lookup is broadcast if its measured size allows. Otherwise a shuffle hash join is used, with a
    Bloom filter on the join keys to drop most unmatched rows before the shuffle. If a key does turn out
    to be skewed, adaptive query execution splits its partition.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys))
    return apply_bloom_filter(rows, lookup, keys).join(
        lookup.hint("shuffle_hash"), list(keys)
    )


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join wide rows to a lookup that matches a minority of them, avoiding a shuffle of the rest.

    If the lookup is too large to broadcast, a Bloom filter selects the candidate rows for a salted join;
    if it is too large even for the filter, all rows go through the salted join. Both sides are read more
    than once and must not change between reads.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    key_filter = KeyFilter.for_join(rows, lookup, keys)
    if key_filter is None:
        return salted_join(rows, lookup, keys, "left")
    joined = salted_join(pin(key_filter.possible(rows)), lookup, keys, "left")
    return joined.unionByName(key_filter.absent(rows), allowMissingColumns=True)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table that has few rows per key.

    The lookup is broadcast if its measured size allows; otherwise the join is salted. The lookup is
    read more than once, so materialize it with ``pin`` if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    keys = list(keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = pin(
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    rows_per_partition = max(
        1.0, (key_counts.agg(F.sum("_rows")).first()[0] or 0) / num_partitions
    )
    # Fewer than `num_partitions` keys can exceed the average partition size, which bounds this broadcast.
    hot_keys = F.broadcast(
        key_counts.where(F.col("_rows") > rows_per_partition).select(
            *keys,
            F.ceil(F.col("_rows") / rows_per_partition).cast("int").alias("_salts"),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition id spreads even exact duplicates and is deterministic across task retries.
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted_rows.drop("_salts").join(
        salted_lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def repartition_if_small(
    rows: DataFrame, key: str = "row_id", bytes_per_core: int = _MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough splits and are not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if not 0 < len(files) < num_cores:
        return rows
    if (
        sum(Location.of_uri(spark, file).size() for file in files)
        >= num_cores * bytes_per_core
    ):
        return rows
    return rows.repartition(num_cores, key)
