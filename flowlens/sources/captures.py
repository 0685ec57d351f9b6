"""Read and write folders of raw CSV capture files.

A dataset is a plain folder of files, ``<dataset>/<file>``. Files restored from a table of lines
are partitioned as ``dataset=<name>/file_name=<name>/from_line=<n>/``, so that names are escaped and
a large file can be written by many tasks in parallel. The readers accept both layouts.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowlens.functions.values import plain_name, plain_name_of, string_array_literal
from flowlens.operators.cleaning import (
    drop_duplicate_columns,
    is_feature,
    trim_column_names,
)
from flowlens.operators.joins import join_lookup
from flowlens.operators.parsing import (
    FILE_KEY,
    parse_header_layouts,
    parse_lines,
    select_valid_flows,
    join_layouts,
)
from flowlens.schema import FEATURES
from flowlens.session import ROWS_PER_TASK, get_size_limit
from flowlens.sources.storage import Location, pin
from flowlens.sources.task_files import first_line

_FIRST_DATA_LINE = 2
_RESTORED_PATH_PATTERN = r"/dataset=([^/]*)/file_name=([^/]*)/from_line=(\d+)/[^/]*$"
# Integer types, narrowest first, with a regex for the values that fit. Anything else is read as a double.
_INTEGER_TYPE_PATTERNS = {
    "int": r"^ *([+-]?\d{1,9})? *$",
    "bigint": r"^ *[+-]?\d{1,18} *$",
}


def split_into_chunks(lines: DataFrame) -> DataFrame:
    """Split numbered lines into chunks of consecutive lines and repartition by chunk for writing.

    A file that fits in one task becomes a single chunk, identical to the original. A longer file is
    split into several chunks, each of which repeats the header and so is a valid CSV file itself.
    """
    chunk_size = get_size_limit(lines.sparkSession, ROWS_PER_TASK)
    chunk_offset = F.expr(
        f"greatest(line_no - {_FIRST_DATA_LINE}, 0) DIV {chunk_size} * {chunk_size}"
    )
    chunked_lines = lines.select(
        *FILE_KEY,
        (chunk_offset + _FIRST_DATA_LINE).alias("from_line"),
        "line_no",
        "line_text",
    )
    continuation_starts = chunked_lines.where(
        f"line_no = from_line AND line_no > {_FIRST_DATA_LINE}"
    )
    headers = chunked_lines.where("line_no = 1").drop("from_line")
    repeated_headers = continuation_starts.select(*FILE_KEY, "from_line").join(
        headers, FILE_KEY
    )
    return chunked_lines.unionByName(repeated_headers).repartition(
        *FILE_KEY, "from_line"
    )


def write_chunks(
    chunks: DataFrame, folder: Location, parent_partition_cols: Sequence[str] = ()
) -> None:
    """Write :func:`split_into_chunks` output to a new folder, partitioned first by ``parent_partition_cols``."""
    partition_cols = [*parent_partition_cols, *FILE_KEY, "from_line"]
    sorted_df = chunks.sortWithinPartitions(*partition_cols, "line_no").select(
        *partition_cols, "line_text"
    )
    sorted_df.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(
        folder.path
    )


def restore_captures(lines: DataFrame, folder: Location) -> None:
    """Write a table of numbered lines as CSV files, with one folder per dataset."""
    write_chunks(split_into_chunks(lines), folder)


def list_dataset_folders(root: Location) -> dict[str, Location]:
    """Return the dataset folders under ``root``, keyed by dataset name."""
    folders = {}
    for name in root.subfolders():
        if name.startswith("dataset="):
            folders[unquote(name.removeprefix("dataset="))] = root / name
        elif not name.startswith(("_", ".")):
            folders[name] = root / name
    return folders


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: Location
) -> DataFrame:
    """Read all files under a folder as text lines, each with its file path and block offset."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(folder.literal)
        .selectExpr(
            "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
        )
    )


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _with_file_names(df: DataFrame) -> DataFrame:
    def get_path_segment(position_from_end: int) -> Column:
        return F.substring_index(
            F.substring_index("file_path", "/", -position_from_end), "/", 1
        )

    is_restored = get_path_segment(4).startswith("dataset=") & get_path_segment(
        2
    ).startswith("from_line=")

    def extract_name(restored_position: int, plain_position: int) -> Column:
        partition_value = _url_decode(
            F.substring_index(get_path_segment(restored_position), "=", -1)
        )
        return _url_decode(
            F.when(is_restored, partition_value).otherwise(
                get_path_segment(plain_position)
            )
        )

    return df.withColumns(
        {"dataset": extract_name(4, 2), "file_name": extract_name(3, 1)}
    )


def read_file_headers(folder: Location) -> DataFrame:
    """Return a checkpointed DataFrame with the ``file_path`` and header of every file under a folder.

    Tasks open each file directly and read only its first line. If that fails for any file, this falls
    back to a Spark scan of every file's first block.
    """

    def append_headers(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in path_batches:
            yield batch.append_column(
                "header", pa.array(map(first_line, batch[0].to_pylist()), pa.string())
            )

    def keep_first_line_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_path = pa.array([""])
        for batch in batches:
            paths = batch["file_path"]
            yield batch.filter(
                pc.not_equal(paths, pa.concat_arrays([last_path, paths[:-1]]))
            )
            last_path = paths[-1:]

    schema = "file_path string, header string"
    files = folder.spark.read.load(
        folder.literal, "binaryFile", recursiveFileLookup=True
    )
    headers = pin(
        files.select("_metadata.file_path").mapInArrow(append_headers, schema)
    )
    if headers.where("header IS NULL").count() == 0:
        return headers
    first_blocks = scan_lines(folder.spark.read, folder).where("file_block_start = 0")
    return pin(
        first_blocks.selectExpr("file_path", "line_text AS header").mapInArrow(
            keep_first_line_per_file, schema
        )
    )


def numbered_data_lines(
    lines: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct files in ``lines``, and their data lines with line number and header layout.

    The input is evaluated twice and must be partitioned identically both times, so pass a micro-batch
    or a cached DataFrame.
    """
    block_key = ["file_path", "file_block_start"]
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    from_line = F.regexp_extract("file_path", _RESTORED_PATH_PATTERN, 3).try_cast(
        "bigint"
    )
    blocks = (
        lines.groupBy(*block_key)
        .agg(
            F.min("line_id").alias("first_id"),
            F.min_by("line_text", "line_id").alias("first_text"),
            F.count("*").alias("lines"),
        )
        .select(
            *block_key,
            F.first("first_text").over(cumulative_window).alias("header"),
            (
                F.col("first_id")
                - F.sum("lines").over(cumulative_window)
                + F.col("lines")
            ).alias("header_id"),
            F.coalesce(from_line, F.lit(_FIRST_DATA_LINE)).alias("from_line"),
        )
    )
    blocks = pin(parse_header_layouts(_with_file_names(blocks), features))
    numbered_lines = (
        join_lookup(lines, blocks, block_key)
        .where("line_id > header_id")
        .withColumn("line_no", F.expr("from_line + line_id - header_id - 1"))
        .drop(*block_key, "line_id", "header_id", "from_line")
    )
    return blocks.select(*FILE_KEY).distinct(), numbered_lines


class CaptureFolder:
    """Reader for the CSV files under a folder. Their lines are scanned once and are not shuffled.

    Columns are matched by name. If ``features`` is None, the features are inferred from the most common
    header.
    """

    def __init__(self, folder: Location, features: Sequence[str] | None = FEATURES):
        self._folder = folder
        self._headers = read_file_headers(folder)
        self.features = _infer_features(self._headers) if features is None else features

    def files(self) -> DataFrame:
        """Return one row per file with its header, its ``missing`` columns and a ``usable`` flag."""
        header_cols = F.transform(F.split("header", ","), plain_name_of)
        missing = F.array_except(
            string_array_literal([*self.features, "label"]), header_cols
        )
        return _with_file_names(self._headers).withColumns(
            {"missing": missing, "usable": F.size(missing) == 0}
        )

    def flows(self) -> DataFrame:
        """Return the valid flows from the usable files, with features cast to double."""
        lines = _scan_with_layouts(self._folder, self._headers, self.features).where(
            "usable"
        )
        return select_valid_flows(
            _with_file_names(parse_lines(lines, self.features)), self.features
        )


def read_flow_files(
    folder: Location, features: Sequence[str] | None = FEATURES
) -> DataFrame:
    """Read the valid flows under a folder, skipping files that lack a feature or label column."""
    return CaptureFolder(folder, features).flows()


def _scan_with_layouts(
    folder: Location, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    lines = scan_lines(folder.spark.read, folder).drop("file_block_start")
    return join_layouts(lines, headers, ["file_path"], columns)


def _infer_features(headers: DataFrame) -> list[str]:
    most_common_header = (
        headers.agg(F.mode("header", deterministic=True)).first()[0] or ""
    )
    features = list(
        filter(
            is_feature, dict.fromkeys(map(plain_name, most_common_header.split(",")))
        )
    )
    if not features:
        raise ValueError(f"found no features in the header {most_common_header!r}")
    return features


def read_flows(folder: Location) -> DataFrame:
    """Read all columns and rows of all files under a folder, inferring the schema in a first pass.

    This is the permissive reader, for exploring unfamiliar files. Columns are matched by normalised
    name and keep one spelling. Missing values and non-numeric feature values become null. Blank lines
    and repeated headers are skipped. A line with too few or too many fields yields a row of nulls,
    with the raw text in ``malformed_line``.
    """
    headers = read_file_headers(folder)
    raw_names_df = (
        headers.select(
            "header", F.posexplode(F.split("header", ",")).alias("position", "name")
        )
        .groupBy("name")
        .agg(F.min(F.struct("header", "position")).alias("first_seen"))
    )
    raw_names = [
        row.name
        for row in raw_names_df.orderBy("first_seen").select("name").collect()
        if plain_name(row.name)
    ]
    if not raw_names:
        raise ValueError(f"found no headers under {folder}")
    columns = list(dict.fromkeys(map(plain_name, raw_names)))

    is_well_formed = F.size("fields") == F.col("field_count")
    cells = F.transform(
        "positions", lambda position: F.nullif(F.get("fields", position), F.lit(""))
    )
    lines = (
        _scan_with_layouts(folder, headers, columns)
        .where((F.trim("line_text") != "") & (F.col("line_text") != F.col("header")))
        .withColumn("fields", F.split("line_text", ","))
        .select(
            F.when(is_well_formed, cells).alias("cells"),
            F.when(~is_well_formed, F.col("line_text")).alias("bad"),
        )
    )
    string_cols = {name: F.col("cells")[index] for index, name in enumerate(columns)}
    types = _infer_numeric_types(
        lines, {name: col for name, col in string_cols.items() if is_feature(name)}
    )
    typed_cols = {
        name: col.try_cast(types.get(name, "string"))
        for name, col in string_cols.items()
    }
    df = lines.select(
        *(typed_cols[plain_name(name)] for name in raw_names), "bad"
    ).toDF(*raw_names, "malformed_line")
    return drop_duplicate_columns(trim_column_names(df))


def _infer_numeric_types(
    lines: DataFrame, string_cols: dict[str, Column]
) -> dict[str, str]:
    """Infer the narrowest numeric type that fits all values of each string column."""
    types = [*_INTEGER_TYPE_PATTERNS, "double"]

    def max_type_index(col: Column) -> Column:
        matches = (
            F.when(col.rlike(pattern), index)
            for index, pattern in enumerate(_INTEGER_TYPE_PATTERNS.values())
        )
        return F.max(
            F.when(
                col.isNotNull(),
                F.coalesce(*matches, F.lit(len(_INTEGER_TYPE_PATTERNS))),
            )
        )

    type_indices = lines.agg(
        F.array(*map(max_type_index, string_cols.values()))
    ).first()[0]
    return {
        name: types[-1 if index is None else index]
        for name, index in zip(string_cols, type_indices)
    }
