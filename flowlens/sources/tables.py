"""Read the standard input tables, and read and write output tables with a sidecar schema file."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.schema import TABLE_SCHEMAS
from flowlens.sources.storage import Location

_METADATA_FILE = "_table.json"

# Spark's CSV defaults trim whitespace and escape quotes in a way that other tools can't parse.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Labels may contain newlines, so files are not splittable and each must fit in one task.
        "maxRecordsPerFile": 1_000_000,
    },
}
# Only unquoted empty fields are read as null; a quoted empty string is preserved.
_CSV_READ_OPTIONS = {"nullValue": "\0", "multiLine": True, "mode": "FAILFAST"}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    location = Location(spark, data_dir) / f"{table_name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location.literal)


def write_table(df: DataFrame, folder: Location, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new folder as Parquet or CSV with headers, plus a sidecar schema file."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {sorted(_FORMAT_OPTIONS)}"
        )
    df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(
        folder.path
    )
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    (folder / _METADATA_FILE).create(json.dumps(metadata))


def read_table(folder: Location) -> DataFrame:
    """Read a table written by :func:`write_table`, using its saved schema instead of inferring one."""
    if not (folder / _METADATA_FILE).exists():
        raise FileNotFoundError(f"no table has been written to {folder}")
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    file_format = metadata["format"]
    reader = folder.spark.read.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    if file_format == "csv":
        reader = reader.options(**_CSV_READ_OPTIONS)
    return reader.schema(StructType.fromJson(metadata["schema"])).load(folder.literal)
