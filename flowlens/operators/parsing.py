"""Parse capture file lines into flows, using each file's own header.

Every comma is a delimiter, since flow meters don't quote fields. Spark's CSV reader matches columns
by position and silently skips blank lines, so lines are split with column expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import (
    content_hash,
    plain_name_of,
    quoted,
    sum_where,
    string_array_literal,
)
from flowlens.operators.joins import join_lookup, repartition_if_small
from flowlens.schema import CAPTURE_IDENTIFIERS, FEATURES
from flowlens.sources.storage import pin

FILE_KEY = ["dataset", "file_name"]

# Possessive quantifiers keep matching linear on very long fields.
_NUMBER_PATTERN = (
    r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf|nan))"
)
_PARSABLE_FIELDS_PATTERN = rf"^(?: *+(?:{_NUMBER_PATTERN})?+ *+,)*+"
_PLAIN_FIELDS_PATTERN = r"^[-0-9.,]*+\z"
_LAYOUT_COLUMNS = ("header", "field_count", "positions", "usable")

# Ordered from narrowest to widest; a column takes the widest type among its values.
_CANDIDATE_TYPES = ["int", "bigint", "double", "string"]


def parse_header_layouts(
    headers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add each ``header``'s field count and the positions of the features and the label."""
    with_names = headers.withColumn(
        "names", F.transform(F.split("header", ","), plain_name_of)
    )
    positions = F.transform(
        string_array_literal([*features, "label"]),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    return (
        with_names.withColumns({"field_count": F.size("names"), "positions": positions})
        .withColumn("usable", F.array_min("positions") >= 0)
        .drop("names")
    )


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        *FILE_KEY, F.col("line_text").alias("header")
    )


def join_layouts(
    lines: DataFrame,
    headers: DataFrame,
    file_key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join each line to its file's layout, parsed from the materialized ``headers`` table.

    The few distinct layouts are stored separately from the file-to-layout mapping. The mapping holds two
    hashes per file and omits files with the most common header, so it can be broadcast with a million entries.
    """
    hashed = headers.select(
        content_hash(file_key).alias("_file"),
        F.xxhash64("header").alias("_layout"),
        "header",
    )
    layouts = pin(
        parse_header_layouts(
            hashed.groupBy("_layout", "header").agg(F.count("*").alias("_files")),
            columns,
        )
    )
    default_layout = F.lit(layouts.agg(F.max_by("_layout", "_files")).first()[0]).cast(
        "bigint"
    )
    overrides = hashed.where(F.col("_layout") != default_layout).drop("header")
    joined = join_lookup(
        lines.withColumn("_file", content_hash(file_key)), overrides, ["_file"], "left"
    )
    joined = joined.withColumn("_layout", F.coalesce("_layout", default_layout))
    return join_lookup(joined, layouts, ["_layout"]).drop("_file", "_layout", "_files")


def select_data_lines(
    lines: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the lines after each file's header, joined to that file's layout."""
    data_lines = repartition_if_small(lines.where(F.col("line_no") > 1), "line_no")
    return join_layouts(data_lines, pin(_headers(lines)), FILE_KEY, features)


def parse_lines(lines: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse the features and label from lines joined to their layout, setting ``reason`` on malformed lines.

    Empty fields become null; NaN and infinities are preserved. If a line has non-numeric feature
    values, ``bad_column`` names the first such feature.
    """
    num_features = len(features)
    passthrough_cols = [name for name in lines.columns if name not in _LAYOUT_COLUMNS]
    structural_error = (
        F.when(~F.col("usable"), "bad_header")
        .when(F.trim("line_text") == "", "blank")
        .when(F.col("line_text") == F.col("header"), "header_again")
        .when(F.size("fields") != F.col("field_count"), "field_count")
    )
    cells_sql = ", ".join(
        f"get(fields, get(positions, {i}))" for i in range(num_features)
    )
    # The cast rejects signed NaNs and accepts some non-numeric strings, such as "1d".
    # It is enough to validate plain numeric lines; only the rest go through the much slower regex.
    normalized_cells_sql = "split(regexp_replace(joined, '(?i)[+-]nan', 'nan'), ',')"
    numbers = F.expr(
        f"try_cast(if(plain, cells, {normalized_cells_sql}) AS array<double>)"
    )
    # array_contains returns null when there is no match and the array contains a null.
    needs_validation = F.expr(
        "NOT plain OR array_contains(numbers, double('nan')) IS NULL"
    )
    unparsed_suffix = F.regexp_replace(
        F.expr("joined || ','"), _PARSABLE_FIELDS_PATTERN, ""
    )
    first_bad_column = F.get(
        string_array_literal(features),
        num_features - F.regexp_count(unparsed_suffix, F.lit(",")),
    )
    label_sql = f"get(fields, positions[{num_features}])"
    features_sql = "".join(
        f"get(numbers, {i}) AS {quoted(name)}, " for i, name in enumerate(features)
    )
    parsed = F.expr(
        "struct(coalesce(misshapen, nvl2(bad_column, 'not_a_number', NULL)) AS reason, bad_column,"
        f" {features_sql} if(trim({label_sql}) = '', NULL, {label_sql}) AS label)"
    )
    return (
        lines.withColumn("fields", F.split("line_text", ","))
        .withColumn("misshapen", structural_error)
        .withColumn("cells", F.expr(f"if(misshapen IS NULL, array({cells_sql}), NULL)"))
        .withColumn("joined", F.array_join("cells", ","))
        .withColumn("plain", F.col("joined").rlike(_PLAIN_FIELDS_PATTERN))
        .withColumn("numbers", numbers)
        .withColumn("bad_column", F.when(needs_validation, first_bad_column))
        # The generator blocks predicate pushdown; otherwise each pushed filter would split the line again.
        .select(*passthrough_cols, F.inline(F.array(parsed)))
    )


def select_valid_flows(
    parsed: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the successfully parsed flows, each with its source file."""
    return parsed.where(F.col("reason").isNull()).selectExpr(
        *FILE_KEY, *map(quoted, features), "label"
    )


def select_malformed_lines(
    parsed: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the lines that failed to parse, with their location, full text and failure reason."""
    return parsed.where(F.col("reason").isNotNull()).drop(*features, "label")


def check_headers(lines: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Report each file's header anomalies and whether its layout matches the first file in its dataset."""
    headers = pin(
        _headers(lines)
        .withColumn("fields", F.split("header", ","))
        .withColumn("names", F.transform("fields", plain_name_of))
    )
    first_headers = headers.groupBy("dataset").agg(
        F.min_by("names", "file_name").alias("first_names")
    )
    line_counts = lines.groupBy(*FILE_KEY).agg((F.count("*") - 1).alias("data_lines"))
    num_missing = F.size(
        F.array_except(string_array_literal([*features, "label"]), "names")
    )
    identifiers = F.array_intersect(string_array_literal(CAPTURE_IDENTIFIERS), "names")
    return (
        join_lookup(headers, first_headers, ["dataset"])
        .join(line_counts, FILE_KEY)
        .select(
            *FILE_KEY,
            "data_lines",
            F.size("fields").alias("header_fields"),
            F.size(F.filter("fields", lambda field: field != F.trim(field))).alias(
                "padded_fields"
            ),
            (F.size("names") - F.size(F.array_distinct("names"))).alias(
                "repeated_fields"
            ),
            num_missing.alias("missing_columns"),
            F.size(identifiers).alias("identifier_columns"),
            (num_missing == 0).alias("usable"),
            (F.col("names") == F.col("first_names")).alias("same_layout"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header field."""
    value = F.col("value")
    as_bigint = value.try_cast("bigint")
    integer_type_index = F.when(
        as_bigint.between(-(2**31), 2**31 - 1), _CANDIDATE_TYPES.index("int")
    ).otherwise(
        F.when(as_bigint.isNotNull(), _CANDIDATE_TYPES.index("bigint")).otherwise(
            _CANDIDATE_TYPES.index("double")
        )
    )
    type_index = (
        F.when(value.rlike(r"^[+-]?+\d++\z"), integer_type_index)
        .when(value.rlike(rf"^{_NUMBER_PATTERN}\z"), _CANDIDATE_TYPES.index("double"))
        .otherwise(_CANDIDATE_TYPES.index("string"))
    )
    # Runs of up to nine digits fit any type, so replacing them with "1" preserves types and makes most lines identical.
    normalized_line = F.regexp_replace("line_text", r"(?<!\d)\d{1,9}+(?!\d)", "1")
    fields = F.expr(
        "if(size(split(shape, ',')) = field_count, split(shape, ','), NULL)"
    )
    field_stats = (
        select_data_lines(lines)
        .where(F.col("line_text") != F.col("header"))
        .groupBy(*FILE_KEY, "field_count", normalized_line.alias("shape"))
        .agg(F.count("*").alias("lines"))
        .select(*FILE_KEY, "lines", F.posexplode(fields).alias("position", "value"))
        .withColumn("value", F.trim("value"))
        .where(value != "")
        .withColumn("type_no", type_index)
        .groupBy(*FILE_KEY, "position")
        .agg(
            F.sum("lines").alias("n_values"),
            sum_where(
                F.col("type_no") == _CANDIDATE_TYPES.index("string"), "lines"
            ).alias("n_text"),
            string_array_literal(_CANDIDATE_TYPES)[F.max("type_no")].alias(
                "inferred_type"
            ),
        )
    )
    fields = _headers(lines).select(
        *FILE_KEY, F.posexplode(F.split("header", ",")).alias("position", "header_name")
    )
    return fields.join(field_stats, [*FILE_KEY, "position"], "left").select(
        *FILE_KEY,
        (F.col("position") + 1).alias("field_no"),
        F.trim("header_name").alias("header_name"),
        F.zeroifnull("n_values").alias("n_values"),
        F.zeroifnull("n_text").alias("n_text"),
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
    )
