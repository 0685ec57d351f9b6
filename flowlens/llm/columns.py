"""Column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import quoted

_KEY_BYTES = 16


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def text_of(name: str) -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def content_key(content: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash as a collision-resistant deduplication key."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, _KEY_BYTES)


def wrap_rows(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add temporary columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append the output columns, replacing input columns of the same name."""
    replaced_names = {name.lower() for name in output_columns}
    passthrough_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    # Use two selects: in one, an output could resolve to an unpacked column instead of the temporary one of that name.
    computed_df = wrapped_df.select(
        "row", *(value.alias(name) for name, value in output_columns.items())
    )
    return computed_df.select(
        *(computed_df["row"][name].alias(name) for name in passthrough_names),
        *map(column, output_columns),
    )
