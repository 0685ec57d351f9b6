"""Column expressions over features, labels and probabilities."""

import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schema import ATTEMPT_LABELS

TIE_TOLERANCE = 1e-9
_NAME_SEPARATORS = "[^a-z0-9]+"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string_literal(text: str) -> str:
    """Build a SQL string literal. Text with special characters is hex-encoded so parser settings cannot alter it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ./-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build an array literal of strings in one call rather than one per element."""
    return F.expr(
        f"cast(array({', '.join(map(_sql_string_literal, strings))}) AS array<string>)"
    )


def number_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one call rather than one per element."""
    return F.expr(f"array({', '.join(f'{float(number)!r}D' for number in numbers)})")


def plain_name(name: str) -> str:
    """Normalize a header field to snake_case, e.g. `` Flow Bytes/s`` becomes ``flow_bytes_s``."""
    return re.sub(_NAME_SEPARATORS, "_", name.lower()).strip("_")


def plain_name_of(field: Column) -> Column:
    """Apply the :func:`plain_name` normalization as a column expression."""
    # Avoid Spark's `lower`: it initializes Unicode tables, which takes seconds on every executor.
    lowered = F.translate(
        field, ascii_uppercase + "\N{KELVIN SIGN}", ascii_lowercase + "k"
    )
    lowered = F.replace(lowered, F.lit("İ"), F.lit("İ".lower()))
    return F.btrim(F.regexp_replace(lowered, _NAME_SEPARATORS, "_"), F.lit("_"))


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null."""
    dtypes = dict(df.dtypes)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions += [
        f"abs({quoted(name)}) < double('inf')"
        for name in columns
        if dtypes[name] in ("float", "double")
    ]
    return F.expr(" AND ".join(conditions or ["true"]))


def label_contains(substrings: Iterable[str]) -> Column:
    """Return true where the label contains any of the substrings (case-sensitive)."""
    return F.expr(
        " OR ".join(
            f"contains(label, {_sql_string_literal(text)})" for text in substrings
        )
        or "false"
    )


def is_attempted_attack() -> Column:
    """Return true where the label denotes a failed attack attempt."""
    return label_contains(ATTEMPT_LABELS)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def feature_name(features: Sequence[str], position_col: str = "position") -> Column:
    """Look up the feature name for an index into :func:`feature_array`."""
    return string_array_literal(features)[F.col(position_col)].alias("feature")


def to_nine_decimals(value: Column) -> Column:
    """Round to nine decimals so floating-point noise does not break ties, and normalize negative zero."""
    return F.rint(value * 1e9) / 1e9 + 0.0


def argmax_class(votes: str, num_trees: str) -> Column:
    """Return the class with the highest probability (votes / trees), breaking ties by lowest class id."""
    max_votes = f"array_max({votes})"
    thresholds = (
        f"array_repeat({max_votes} - {num_trees} * {TIE_TOLERANCE}, size({votes}))"
    )
    first_tied = f"array_position(zip_with({votes}, {thresholds}, (vote, bar) -> vote >= bar), true)"
    # Fast path: skip the tie search in the common case of a clear majority.
    return F.expr(
        f"int(if({max_votes} > {num_trees} * 0.51D, array_position({votes}, {max_votes}), {first_tied}) - 1)"
    )


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key and seed.

    The value is stable across task retries and reproducible in any tool that supports MD5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return true for a deterministic random sample of keys, independent of any split with the same seed."""
    return (
        deterministic_uniform(F.xxhash64(key), seed) < fraction
        if fraction < 1
        else F.lit(True)
    )


def content_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash over the given columns."""
    return F.expr(f"xxhash64({', '.join(map(quoted, columns))})")


def content_id_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return two independent hashes of non-null columns, keyed by name, for use as a 128-bit surrogate key."""
    column_list = ", ".join(map(quoted, columns))
    return {
        f"_content{salt}": F.expr(f"xxhash64({salt}, {column_list})")
        for salt in range(2)
    }


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))
