"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two WORDS ",
    "\ufeffÉté İ ß \U0001f600\u00a0x\u2003y \x00 \x1c\x85 \u2581z",
    "a\r\nb\n\n\na\r\n b\nb",
    "la la la la la la",
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "content",
    "blob",
    "node",
    "size",
    "hits",
    "scope",
    "words",
    "count",
    "_salt",
    "a.b",
]


def generate_text(seed: object, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(repr(seed))
    words = (_make_word(int(vocab_size ** rng.random())) for _ in range(n_words))
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [40, 2, 2, 1])[0] for word in words
    )


def _make_word(word_id: int) -> str:
    syllables = ["ta", "re", "mi", "so", "lun", "ke", "vo", "dra", "pi", "nel"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable[int | None] = ()
) -> DataFrame:
    """Create a documents DataFrame with the given ids, defaulting to sequential ids from 0."""
    texts = list(texts)
    id_text_pairs = zip(list(ids) or range(len(texts)), texts, strict=True)
    return local_table(
        spark,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in id_text_pairs
        ],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
