"""Detect benchmark contamination in documents by matching n-grams with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching
therefore ignores differences in ASCII punctuation, spacing and line breaks.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowlens.llm.columns import wrap_rows, column, content_key, text_of, unwrap_rows
from flowlens.llm.resources import WorkerLocalBroadcast, configure_arrow_batch_size
from flowlens.operators.joins import join_sparse, measure_size_bytes
from flowlens.sources.storage import stage_as_parquet

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_HITS_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "passages array<struct<start:int,end:int,first_word:int,n_words:int>>"
)


def extract_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str] = ("text",), window: int = 10
) -> DataFrame:
    """Return one row per ``item_id`` (cast to string) and distinct ``phrase`` of ``window`` consecutive words.

    Fields such as question and answer are processed separately. A field shorter than ``window`` words
    yields a single phrase, and a field with no words yields none.
    """
    lowercased = F.translate("field", ascii_uppercase, ascii_lowercase)
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
    )
    ngrams = F.transform(
        start_positions,
        lambda start: F.array_join(F.slice("words", start, window), " "),
    )
    return (
        benchmark.select(
            column("item_id").cast("string").alias("item_id"),
            F.explode(F.array(*map(text_of, fields))).alias("field"),
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .select("item_id", F.explode(ngrams).alias("phrase"))
        .where("phrase <> ''")
        .distinct()
    )


class _PhraseMatcher:
    """An Aho-Corasick automaton over phrases, each padded with spaces so that only whole words match."""

    def __init__(self, phrases: list[str], item_ids: list[str | None]):
        item_ids_by_phrase = defaultdict(list)
        for phrase, item_id in zip(phrases, item_ids):
            item_ids_by_phrase[phrase].append(item_id)
        self._owners = list(item_ids_by_phrase.values())
        self._lengths = np.array(
            [phrase.count(" ") + 1 for phrase in item_ids_by_phrase], int
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, phrase in enumerate(item_ids_by_phrase):
            self._automaton.add_word(
                f" {phrase} ".encode().decode("latin-1"), phrase_id
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes, previous_hits: dict | None) -> dict:
        """Find phrase matches in a text and merge them with the hits from previous benchmark shards."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
        matches = list(self._automaton.iter(normalized_text)) if self._owners else []
        if not matches:
            return previous_hits or {
                "n_words": len(words),
                "item_ids": [],
                "passages": [],
            }

        trailing_space_offsets, phrase_ids = np.array(matches).T
        match_ends = (
            np.searchsorted(
                np.cumsum([len(word) + 1 for word in words]), trailing_space_offsets
            )
            + 1
        )
        start_counts = np.bincount(
            match_ends - self._lengths[phrase_ids], minlength=len(words) + 1
        )
        is_hit = (
            np.cumsum(start_counts - np.bincount(match_ends, minlength=len(words) + 1))
            > 0
        )
        item_ids = {
            item_id
            for phrase_id in np.unique(phrase_ids)
            for item_id in self._owners[phrase_id]
        }
        if previous_hits:
            item_ids.update(previous_hits["item_ids"])
            for passage in previous_hits["passages"]:
                is_hit[passage["first_word"] :][: passage["n_words"]] = True

        word_spans = [word.span() for word in re.finditer(_WORD_PATTERN, text.decode())]
        passages = [
            {
                "start": word_spans[start][0],
                "end": word_spans[end - 1][1],
                "first_word": start,
                "n_words": end - start,
            }
            for start, end in np.flatnonzero(np.diff(is_hit, prepend=False))
            .reshape(-1, 2)
            .tolist()
        ]
        return {
            "n_words": len(words),
            "item_ids": sorted(item_ids - {None}),
            "passages": passages,
        }


def _build_scan_udf(ngrams: DataFrame) -> Callable[[Column, Column], Column]:
    table = ngrams.toArrow()
    matcher = WorkerLocalBroadcast(
        ngrams.sparkSession,
        _PhraseMatcher,
        table["phrase"].to_pylist(),
        table["item_id"].to_pylist(),
    )
    hits_schema = StructType.fromDDL(_HITS_SCHEMA)
    hits_arrow_type = to_arrow_type(hits_schema)

    def scan(texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        text_bytes = (text.as_py() for text in texts.cast(pa.binary()))
        return pa.array(
            list(map(matcher.get().scan, text_bytes, previous_hits.to_pylist())),
            hits_arrow_type,
        )

    return F.arrow_udf(scan, hits_schema)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    ngrams = stage_as_parquet(extract_benchmark_ngrams(benchmark, fields, window))
    num_shards = max(1, ceil(measure_size_bytes(ngrams) / automaton_bytes))
    ngram_shard = F.pmod(F.xxhash64("phrase", "item_id"), F.lit(num_shards))
    wrapped_docs = wrap_rows(
        docs, text=text_of(text), content=content_key(text_of(text))
    )
    scanned = wrapped_docs.withColumn(
        "hits", F.lit(None).cast(StructType.fromDDL(_HITS_SCHEMA))
    )
    for shard in range(num_shards):
        if shard:
            previous_hits = stage_as_parquet(scanned.select("content", "hits")).where(
                "size(hits.passages) > 0"
            )
            scanned = join_sparse(
                wrapped_docs,
                stage_as_parquet(previous_hits.dropDuplicates(["content"])),
                ["content"],
            )
        scan_udf = _build_scan_udf(ngrams.where(ngram_shard == shard))
        scanned = scanned.withColumn("hits", scan_udf(F.col("text"), F.col("hits")))
    return scanned


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated`` to each document.

    A word is a hit if it is part of a matched n-gram from :func:`extract_benchmark_ngrams`. Options
    include that function's ``fields`` and ``window``, and the documents' ``text`` column. ``passages``
    are the maximal runs of matched words, with offsets into the original text. ``item_ids`` are sorted
    strings; items that share an id count as one, and items with a null id match but are not listed.
    Null or empty text has no words, and an empty benchmark produces no hits.

    If the n-grams fit in ``automaton_bytes`` (8 MiB by default), the text is scanned once and never
    shuffled; each worker needs about 50 times that size in memory. A larger benchmark is split into
    shards of that size, which are matched against the documents sequentially with the same result.
    """
    passages = F.col("hits.passages")
    return unwrap_rows(
        _scan_documents(docs, benchmark, **options),
        n_words=F.col("hits.n_words"),
        n_hit=F.aggregate(
            passages["n_words"],
            F.lit(0).cast("long"),
            lambda acc, word_count: acc + word_count,
        ),
        item_ids=F.col("hits.item_ids"),
        passages=passages,
        contaminated=F.size(passages) > 0,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents that :func:`find_contamination` does not flag, with their original columns."""
    return unwrap_rows(
        _scan_documents(docs, benchmark, **options).where("size(hits.passages) = 0")
    )
