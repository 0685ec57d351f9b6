"""Predefined corpus jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role,
text). Jobs that write files create a scratch directory under the session's shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.chat import format_chats
from flowlens.llm.cotraining import fit_quality_classifier
from flowlens.llm.decontamination import find_contamination
from flowlens.llm.jaccard import JaccardJoin
from flowlens.llm.pii import SEED_KINDS, find_pii
from flowlens.llm.quality_rules import COUNT_COLUMNS, QualityRules
from flowlens.llm.secret_ledger import GENERIC_RULES, SecretLedger
from flowlens.llm.sentence_pieces import encode_pieces
from flowlens.llm.spans import format_spans, filter_by_kind
from flowlens.llm.token_shards import read_token_shards, write_token_shards
from flowlens.llm.warc import read_warc, resolve_revisits, write_warc
from flowlens.operators.joins import repartition_if_small
from flowlens.sources.storage import Location, new_scratch_folder, stage_as_parquet


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{table}.parquet").literal)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(load(spark, data_dir, "documents"), "doc_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's payload size, digest and record type.

    For a revisit record, ``refers_to`` is the ID of the page that holds the original response.
    """
    output_dir = new_scratch_folder(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), output_dir)
    records = stage_as_parquet(
        read_warc(output_dir, strict=True).select(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            "payload_digest",
            F.length("payload").cast("long").alias("payload_bytes"),
        )
    )
    return resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched item IDs."""
    return find_contamination(
        documents(spark, data_dir), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the rule-based matches, plus all spans."""
    return _build_span_report(
        find_pii(documents(spark, data_dir).select("doc_id", "text")), SEED_KINDS
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read back each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_shards(load(spark, data_dir, "documents"), output_dir)
    tokens_df = read_token_shards(output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities from co-training, and its ``kept`` flag."""
    docs = documents(spark, data_dir)
    scored_df = fit_quality_classifier(docs, load(spark, data_dir, "labels")).score(
        docs
    )
    return scored_df.select("doc_id", "quality_score", "toxic_score", "kept")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new ledger. Return counts and a digest of generic-rule matches, plus all spans."""
    ledger = SecretLedger(new_scratch_folder(spark, "ledger"))
    spans_df = ledger.scan(documents(spark, data_dir).select("doc_id", "text"))
    return _build_span_report(spans_df, [rule.kind for rule in GENERIC_RULES])


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece IDs and flag whether they decode losslessly."""
    encoded_df = encode_pieces(documents(spark, data_dir).select("doc_id", "text"))
    return encoded_df.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "lossless",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping snapshots of longer conversations."""
    return format_chats(load(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the thresholds for its language and source."""
    rules = QualityRules()
    metrics_df = rules.measure(documents(spark, data_dir)).select(
        "doc_id", *rules.groups, *COUNT_COLUMNS, "base_failed"
    )
    return rules.judge(stage_as_parquet(metrics_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return JaccardJoin(documents(spark, data_dir).select("doc_id", "text")).components()


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
