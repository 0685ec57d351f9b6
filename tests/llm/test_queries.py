"""Tests for the built-in corpus queries, run against the sample tables."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowlens.llm import queries, queries_sql
from flowlens.llm.resources import read_vocabulary
from flowlens.llm.token_shards import DEFAULT_TOKENIZER_FILE
from tests.llm import brute_force
from tests.llm.corpus import read_table_records
from tests.support import assert_same_rows, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def docs(medium_dir) -> list[dict]:
    return sorted(
        read_table_records(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


def test_jaccard_join(spark, medium_dir, docs):
    component_ids = brute_force.find_component_ids(
        len(docs), brute_force.find_similar_pairs([doc["text"] for doc in docs])
    )
    assert len(set(component_ids)) < len(docs)
    assert sorted(queries.jaccard_join(spark, medium_dir).collect()) == [
        (
            doc["doc_id"],
            len(brute_force.extract_shingles(doc["text"])),
            docs[component_id]["doc_id"],
            component_ids.count(component_id),
        )
        for doc, component_id in zip(docs, component_ids)
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
    ],
    ids=["archives", "contamination", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(Path(small_dir) / f"{name}.parquet")).create(
                name
            )
        assert_same_rows(
            query(spark, small_dir).toArrow(),
            pa.table(connection.sql(statement).arrow()),
        )


@pytest.mark.parametrize(
    "query, rules",
    [
        (queries.personal_data, brute_force.PERSONAL_DATA),
        (queries.secret_scan, brute_force.SECRETS),
    ],
)
def test_span_reports_match_brute_force_without_false_positives(
    spark, medium_dir, docs, query, rules
):
    assert_same_rows(
        query(spark, medium_dir),
        [brute_force.build_span_report(doc, rules) for doc in docs],
    )


def test_token_shards(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc in docs:
        token_ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids + [0]
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(b"".join(n.to_bytes(4, "little") for n in token_ids)),
            )
        )
        offset += len(token_ids)
    assert sorted(queries.token_shards(spark, medium_dir).collect()) == expected


def test_quality_rules_match_brute_force_counts_and_agree_with_labels(
    spark, medium_dir, docs
):
    rows_by_id = {
        row["doc_id"]: row
        for row in to_records(queries.quality_rules(spark, medium_dir))
    }
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        assert (
            brute_force.compute_quality_counts(doc["text"]).items()
            <= rows_by_id[doc["doc_id"]].items()
        )
    eligible_labels = [
        label
        for label in read_table_records(medium_dir, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        kept_flags = [
            rows_by_id[label["doc_id"]]["kept"]
            for label in eligible_labels
            if label["quality"] == quality
        ]
        assert kept_flags.count(bool(quality)) >= 0.95 * len(kept_flags) > 0


def test_every_document_is_scored_and_encoded(spark, small_dir):
    doc_ids = sorted(
        doc["doc_id"] for doc in read_table_records(small_dir, "documents")
    )
    assert (
        sorted(
            row.doc_id for row in queries.quality_classifier(spark, small_dir).collect()
        )
        == doc_ids
    )
    assert (
        sorted(
            row.doc_id
            for row in queries.sampled_pieces(spark, small_dir).collect()
            if row.lossless
        )
        == doc_ids
    )


def test_formatted_chats_include_every_turn(spark, small_dir):
    rendered = "".join(
        row.text for row in queries.formatted_chats(spark, small_dir).collect()
    )
    assert all(
        f"{turn['role']}\n{turn['text']}<|im_end|>" in rendered
        for turn in read_table_records(small_dir, "conversations")
    )
