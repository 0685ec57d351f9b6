"""Tests for PII detection. All addresses, numbers and IDs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from flowlens.llm.pii import BootstrapConfig, find_pii, learn_patterns
from flowlens.llm.spans import redact
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")

FRAGMENTS = [
    *"@.- +()_%a7é\n\U0001f600",
    "ann@example.com",
    "10.0.0.255",
    "1.2.3.256",
    "000000000001.2.3.4",
    "99999999999.1.1.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "000000000000",
    "+1 (202) 555-0100",
    "+12345678",
]


def make_chained_context_texts() -> list[str]:
    """Build texts that need two bootstrap iterations.

    Seed matches yield the context pattern "reach". It matches staff IDs, which in turn yield the pattern "badge".
    """
    phrases = [f"reach user{n}@example.com" for n in range(24)]
    phrases += [f"Reach: ST-{1000 + n}" for n in range(6)] + [
        f"badge ST-{1000 + n}" for n in range(6)
    ]
    phrases += ["badge ZZ/77/01."] + [f"order {700000 + n}" for n in range(9)]
    phrases += [f"re 10.0.0.{n}" for n in range(9)] + ["re 555000111"]
    return [
        f"{generate_text(n, 80)} {phrase} word{'x' * n} {generate_text(-n, 20)}"
        for n, phrase in enumerate(phrases)
    ]


def get_detected_identifiers(pii_df) -> list[str]:
    spans = ((row["text"], span) for row in to_records(pii_df) for span in row["spans"])
    return sorted(
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == "identifier"
    )


def test_seed_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 12))) for _ in range(600)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts * 2, [None, 1] * len(texts))
    )
    pii_df = find_pii(docs_df)
    rows = to_records(pii_df)
    assert len(rows) == 2 * len(texts) and "Python" not in get_physical_plan(pii_df)
    assert_columns_preserved(rows)
    for row in rows:
        seed_spans = [span for span in row["spans"] if span["kind"] != "identifier"]
        assert seed_spans == brute_force.spans(row["text"], brute_force.PERSONAL_DATA)


@pytest.mark.parametrize("session", ["roomy", "snug", "cramped"])
def test_bootstrapping_detects_identifiers_not_covered_by_seed_rules(sessions, session):
    staff_ids = [f"ST-{1000 + n}" for n in range(6)]
    assert get_detected_identifiers(
        find_pii(make_documents_df(sessions[session], make_chained_context_texts()))
    ) == sorted([*staff_ids, *staff_ids, "ZZ/77/01"])


def test_single_iteration_learns_only_specific_seed_contexts(spark):
    patterns_df = learn_patterns(
        make_documents_df(spark, make_chained_context_texts()),
        settings=BootstrapConfig(iterations=1),
    )
    assert {(row.side, row.phrase.split()[-1]) for row in patterns_df.collect()} == {
        ("before", "reach")
    }
    assert patterns_df.where("phrase = 'reach'").select(
        "support", "instances"
    ).collect() == [(24, 30)]
    unseen_df = make_documents_df(
        spark, ["reach QQ-123456, badge QQ-654321, reach nobody"]
    )
    assert get_detected_identifiers(find_pii(unseen_df, patterns=patterns_df)) == [
        "QQ-123456"
    ]


def test_duplicates_of_one_seed_do_not_create_pattern(spark):
    assert (
        get_detected_identifiers(
            find_pii(
                make_documents_df(
                    spark, ["reach ann@example.com"] * 50 + ["reach ST-1000"]
                )
            )
        )
        == []
    )


def test_scans_very_long_texts_in_linear_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "é 10.0.0.1 ab-12345 " * 10_000,
    ]
    span_counts_df = (
        find_pii(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(F.size("spans"))
    )
    assert [count for (count,) in span_counts_df.collect()] == [0, 0, 1, 10_000]


def test_overlapping_spans_are_redacted_once(spark):
    texts = ["\ufeffé +4111111111119\ufeff or ann@example.com", None, "nothing"]
    redacted_df = (
        find_pii(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(redact(F.col("text"), F.col("spans")))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "\ufeffé [phone]\ufeff or [email]",
        None,
        "nothing",
    ]


def test_empty_input(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []
