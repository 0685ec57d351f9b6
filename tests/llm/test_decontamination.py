"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from flowlens.llm.decontamination import drop_contaminated, find_contamination
from flowlens.session import local_table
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

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which of the twelve Été moons is the smallest one, and why is that so?"


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 1500], ids=["one automaton", "several"]
)
def test_hits_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(1)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "é"]) + rng.choice([" ", "_", ".\n", " - "])
            for _ in range(n_words)
        )

    items = [(n, make_random_text(rng.choice([4, 9, 10, 14]))) for n in range(12)]
    items += [
        (2, QUESTION),
        (10, QUESTION),
        (None, "two words"),
        (20, None),
        (21, " ?! "),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(30) + text + make_random_text(3) for _, text in items[:12]),
        make_random_text(20_000),
    ]
    texts += [QUESTION.upper(), QUESTION, QUESTION, " ".join(QUESTION.split()[:9])]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        local_table(spark, items, BENCHMARK_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    rows = to_records(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit_positions, item_ids = brute_force.contamination(row["text"], items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            passage["first_word"] + offset
            for passage in row["passages"]
            for offset in range(passage["n_words"])
        } == hit_positions
        assert row["contaminated"] == bool(hit_positions)


def test_passage_offsets_refer_to_original_text(spark):
    excerpt = "WHICH of\n\nthe twelve Été moons -- is the smallest one"
    text = f"\U0001f600 İİ   ({excerpt})... perhaps Tiny Rock!"
    benchmark_df = local_table(
        spark,
        [("q1", QUESTION, "tiny rock")],
        "item_id string, question string, answer string",
    )
    row = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, fields=["question", "answer"]
    ).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        excerpt,
        "Tiny Rock",
    ]


def test_drops_only_contaminated_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [QUESTION, None, generate_text(0, 99), generate_text(0, 99)],
            [1, 1, None, None],
        )
    )
    clean_df = drop_contaminated(
        docs_df, local_table(spark, [(0, QUESTION)], BENCHMARK_SCHEMA)
    )
    plan = get_physical_plan(clean_df)
    assert (
        clean_df.columns == docs_df.columns
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    assert [row["text"] for row in to_records(clean_df)] == [
        None,
        generate_text(0, 99),
        generate_text(0, 99),
    ]
    assert_columns_preserved(to_records(clean_df))


def test_handles_empty_tables(spark):
    empty_benchmark_df = local_table(spark, [], BENCHMARK_SCHEMA)
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_TEXTS), empty_benchmark_df
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            make_documents_df(spark, []),
            local_table(spark, [(0, "x")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
