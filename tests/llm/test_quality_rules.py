"""Tests for the adaptive quality rules. All low-quality text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.quality_rules import QualityRules, QualitySignal, merge_sketches
from flowlens.session import local_table
from flowlens.sources.storage import stage_as_parquet
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")

RULES = QualityRules(min_group=20)


def generate_symbol_heavy_text(seed: object) -> str:
    return generate_text(seed, 200).replace("a ", "a* ").replace("e ", "e* ")


@pytest.fixture(scope="module")
def groups() -> list[tuple]:
    """Document rows where symbol-heavy text is normal only for the wiki source and the null language."""
    rows = [(generate_text(n, 200), "en", "news") for n in range(250)]
    rows += [(generate_symbol_heavy_text(n), "en", "wiki") for n in range(25)] + [
        (generate_symbol_heavy_text(-n), None, None) for n in range(25)
    ]
    rows += [
        (generate_symbol_heavy_text("x"), *group)
        for group in [("en", "news"), ("en", "tiny"), (None, "tiny"), ("xx", "tiny")]
    ]
    rows += [
        (generate_text("loud", 200).upper(), "en", "wiki"),
        (generate_text("short", 49), "en", "news"),
        (None, "yy", None),
    ]
    return [(doc_id, *row, None) for doc_id, row in enumerate(rows)]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é|", "<#>", " ", " ", " ", "\n", "\r", "\u00a0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)
    ]
    texts += [
        generate_text(0, 150_000),
        "x y " * 30_000,
        generate_text(1, 50),
        generate_text(1, 49),
    ]
    metrics_df = RULES.measure(make_documents_df(spark, texts).repartition(4))
    assert get_physical_plan(metrics_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(metrics_df)
    for row in to_records(metrics_df):
        expected = brute_force.compute_quality_counts(row["text"])
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_thresholds_are_applied_per_group(sessions, session, groups):
    docs_df = with_conflicting_columns(
        local_table(sessions[session], groups + groups[:1], DOCUMENT_SCHEMA)
    )
    rows = to_records(RULES.judge(stage_as_parquet(RULES.measure(docs_df))))
    assert len(rows) == len(groups) + 1
    assert_columns_preserved(rows)
    rejected = {row["doc_id"]: row["failed_signals"] for row in rows if not row["kept"]}
    assert rejected == {
        300: ["symbols"],
        301: ["symbols"],
        303: ["symbols"],
        304: ["capitals"],
        305: [],
        306: [],
    }


def test_merged_partial_sketches_equal_full_sketch(spark, groups):
    metrics_df = stage_as_parquet(
        RULES.measure(local_table(spark, groups, DOCUMENT_SCHEMA))
    )
    partial_sketches = [
        RULES.sketch(metrics_df.where(F.col("doc_id") % 3 == remainder))
        for remainder in range(3)
    ]
    merged_df = merge_sketches(*partial_sketches)
    full_df = RULES.sketch(metrics_df.repartition(7))
    assert sorted(map(str, merged_df.collect())) == sorted(map(str, full_df.collect()))


def test_small_sketch_approximates_quartiles_of_large_group(spark):
    rules = QualityRules(
        [QualitySignal("ratio", "n_symbols", "n_words", 0.0, two_sided=True)],
        groups=[],
        reach=0,
    )
    metrics_df = spark.range(200_000).selectExpr(
        "id * id AS n_symbols", "1000 AS n_words", "false AS base_failed"
    )
    sketch_df = stage_as_parquet(rules.sketch(metrics_df))
    assert sketch_df.count() < 2000
    quartiles = np.quantile(np.arange(200_000) ** 2 / 1000, [0.25, 0.75])
    assert tuple(rules.thresholds(sketch_df).first().limits.ratio) == pytest.approx(
        quartiles, rel=0.006
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["no documents", "none long enough"]
)
def test_rejects_all_documents_when_no_thresholds_can_be_computed(spark, texts):
    result_df = RULES.judge(RULES.measure(make_documents_df(spark, texts)))
    assert [row.kept for row in result_df.collect()] == [False] * len(texts)
