import random
from collections import Counter

import numpy as np
import pytest

from flowlens.llm.components import connected_components
from flowlens.llm.jaccard import JaccardJoin, JaccardJoinConfig
from flowlens.llm.ragged import Ragged
from flowlens.llm.shingles import PairwiseSetComparator
from flowlens.session import local_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records

pytestmark = pytest.mark.usefixtures("side_by_side")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            ["new", "other"], k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-duplicate clusters around the threshold, a chain, boilerplate, and sets nested by one shingle."""
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["two  words", "ONE"]
        + [generate_text(n, 60) for n in range(20)]
    )
    texts += [
        apply_random_edits(generate_text("big", 120), rng.randrange(9), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(
            generate_text(n % 15, 20 + 9 * (n % 15)), rng.randrange(5), rng
        )
        for n in range(60)
    ]
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 74))
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{generate_text(n, rng.randrange(40))} {generate_text('boilerplate', 60)}"
        for n in range(100, 150)
    ]
    texts += [
        " ".join(f"v{n}" for n in range(n_words))
        for n_words in (4, 5, 7, 8, 10, 12, 15)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "session, settings",
    [
        ("roomy", JaccardJoinConfig()),
        ("cramped", JaccardJoinConfig(block_shingles=600, hosts=1)),
        (
            "roomy",
            JaccardJoinConfig(
                words=2, threshold=0.9, orders=1, block_shingles=2000, hosts=2
            ),
        ),
        ("roomy", JaccardJoinConfig(words=1, threshold=0.5)),
    ],
)
def test_components_match_brute_force(sessions, texts, session, settings):
    components_df = JaccardJoin(
        make_documents_df(sessions[session], texts), settings
    ).components()
    component_ids = brute_force.find_component_ids(
        len(texts),
        brute_force.find_similar_pairs(texts, settings.words, settings.threshold),
    )
    assert sorted(components_df.collect()) == [
        (
            doc_id,
            len(brute_force.extract_shingles(text, settings.words)),
            component_ids[doc_id],
            component_ids.count(component_ids[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_returns_all_similar_pairs_of_distinct_texts(spark, texts):
    pairs = (
        JaccardJoin(
            make_documents_df(spark, texts), JaccardJoinConfig(block_shingles=3000)
        )
        .pairs()
        .collect()
    )
    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force.find_similar_pairs(texts).items()
        if canonical_ids.issuperset(pair)
    ]
    assert sorted(pairs) == expected and any(pair.similarity == 0.75 for pair in pairs)


def test_link_counts_include_exact_duplicates_of_document_and_neighbors(spark, texts):
    link_counts_df = JaccardJoin(
        make_documents_df(spark, texts), JaccardJoinConfig(block_shingles=3000)
    ).link_counts()
    degrees = Counter(
        doc_id for pair in brute_force.find_similar_pairs(texts) for doc_id in pair
    )
    assert sorted(link_counts_df.collect()) == [
        (
            doc_id,
            texts.index(text) if brute_force.extract_shingles(text) else doc_id,
            degrees[doc_id],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_deduplicates_when_components_exceed_broadcast_limit(snug_spark, texts):
    deduplicated_rows = to_records(
        JaccardJoin(
            with_conflicting_columns(make_documents_df(snug_spark, texts))
        ).deduplicated()
    )
    assert_columns_preserved(deduplicated_rows)
    component_ids = brute_force.find_component_ids(
        len(texts), brute_force.find_similar_pairs(texts)
    )
    assert sorted(row["doc_id"] for row in deduplicated_rows) == sorted(
        set(component_ids)
    )


def test_keeps_one_document_per_component_with_null_or_duplicate_ids(spark):
    long_text = generate_text(0, 100_000)
    duplicate_text = generate_text(1, 50)
    null_id_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text.upper()),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (8, None), (8, None), (9, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    join = JaccardJoin(docs_df)
    assert join.deduplicated().columns == docs_df.columns
    deduplicated_rows = to_records(join.deduplicated())
    assert_columns_preserved(deduplicated_rows)
    assert sorted(
        rows.index((row["doc_id"], row["text"])) for row in deduplicated_rows
    ) == [1, 3, 6, 8, 8, 10]
    component_ids = [row.component_id for row in join.components().collect()]
    assert sorted(component_ids, key=str) == [3] * 6 + [8, 8, 9, None, None]


@pytest.mark.parametrize("given", [[], [None], ["a", "b"]])
def test_keeps_all_documents_when_no_pairs_are_similar(spark, given):
    join = JaccardJoin(make_documents_df(spark, given))
    assert (
        join.components().where("component_id = doc_id").count()
        == join.deduplicated().count()
        == len(given)
    )


def test_additional_orderings_prune_false_positive_candidates():
    sets = np.arange(1, 40 * 20 + 1).reshape(40, 20)
    sets[:, 0] = 0
    comparator_args = (
        Ragged.of_lengths(sets.ravel(), [20] * 40),
        np.full(40, 20),
        np.full(40, 6),
        JaccardJoinConfig().ratio,
    )
    assert PairwiseSetComparator(*comparator_args, orders=1).candidates.all()
    assert PairwiseSetComparator(*comparator_args, orders=4).candidates.sum() == 40


def test_long_chain_and_large_star_form_two_components(spark):
    edges = [(n, n + 1) for n in range(500)] + [(5000, n) for n in range(1000, 3000)]
    component_sizes_df = (
        connected_components(local_table(spark, edges, "a long, b long"))
        .groupBy("component")
        .count()
    )
    assert sorted(size for _, size in component_sizes_df.collect()) == [501, 2001]
