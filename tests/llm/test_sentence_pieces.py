import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from flowlens.llm.piece_lattice import PieceModel
from flowlens.llm.ragged import CHUNK_BYTES
from flowlens.llm.resources import read_vocabulary
from flowlens.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    decode_pieces,
    encode_pieces,
)
from flowlens.session import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL_FILE))


def enumerate_segmentations(
    text: str, piece_to_id: dict[str, int]
) -> list[tuple[int, ...]]:
    prefixes = [
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
    ]
    return (
        [
            (piece_to_id[prefix], *rest)
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :], piece_to_id)
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize(
    "alpha, text", [(0.0, "there"), (0.3, "at été"), (1.0, "inth")]
)
def test_sampled_segmentations_match_exact_distribution(library, alpha, text):
    normal_piece_ids = [
        n for n in range(3, library.get_piece_size()) if not library.is_byte(n)
    ]
    ranks = {
        piece_id: rank
        for rank, piece_id in enumerate(
            sorted(normal_piece_ids, key=lambda n: -library.get_score(n)), 1
        )
    }
    harmonic_sum = sum(1 / rank for rank in ranks.values())
    paths = enumerate_segmentations(
        f" {text}".replace(" ", "\u2581"),
        {library.id_to_piece(n): n for n in normal_piece_ids},
    )
    weights = np.array(
        [
            math.prod(1 / (ranks[piece_id] * harmonic_sum) for piece_id in path)
            ** alpha
            for path in paths
        ]
    )

    num_samples = 40_000
    samples = PieceModel(read_vocabulary(None, DEFAULT_MODEL_FILE), alpha).sample(
        pa.array([text] * num_samples), np.arange(num_samples)
    )
    counts = Counter(map(tuple, samples.as_lists().to_pylist()))
    assert len(paths) > 5 and counts.keys() <= set(paths)
    for path, expected in zip(paths, weights / weights.sum() * num_samples):
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 1


def test_round_trip_is_lossless_and_matches_sentencepiece(spark, library):
    rng = random.Random(0)
    fragments = [
        *" \n\t\u2581é梦龘\U0001f9ee\x00",
        "  ",
        "<s>",
        "<0x41>",
        "the",
        "e\u0301",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
    ]
    texts += [generate_text(0, 450_000), "=" * 3000]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = to_records(decode_pieces(encoded_df))
    assert_columns_preserved(rows)
    assert len(rows) == len(texts) and all(row["lossless"] for row in rows)
    for row in rows:
        assert (
            row["text"]
            == library.decode(row["piece_ids"])
            == (texts[row["doc_id"]] or "")
        )


def test_sampling_depends_only_on_text_key_and_seed(spark, cramped_spark):
    keys = [None, None, 7, 7, *range(100, 140)]

    def collect_samples(docs_df, **options) -> set[tuple]:
        return {
            (row.doc_id, *row.piece_ids)
            for row in encode_pieces(docs_df, **options).collect()
        }

    texts = [generate_text(0, 300)] * len(keys)
    baseline = collect_samples(make_documents_df(spark, texts, keys))
    assert len(baseline) == len({sample[1:] for sample in baseline}) == len(set(keys))
    assert baseline < collect_samples(
        make_documents_df(
            cramped_spark, ["other", *texts], [0, *reversed(keys)]
        ).repartition(2)
    )
    assert not baseline & collect_samples(make_documents_df(spark, texts, keys), seed=1)


def test_decodes_external_and_invalid_ids(spark, library):
    id_lists = [
        library.encode("Hello  wörld\n", add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 10**6, 0, 258],
    ]
    decoded_df = decode_pieces(
        local_table(spark, [(ids,) for ids in id_lists], "piece_ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [
        "Hello  wörld\n",
        "",
        "",
        "\ufffd" * 5,
    ]


def test_empty_input(spark):
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).collect() == []


def test_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "9m")
    for session in (default_session, configured_session):
        encode_pieces(make_documents_df(session, []))
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == (str(CHUNK_BYTES), "9m")
