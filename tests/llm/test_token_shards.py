"""Tests for token shards. All file corruption is simulated."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowlens.llm.byte_pairs import BatchTokenizer
from flowlens.llm.resources import read_vocabulary
from flowlens.llm.simple8b import BLOCK_SIZE, PackedIds
from flowlens.llm.token_shards import (
    DEFAULT_TOKENIZER_FILE,
    read_token_shards,
    write_token_shards,
)
from flowlens.sources.storage import new_scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    "count", [0, 1, 59, BLOCK_SIZE - 1, BLOCK_SIZE, BLOCK_SIZE + 1, 5000]
)
def test_packed_ids_round_trip_in_full_and_by_range(count):
    rng = np.random.default_rng(count)
    boundary_values = [2**bits - offset for bits in range(1, 33) for offset in (1, 2)]
    id_arrays = [rng.integers(0, 2**bits, count) for bits in range(33)]
    id_arrays += [
        rng.choice(boundary_values, count),
        rng.choice(boundary_values[:32], count),
        np.minimum(rng.zipf(1.3, count), 50_000),
    ]
    for ids in id_arrays:
        packed = PackedIds.encode(ids.astype(np.uint32))
        assert packed.decode().tolist() == ids.tolist()
        start, end = sorted(rng.integers(0, count + 1, 2).tolist())
        assert packed.decode(start, end).tolist() == ids[start:end].tolist()


def test_packs_as_many_ids_per_word_as_possible():
    assert PackedIds.encode(np.array([0, 1, 2, 30_000])).words.tolist() == [
        12 << 60 | 30_001 << 45 | 3 << 30 | 2 << 15 | 1
    ]
    with_outlier = PackedIds.encode(np.array([2] * 14 + [4_000_000_000] + [2] * 15))
    assert (len(with_outlier.words), with_outlier.escapes.tolist()) == (
        1,
        [4_000_000_000],
    )


@pytest.mark.parametrize(
    "name, special_as_text",
    [
        (DEFAULT_TOKENIZER_FILE, False),
        (DEFAULT_TOKENIZER_FILE, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, special_as_text):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,!?'é\u00a0\u2003\u3000\x85\x1c7",
        " ",
        "'s",
        "'re",
        "the",
        "à",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(None, name))
    reference_tokenizer.encode_special_tokens = special_as_text
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    tokenizer = BatchTokenizer(read_vocabulary(None, name), special_as_text)
    for _ in range(2):
        assert tokenizer.encode(pa.array(texts)).as_lists().to_pylist() == expected


def test_shards_round_trip_tokens_in_doc_id_order(cramped_spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, 40) for n in range(60)]
        + [generate_text(0, 400_000), "twin", "twin", "tie", "no id"]
    )
    doc_ids = [*range(1000, 1000 - 20 * (len(texts) - 4), -20), 7, 7, 7, None]
    shard_dir = new_scratch_folder(cramped_spark, "tokens")
    assert (
        write_token_shards(
            with_conflicting_columns(make_documents_df(cramped_spark, texts, doc_ids)),
            shard_dir,
        ).count()
        > 1
    )
    rows = sorted(
        to_records(read_token_shards(shard_dir)), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in rows] == [None, *sorted(doc_ids[:-1])]
    assert [row["start"] for row in rows] == np.cumsum(
        [0] + [row["n_tokens"] for row in rows[:-1]]
    ).tolist()
    reference_tokenizer = Tokenizer.from_buffer(
        read_vocabulary(None, DEFAULT_TOKENIZER_FILE)
    )
    expected = [
        (
            doc_id,
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0],
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(map(str, expected)) == sorted(
        str((row["doc_id"], row["ids"])) for row in rows
    )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data[:-9] + b"\xff" + data[-8:], "checksum"),
        (lambda data: b"", "index"),
    ],
)
def test_reading_corrupt_shard_raises(spark, damage, complaint):
    shard_dir = new_scratch_folder(spark, "tokens")
    write_token_shards(make_documents_df(spark, ["some text"]), shard_dir)
    (shard_path,) = Path(shard_dir.path).glob("*.s8b")
    shard_path.write_bytes(damage(shard_path.read_bytes()))
    with pytest.raises(Exception, match=complaint):
        read_token_shards(shard_dir).collect()


def test_empty_input_writes_no_shards(spark):
    shard_dir = new_scratch_folder(spark, "tokens")
    assert (
        write_token_shards(make_documents_df(spark, []), shard_dir).count()
        == read_token_shards(shard_dir).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, []), shard_dir)
