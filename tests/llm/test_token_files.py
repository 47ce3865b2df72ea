"""Tests for the tokenizer fast path against ``tokenizers``, and for range coder round trips."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm import queries, token_files, tokenizing
from furrow.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r,.'s1aZéèÑ×÷ÿж©\xad🙂\x85\xa0   　\x1c\x00",
    "  ",
    "<|endoftext|>",
    "ll",
]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(read_tokenizer_definition())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert encode_texts(encoder, texts) == list(map(library, texts))


def test_cache_eviction_does_not_change_encoding(library, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 3000)
    for text in (generate_text(seed, 300) for seed in range(9)):
        assert encode_texts(encoder, [text]) == [library(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_json = read_tokenizer_definition("word_bpe_49k.json")
    texts = ["Hello,  World.", "", "ÉCOLE 12"]
    expected = Tokenizer.from_str(word_bpe_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(tokenizing.TextEncoder(word_bpe_json), texts) == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.integers(0, 5) | st.integers(0, 300_000), min_size=1), min_size=1
    )
)
def test_blocks_round_trip_losslessly(blocks):
    encoded = encode_blocks(list(map(np.array, blocks)))
    assert [ids.tolist() for ids in decode_blocks(encoded)] == blocks


def test_blocks_are_independent_and_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    uniform = rng.integers(0, 256, 4096)
    skewed = np.minimum(rng.geometric(0.5, 4096), 255)
    first_order = np.tile(rng.permutation(256), 16)
    second_order = [0, 1]
    while len(second_order) < 4096:
        second_order.append((second_order[-1] + second_order[-2]) % 50)
    blocks = [uniform, skewed, first_order, np.array(second_order), uniform[:77]]
    encoded = encode_blocks(blocks)
    assert encoded == [encode_blocks([block])[0] for block in blocks]
    assert all(
        np.array_equal(decode_blocks([payload])[0], ids)
        for payload, ids in zip(encoded, blocks)
    )
    bits_per_id = [8 * len(payload) / 4096 for payload in encoded]
    assert (
        8 < bits_per_id[0] < 8.5
        and bits_per_id[1] < 2.3
        and bits_per_id[2] < 1.2
        and bits_per_id[3] < 1.2
    )


def test_model_keeps_adapting_in_second_half_of_block():
    rng = np.random.default_rng(2)
    first_half = rng.integers(0, 256, 2048)
    second_half = rng.integers(256, 272, 2048)
    encoded_half, encoded_full = encode_blocks(
        [first_half, np.append(first_half, second_half)]
    )
    assert 8 * (len(encoded_full) - len(encoded_half)) / len(second_half) < 9


def test_mixture_updates_on_every_token():
    ids = np.tile(np.arange(64), 64)
    ids[::4] = np.random.default_rng(3).integers(64, 128, 1024)
    [block] = encode_blocks([ids])
    assert 8 * len(block) / len(ids) < 3.5


def test_detects_corrupt_blocks():
    [block] = encode_blocks([np.random.default_rng(1).integers(0, 99, 300)])
    # Deliberately corrupt the block by flipping a bit or truncating it.
    offsets = 0, 5, 8, 12, 30, 150
    flipped = [block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in offsets]
    for corrupted in (*flipped, block[:-40], block[:5]):
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupted])


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, library, tmp_path):
    token_files.write_token_files(
        odd_docs, f"{tmp_path}/out", end_id=70_000, block_ids=64
    )
    actual = (
        token_files.read_token_files(spark, f"{tmp_path}/out").sort("start").collect()
    )
    doc_ids = sorted(
        (row[0] for row in EDGE_CASE_ROWS),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
    assert [row.doc_id for row in actual] == doc_ids
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = [(row[0], [*library(row[1]), 70_000]) for row in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)


def test_empty_input(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, f"{tmp_path}/out")
    assert token_files.read_token_files(spark, f"{tmp_path}/out").isEmpty()


def test_job_matches_reference_tokenizer(spark, medium_dir, library):
    rows = collect_sorted_rows(
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    token_ids = [np.array([*library(text), 0], "<u4") for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert collect_sorted_rows(queries.token_stream(spark, medium_dir)) == expected
