"""Tests for the corpus operators' off-heap executor memory usage. All text is synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from furrow.llm import simhash, token_files, tokenizing
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A memory pool must outlive every buffer allocated from it.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], token_files.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


def test_link_search_and_merge_run_in_separate_tasks(spark, monkeypatch, capsys):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 3000)),
            (2, f"{generate_text(1, 3000)} end"),
            (3, generate_text(2, 50)),
        ],
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).select("doc_id"), [(1,), (3,)]
    )
    assert (
        max(plan.count("InArrow") + plan.count("ArrowEvalPython") for plan in plans)
        == 1
    )


def test_encoder_batches_are_bounded_by_chunk_size(spark, tmp_path, monkeypatch):
    chunk_bytes = 20_000
    text = generate_text(1, 500)
    original_segments = token_files._segments

    def check_and_segment(batches, **kwargs):
        batches = list(batches)
        if any(batch.nbytes > chunk_bytes + 2 * len(text) for batch in batches):
            raise MemoryError([batch.nbytes for batch in batches])
        return original_segments(batches, **kwargs)

    # The workers cannot import this module.
    check_and_segment.__module__ = "__main__"
    monkeypatch.setattr(token_files, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(token_files, "_segments", check_and_segment)
    original_setting = spark.conf.get(BATCH_SETTING)
    docs_df = make_documents_df(spark, [(doc_id, text) for doc_id in range(400)])
    token_files.write_token_files(docs_df, f"{tmp_path}/out", block_ids=64)
    assert spark.conf.get(BATCH_SETTING) == original_setting
    stored_df = token_files.read_token_files(spark, f"{tmp_path}/out", with_ids=False)
    assert_same_rows(
        stored_df.selectExpr("doc_id", "start / n_tokens"), zip(range(400), range(400))
    )


def test_encoding_peak_memory_is_below_word_cache_size(definition):
    encoder = tokenizing.TextEncoder(definition)
    default_pool = pa.default_memory_pool()
    cached_text = " ".join(map(str, range(100_000, 150_000)))
    encoder.encode(pa.array([cached_text]))
    text = "new 100007 words 149999 new 100007"
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        ids, _ = encoder.encode(pa.array([text]))
    finally:
        pa.set_memory_pool(default_pool)
    assert TRACKING_MEMORY_POOL.max_memory() < len(cached_text)
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )
