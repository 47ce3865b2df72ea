"""Tests for the corpus pipeline stages on injected documents, edge-case rows and empty input."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from furrow import cli
from furrow.llm.queries import JOBS
from furrow.sources.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows

parametrize_stages = pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
JUNK, COPY, NEAR_COPY, LEAK = range(9000, 9004)


@pytest.fixture(scope="module")
def planted_dir(medium_dir, tmp_path_factory):
    """Copy the corpus, adding spam and duplicate, near-duplicate and contaminated versions of a good document."""
    output_dir = tmp_path_factory.mktemp("planted")
    names = "documents", "labels", "benchmark"
    tables = {name: pq.read_table(f"{medium_dir}/{name}.parquet") for name in names}
    high_quality = (
        tables["documents"]
        .join(tables["labels"], "doc_id")
        .to_pandas()
        .query("quality == 1")
    )
    longest_text = high_quality.nlargest(1, "n_chars").text.item()
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    texts = [
        "spam " * 200,
        longest_text,
        f"{longest_text} The end.",
        f"{longest_text[:1500]}\n{benchmark_text}",
    ]
    rows = [
        {"doc_id": JUNK + n, "text": text, "source": "src0"}
        for n, text in enumerate(texts)
    ]
    injected = pa.Table.from_pylist(rows, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], injected])
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_documents(spark, planted_dir):
    docs_df = source_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    accepted, deduplicated, decontaminated, mixed, written = stage_id_counts
    labels = collect_sorted_rows(
        pq.read_table(f"{planted_dir}/labels.parquet", columns=["doc_id", "quality"])
    )
    assert sum((doc_id in accepted) != quality for doc_id, quality in labels) <= 2
    assert [
        sorted(doc_id for doc_id in ids if doc_id >= JUNK)
        for ids in (accepted, deduplicated, decontaminated)
    ] == [
        [COPY, NEAR_COPY, LEAK],
        [LEAK],
        [],
    ]
    assert len(decontaminated) > 0.8 * len(accepted)
    assert (
        mixed.keys() <= decontaminated.keys()
        and max(mixed.values()) == 2
        and written == mixed
    )
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), docs_df)


@parametrize_stages
def test_edge_case_rows_are_unchanged_or_dropped(spark, small_dir, odd_docs, stage):
    result_df = materialize(stage(spark, odd_docs, small_dir))
    if stage is corpus_pipeline.encode_tokens:
        assert_same_rows(result_df.select("doc_id"), odd_docs.select("doc_id"))
    else:
        assert result_df.dtypes == odd_docs.dtypes
        assert (
            set()
            < set(collect_sorted_rows(result_df))
            <= set(collect_sorted_rows(odd_docs))
        )


@parametrize_stages
def test_empty_input(spark, small_dir, no_docs, stage):
    assert materialize(stage(spark, materialize(no_docs), small_dir)).isEmpty()


def test_cli_runs_corpus_job(spark, small_dir, tmp_path):
    cli.main(["shuffled_shards", "--data", small_dir, "--output", str(tmp_path)], JOBS)
    assert spark.read.parquet(f"{tmp_path}/data/shards").count() == 200
