"""Tests for source targets (checked by hand and by bisection) and systematic sampling guarantees."""

import math
from collections import Counter

import pytest

from furrow.llm import mixing, queries
from furrow.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, whitespace_tokenize
from tests.support import assert_same_rows, collect_sorted_rows


def make_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def assert_standard_mix(plan_rows):
    rows_by_source = {
        s: [r for r in plan_rows if r.source == s]
        for s in {row.source for row in plan_rows}
    }
    names = sorted(rows_by_source, key=lambda name: (name is None, name))
    sizes = [sum(row.size for row in rows_by_source[name]) for name in names]
    low, high = 0, 2 * sum(sizes)
    for _ in range(100):
        scale = (low + high) / 2
        targets = [
            min(scale * (5, 2, 1)[n % 3], 2 * size) for n, size in enumerate(sizes)
        ]
        low, high = (scale, high) if sum(targets) < 1.5 * sum(sizes) else (low, scale)
    for name, size, target in zip(names, sizes, targets):
        source_rows, rate = rows_by_source[name], target / (size or 1)
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) for row in source_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert abs(sum(r.copies * r.size for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_job_meets_all_source_targets(spark, medium_dir):
    plan_rows = queries.source_mix(spark, medium_dir).collect()
    assert len(plan_rows) == 1000 and all(
        row.taken == row.size * row.copies for row in plan_rows
    )
    assert_standard_mix(plan_rows)


def test_edge_case_rows_are_planned_and_emitted_unchanged(odd_docs):
    plan_df = queries.plan_default_mix(odd_docs)
    sizes = [
        (doc_id, len(whitespace_tokenize(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(plan_df.select("doc_id", "size"), sizes)
    assert_standard_mix(plan_df.collect())
    mixed_df = mixing.apply_mix(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns and set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(odd_docs))
    planned_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, "tied size", None, "ab"[n % 9 == 0]) for n in range(300)]
    )

    def collect_plan(df, seed):
        return collect_sorted_rows(
            mixing.plan_mix(df, make_weights_df(spark, a=1, b=1), 0.5, seed=seed)
        )

    assert (
        collect_plan(docs_df, 1)
        == collect_plan(docs_df.repartition(5), 1)
        != collect_plan(docs_df, 2)
    )


def test_plan_skips_unweighted_sources_and_caps_repeats(spark):
    docs_df = make_documents_df(
        spark, [(n, "a b c", None, source) for n, source in enumerate("aabcd")]
    )
    plan_df = mixing.plan_mix(
        docs_df, make_weights_df(spark, a=1, b=0, c=None), budget=10, max_repeats=3
    )
    expected = [("a", 18, 3), ("a", 18, 3), ("b", 0, 0), ("c", 0, 0), ("d", 0, 0)]
    assert_same_rows(plan_df.select("source", "target", "copies"), expected)


def test_empty_input_and_blank_documents(spark, no_docs):
    assert queries.plan_default_mix(no_docs).isEmpty()
    plan_df = queries.plan_default_mix(make_documents_df(spark, [(1, None), (2, " ")]))
    assert collect_sorted_rows(plan_df.select("target", "copies")) == [(0, 0)] * 2
