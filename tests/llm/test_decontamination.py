"""Test the FM-index and contamination detection against brute-force reference implementations."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries, queries_sql
from furrow.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_docs,
    find_contamination,
)
from furrow.llm.fm_index import FMIndex, suffix_array
from furrow.operators.frames import create_local_df
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def reference_contamination(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, words in ((row[0], tokenize_words(row[1])) for row in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None, database=None)
@given(
    text=st.lists(st.integers(1, 4), max_size=90),
    phrase=st.lists(st.integers(1, 9), min_size=1, max_size=3),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    terminated = [*text, 0]
    expected_order = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_order
    index = FMIndex(np.array(text, np.int32))
    [first], [count] = index.search(np.array([[*phrase, -1]]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "part_bytes": 150}])
def test_find_contamination_matches_reference_on_edge_cases(spark, limits):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(n, 40, 4)) for n in range(40)),
        (8, "x y"),
        (9, "z"),
    ]
    items = [(n, generate_text(500 + n, 2 + n, 4)) for n in range(8, 12)]
    items += [(9, "ONE!"), (9, "one"), (1, None), (2, "?"), (None, "日本語 🙂")]
    items += [(3, "y z"), (4, "école")]
    result = find_contamination(
        make_documents_df(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        5,
        **limits,
    )
    actual = result.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_same_rows(actual, reference_contamination(rows, items, 5))


def test_adjacent_spans_are_merged_and_removed_by_character_offset(spark):
    docs = make_documents_df(
        spark, [(1, "Ça 🙂: a b, C d; e f. Stay à b c!"), (2, None), (3, "a x b")]
    )
    benchmark = create_local_df(spark, [(1, "a b c d"), (2, "e f")], ITEMS_SCHEMA)
    [spans] = (
        find_contamination(docs, benchmark, 2)
        .filter("doc_id = 1")
        .select("spans")
        .first()
    )
    assert [tuple(span) for span in spans] == [(2, 8, 6, 19), (10, 12, 28, 31)]
    clean_rows = [(2, None), (3, "a x b")]
    expected = make_documents_df(spark, [(1, "Ça 🙂: . Stay à !"), *clean_rows])
    assert_same_rows(remove_contaminated_spans(docs, benchmark, 2), expected)
    assert_same_rows(
        drop_contaminated_docs(docs, benchmark, 2), make_documents_df(spark, clean_rows)
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, no_docs, odd_docs):
    assert find_contamination(
        no_docs, create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        drop_contaminated_docs(odd_docs, create_local_df(spark, [], ITEMS_SCHEMA)),
        odd_docs,
    )


def test_benchmark_leaks_matches_reference(spark, medium_dir):
    rows = collect_sorted_rows(pq.read_table(f"{medium_dir}/documents.parquet"))
    items = collect_sorted_rows(pq.read_table(f"{medium_dir}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(rows, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_dir).drop("n_spans"), expected
    )


def test_benchmark_leaks_matches_sql(spark, medium_dir):
    actual = queries.benchmark_leaks(spark, medium_dir)
    assert_matches_sql(actual, queries_sql.BENCHMARK_LEAKS, medium_dir)
