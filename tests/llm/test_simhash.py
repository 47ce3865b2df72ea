"""Tests for SimHash fingerprints and duplicate groups against a brute-force reference."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from furrow.llm import queries, simhash
from furrow.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_components,
    make_documents_df,
    generate_text,
    min_id,
    whitespace_tokenize,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text, width=4):
    words = whitespace_tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]


def reference_groups(rows, width=4, max_distance=4):
    fingerprints = [reference_fingerprint(row[1], width) for row in rows]
    groups = reference_components(
        len(rows), find_hamming_pairs(fingerprints, max_distance)
    )
    return [
        (row[0], fingerprint, min_id(rows[member][0] for member in group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


def test_job_matches_brute_force(spark, medium_dir):
    rows = collect_sorted_rows(
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(rows)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("width", [1, 4])
def test_edge_case_rows(odd_docs, width):
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in simhash.find_simhash_duplicates(
            odd_docs, width
        ).collect()
    ]
    assert_same_rows(actual, reference_groups(EDGE_CASE_ROWS, width))


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(0, 10**6), (1, 40), (3, 10**6), (4, 10**6), (4, 20_000)],
)
def test_hamming_links_match_brute_force_components(spark, distance, cell_variants):
    rng = np.random.default_rng(distance)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 + 1}
    for centre, size in zip(rng.integers(0, 2**64, 150, np.uint64), [120, *[1] * 149]):
        flips = (rng.choice(64, rng.integers(1, 7), replace=False) for _ in range(size))
        fingerprints |= {
            int(centre),
            *(int(centre) ^ sum(1 << int(b) for b in bits) for bits in flips),
        }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_df(spark, zip(signed), "fingerprint bigint")
    links_df = simhash.find_hamming_links(df, distance, cell_variants)
    edges = [map(signed.index, row) for row in links_df.collect()]
    expected = reference_components(
        len(fingerprints), find_hamming_pairs(fingerprints, distance)
    )
    assert reference_components(len(fingerprints), edges) == expected


def test_dedup_keeps_one_complete_row_per_group(spark):
    near_duplicate = (9, generate_text(5, 200_000) + " more")
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, near_duplicate])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        make_documents_df(
            spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 9, 11)]
        ),
    )


def test_empty_input_and_invalid_parameters(no_docs):
    assert simhash.find_simhash_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        simhash.find_simhash_duplicates(no_docs, max_distance=7)
    with pytest.raises(ValueError, match="shingle"):
        simhash.find_simhash_duplicates(no_docs, shingle_words=0)
