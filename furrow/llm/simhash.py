"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``2r`` if and only if some variant is within ``r`` bits
of both. Each fingerprint therefore emits all variants within half the distance, and fingerprints
are matched on equal variants. The shuffle key is a variant's bit prefix, called its *cell*. A
fingerprint's variants in one cell are shuffled as a single row and expanded afterwards, which
reduces the shuffle from 2,081 rows per fingerprint to a few dozen.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, isnull, lit, struct

from furrow.functions.sql_text import typed_literal
from furrow.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from furrow.llm.components import find_local_roots, with_component_minimum
from furrow.llm.frames import replicate_rows, row_key, with_text_results
from furrow.llm.words import SPACED_WORDS, TokenizedTexts
from furrow.operators.frames import materialize_summary, union_all
from furrow.operators.joins import join_salted, join_summary
from furrow.session import task_slots
from furrow.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 6
CHUNK_BYTES, CHUNK_ROWS = 1 << 19, 1024
MAX_CELL_VARIANTS = 2_000_000
REFINEMENT_BITS = 12


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each document's full text.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle counts
    as one shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_text_results(
        docs, compute, ["text"], "fingerprint bigint", CHUNK_BYTES, CHUNK_ROWS
    )


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. No matching pair is missed. Texts are never
    truncated, and a tied bit vote gives 0. Null and empty texts share one component. Duplicate rows
    are preserved. Rows with a null id are matched normally, but ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    components_df = clusters_df.selectExpr(
        "node AS fingerprint", "leader.doc_id AS component_id"
    )
    joined_df = join_salted(fingerprints_df, components_df, "fingerprint")
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_simhash_duplicates`` component.

    Exactly one row is kept, even if it has exact duplicates or the component has only null ids.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    canonical_df = clusters_df.filter("first.key = leader.key").selectExpr(
        "leader.key", "1 AS copies"
    )
    grouped = (
        fingerprints_df.selectExpr("key", "0 AS copies")
        .unionByName(canonical_df)
        .groupBy("key")
    )
    copy_counts_df = grouped.agg(
        expr("sum(copies) AS copies"), expr("count_if(copies = 0) AS twins")
    )
    return replicate_rows(docs, row_key("text"), copy_counts_df)


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Cell sizes are computed first. A cell with more than ``max_cell_variants`` variants is split on
    a longer prefix until it fits, so a large cluster of near duplicates never lands in one task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    radius = (max_distance + 1) // 2
    num_partitions = task_slots(fingerprints_df.sparkSession)
    num_cells = 2 * max(
        fingerprints_df.count() * _hamming_ball_size(BITS, radius) // max_cell_variants,
        num_partitions,
    )
    pending_df = fingerprints_df.selectExpr(
        "fingerprint", "0L AS cell", f"{radius} AS spare"
    )
    suffix_bits, step_bits, edge_dfs = BITS, min(num_cells.bit_length(), BITS // 2), []
    while True:
        pending_df, suffix_bits = (
            _refine_cells(pending_df, suffix_bits, step_bits, radius),
            suffix_bits - step_bits,
        )
        variant_count = get(
            lit(
                [_hamming_ball_size(suffix_bits, flips) for flips in range(radius + 1)]
            ),
            "spare",
        )
        cell_sizes_df = pending_df.groupBy("cell").agg(
            F.sum(variant_count).alias("load")
        )
        oversized_df = materialize_summary(
            cell_sizes_df.filter(
                f"load > {max_cell_variants} AND {suffix_bits} > 0"
            ).select("cell")
        )
        # A cell with no suffix bits is a single variant, so it holds at most one Hamming ball.
        ready_df = join_summary(pending_df, oversized_df, ["cell"], "left_anti")
        grouped = ready_df.repartition(num_partitions, "cell").groupBy("cell")
        edge_dfs.append(
            grouped.applyInArrow(
                _make_cell_linker(suffix_bits, max_distance), "a bigint, b bigint"
            )
        )
        if oversized_df.isEmpty():
            return union_all(edge_dfs)
        pending_df = materialize(
            join_summary(pending_df, oversized_df, ["cell"], "left_semi")
        )
        step_bits = min(REFINEMENT_BITS, suffix_bits)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and each fingerprint's ``first`` row and component ``leader``."""
    fingerprints_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize(
        fingerprints_df.select("doc_id", row_key("text").alias("key"), "fingerprint")
    )
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key"))
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    # Finding and merging edges in one task would start a second Python worker. Spark keeps it alive
    # and reuses it for later tasks, so every core would hold the memory of two workers.
    edges_df = materialize(
        find_hamming_links(nodes_df.select("fingerprint"), max_distance)
    )
    nodes_df = nodes_df.withColumnRenamed("fingerprint", "node")
    return fingerprints_df, with_component_minimum(
        nodes_df, edges_df, "first", "leader"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts, SPACED_WORDS)
    data, offsets = words.single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = sizes_to_segment_ids(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    spans = zip(offsets[first_words].tolist(), ends.tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], "<u8"
    )
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    votes = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    bit_masks = [1 << bit for bit in range(bits)]
    return [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_masks, flips)
    ]


def _refine_cells(
    pending_df: DataFrame, suffix_bits: int, step_bits: int, radius: int
) -> DataFrame:
    """Extend each ``cell`` by ``step_bits`` bits, with a row per variant within ``spare`` flips."""
    ball_masks = typed_literal(
        [_hamming_ball_masks(step_bits, flips) for flips in range(radius + 1)],
        "array<array<bigint>>",
    )
    next_bits = (
        f"shiftright(fingerprint, {suffix_bits - step_bits}) & {(1 << step_bits) - 1}L"
    )
    return pending_df.selectExpr(
        "*", f"explode({ball_masks}[spare]) AS flips"
    ).selectExpr(
        "fingerprint",
        f"shiftleft(cell, {step_bits}) | (({next_bits}) ^ flips) AS cell",
        "spare - bit_count(flips) AS spare",
    )


def _make_cell_linker(
    suffix_bits: int, max_distance: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that expands a cell's variants and connects fingerprints that share one."""
    radius = (max_distance + 1) // 2
    suffix_mask = (1 << suffix_bits) - 1
    ball_masks = [
        np.array(_hamming_ball_masks(suffix_bits, flips)) for flips in range(radius + 1)
    ]

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("spare")
        fingerprints = cell["fingerprint"].to_numpy()
        remaining_flips = cell["spare"].to_numpy()
        suffixes = fingerprints & suffix_mask
        size = len(fingerprints)
        variants = np.concatenate(
            [
                (suffixes[remaining_flips == flips, None] ^ masks).ravel()
                for flips, masks in enumerate(ball_masks)
            ]
        )
        order = np.argsort(variants)
        run_starts = run_start_mask(variants[order])
        is_shared = ~(run_starts & np.append(run_starts[1:], True))
        order = order[is_shared]
        run_starts = run_starts[is_shared]
        variant_offsets = sizes_to_offsets(
            np.array([len(masks) for masks in ball_masks])[remaining_flips]
        )
        members = np.searchsorted(variant_offsets, order, "right") - 1
        # Pair each member only with the one nearest the variant: if two members are within
        # max_distance via this variant, both are also within max_distance of the nearest one.
        distances = radius - remaining_flips[members].astype(np.int64)
        distances += np.bitwise_count(suffixes[members] ^ variants[order])
        nearest = (
            np.minimum.reduceat(distances * size + members, np.flatnonzero(run_starts))
            % size
        )
        a, b = np.divmod(
            np.unique(nearest[np.cumsum(run_starts) - 1] * size + members), size
        )
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = find_local_roots(size, a[is_match], b[is_match])
        is_non_root = roots != np.arange(size)
        return pa.table(
            {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
        )

    return find_cell_edges
