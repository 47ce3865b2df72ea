"""Near-duplicate detection for embeddings using multi-probe LSH on the E8 lattice.

Identical vectors are deduplicated first. Probing shuffles only keys; vectors are joined back only
for cells (hash buckets) that contain candidate pairs. Cosine similarity is then verified in tiles
of bounded size. Each pair is counted only in the first hash table where it collides, so tasks can
return edge counts and spanning trees, and the pairs themselves are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    expr,
    forall,
    lit,
    xxhash64,
)

from furrow.llm.arrays import run_start_mask
from furrow.llm.components import find_local_roots, with_component_minimum
from furrow.llm.lattice import LatticeHash
from furrow.operators.batches import indices_by_label, to_matrix
from furrow.operators.frames import ensure_parallelism
from furrow.operators.joins import HotKeys
from furrow.session import task_slots
from furrow.sources.scratch import materialize, with_stable_ids

TILE_ROWS = 512
CHUNK_ROWS = 2048


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    hashing: LatticeHash = LatticeHash(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id`` and:

    - ``n_links``: the number of other rows it matches directly.
    - ``component_id``: the smallest id in its connected component.
    - ``kept``: whether ``vec_id`` equals ``component_id``.

    Similarities are computed in double precision, so there are no false positives. The default
    hashing is tuned for a threshold of 0.93; a lower threshold needs wider cells.

    Vectors are compared only if they have the same dimension and the same value in the ``within``
    column. A row matches nothing if that value is null, or if its vector is null, empty, all zeros
    or contains a null or non-finite element. Duplicate rows match each other. A null id becomes the
    ``component_id`` only if the component has no other id. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = _with_scope_and_digest(embeddings, within)
    distinct_vectors = with_stable_ids(
        rows.filter("usable")
        .groupBy("digest", "scope", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first")),
        "node",
    )
    vectors = distinct_vectors.withColumn("width", F.size("vector"))
    verify = partial(_verify_candidates, hashing=hashing, threshold=threshold)
    edges = _assign_tiles(vectors, hashing, tile_rows).mapInArrow(
        verify, "a long, b long, links long"
    )
    edges = materialize(edges)
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct_vectors.select("node", "digest", "copies", "first").join(
        degrees, "node", "left"
    )
    components = with_component_minimum(
        nodes, edges.filter("a != b"), "first", "leader"
    )
    hot_keys = HotKeys.among(distinct_vectors, "digest", "copies")
    valid_rows = hot_keys.join(
        rows.filter("usable").select("vec_id", "digest"), components, ["digest"]
    )
    valid_rows = valid_rows.selectExpr(
        "vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "leader"
    )
    invalid_rows = rows.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS leader"
    )
    return valid_rows.unionByName(invalid_rows).selectExpr(
        "vec_id", "n_links", "leader AS component_id", "vec_id <=> leader AS kept"
    )


def _with_scope_and_digest(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Compute each row's blocking key (``scope``) and a 128-bit ``digest`` of scope and vector."""
    vector = col("embedding")
    group_key = col(within) if within else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        group_key.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest_parts = (F.hex(xxhash64(lit(seed), group_key, vector)) for seed in range(2))
    return embeddings.select(
        "vec_id",
        vector.alias("vector"),
        xxhash64(group_key, F.size(vector)).alias("scope"),
        concat_ws(":", *digest_parts).alias("digest"),
        coalesce(is_valid, lit(False)).alias("usable"),
    )


def _assign_tiles(
    vectors: DataFrame, hashing: LatticeHash, tile_rows: int
) -> DataFrame:
    """Assign candidate vectors to tiles, sorted by ``table`` and ``tile`` within each partition.

    Each cell is split into a grid of tiles. Query vectors, which probe the cell, are distributed
    over the grid's rows, and indexed vectors, whose home cell it is, over its columns. Within a
    tile, a vector acts as a query (``asks``), an indexed vector (``hosts``) or both.
    """
    probes = ensure_parallelism(
        vectors.select("node", "scope", "width", "vector")
    ).mapInArrow(
        partial(_generate_probes, hashing=hashing),
        "node bigint, table int, cell bigint, home boolean",
    )
    cell_sizes = probes.groupBy("cell").agg(
        count("*").alias("visitors"), count_if("home").alias("residents")
    )
    cell_sizes = materialize(cell_sizes.filter("residents > 0 AND visitors > 1"))
    candidates = HotKeys.among(cell_sizes, "cell", "visitors").join(
        probes, cell_sizes, ["cell"]
    )
    with_grid = candidates.join(
        vectors.select("node", "copies", "width", "vector"), "node"
    ).selectExpr(
        "*",
        f"ceil(visitors / {tile_rows}) AS n_rows",
        f"ceil(residents / {tile_rows}) AS n_columns",
        "pmod(xxhash64(node), n_rows) AS own_row",
        "pmod(xxhash64(node, cell), n_columns) AS own_column",
    )
    row_tiles = "sequence(own_row * n_columns, (own_row + 1) * n_columns - 1)"
    column_tiles = "sequence(own_column, n_rows * n_columns - 1, n_columns)"
    tile_idx = expr(
        f"explode(if(home, array_union({row_tiles}, {column_tiles}), {row_tiles}))"
    )
    tiles = with_grid.withColumn("place", tile_idx).selectExpr(
        "xxhash64(cell, place) AS tile",
        "place div n_columns = own_row AS asks",
        "home AND place % n_columns = own_column AS hosts",
        *("home", "table", "node", "copies", "width", "vector"),
    )
    num_partitions = task_slots(vectors.sparkSession)
    return tiles.repartition(num_partitions, "tile").sortWithinPartitions(
        "table", "tile"
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield the non-vector columns and the vectors per dimension, rescaled to avoid overflow."""
    for _, indices in indices_by_label(batch["width"].to_numpy()):
        group = batch.take(indices)
        vectors = to_matrix(group["vector"]).astype(np.float64)
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        names = set(group.column_names) - {"vector"}
        columns = {name: group[name].to_numpy(zero_copy_only=False) for name in names}
        yield columns, np.ldexp(vectors, -exponents)


def _generate_probes(
    batches: Iterable[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for chunk in _slice_batches(batches):
        for rows, vectors in _group_by_dimension(chunk):
            nodes = np.repeat(rows["node"], hashing.probes)
            is_home = np.arange(len(nodes)) % hashing.probes == 0
            for table in range(hashing.tables):
                cells = (hashing.cells(vectors, table) + rows["scope"][:, None]).ravel()
                tables = np.full(len(nodes), table, np.int32)
                yield pa.record_batch(
                    {"node": nodes, "table": tables, "cell": cells, "home": is_home}
                )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, CHUNK_ROWS) for start in range(0, len(batch), CHUNK_ROWS)
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for chunk in _slice_batches(batches):
        rows = pa.concat_batches([*pending, chunk])
        last_tile_start = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], hashing: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vector ``a`` with its local root ``b`` and count of newly matched rows."""
    for chunk in _rebatch_by_tile(batches):
        for rows, vectors in _group_by_dimension(chunk):
            a, b = _deduplicate_pairs(
                rows, vectors, *_find_similar_pairs(rows, vectors, threshold), hashing
            )
            nodes = rows["node"]
            copies = rows["copies"]
            size = len(vectors)
            degrees = np.bincount(a, copies[b], size) + np.bincount(b, copies[a], size)
            roots = nodes[find_local_roots(size, a, b)]
            edges = pa.record_batch(
                {"a": nodes, "b": roots, "links": degrees.astype(np.int64)}
            )
            yield edges.filter(degrees > 0)


def _find_similar_pairs(
    rows: dict[str, np.ndarray], vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the (query, indexed) row positions of the similar pairs within each tile.

    A pair whose vectors are both indexed in the cell is returned only once.
    """
    norms, pairs = np.linalg.norm(vectors, axis=1), []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(rows["tile"])), len(vectors)]
    ):
        queries = start + np.flatnonzero(rows["asks"][start:end])
        indexed = start + np.flatnonzero(rows["hosts"][start:end])
        cosines = (
            vectors[queries]
            @ vectors[indexed].T
            / (norms[queries, None] * norms[indexed])
        )
        i, j = np.nonzero(cosines >= threshold)
        pairs.append((queries[i], indexed[j]))
    a, b = pairs = np.concatenate(pairs, axis=1)
    return pairs[:, ~rows["home"][a] | (rows["node"][a] < rows["node"][b])]


def _deduplicate_pairs(
    rows: dict[str, np.ndarray],
    vectors: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    hashing: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that are counted in an earlier hash table or in the query vector's home cell."""
    cells = np.zeros((hashing.probes, len(vectors)), np.int64)

    def probes_home_cell(queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        home_cells = cells[0][indexed]
        return np.any([probe[queries] == home_cells for probe in cells], axis=0)

    for table in range(hashing.tables):
        pair_table = rows["table"][a]
        active = np.zeros(len(vectors), bool)
        active[a[pair_table >= table]] = active[b[pair_table >= table]] = True
        if not active.any():
            break
        cells[:, active] = hashing.cells(vectors[active], table).T
        reverse_hit = probes_home_cell(b, a)
        seen_earlier = (pair_table > table) & (reverse_hit | probes_home_cell(a, b))
        mirrored = (
            (pair_table == table) & reverse_hit & (rows["node"][a] > rows["node"][b])
        )
        a = a[~(seen_earlier | mirrored)]
        b = b[~(seen_earlier | mirrored)]
    return a, b
