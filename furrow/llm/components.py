"""Connected components by repeated local contraction.

Each task contracts the components within a bounded block of edges. Nodes that appear in several
blocks connect those blocks' local roots, forming a smaller graph that is processed recursively.
Roots are chosen at random, so long chains shrink by a roughly constant factor per level.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from furrow.llm.arrays import hash_int64
from furrow.operators.joins import join_salted
from furrow.sources.scratch import materialize

BLOCK_LINKS = 500_000


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest one reachable via edges ``a``-``b``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    return roots


def with_component_minimum(
    nodes: DataFrame,
    edges: DataFrame,
    value_col: str,
    output_col: str,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` over each node's connected component.

    ``node`` ids are unique 64-bit integers. Edges ``a``-``b`` are undirected and may be duplicated.
    """
    with_roots = nodes.join(_find_roots(edges, block_links), "node", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    min_by_root = with_roots.groupBy("root").agg(F.min(value_col).alias(output_col))
    return join_salted(with_roots, min_by_root, "root").drop("root")


def _find_roots(edges: DataFrame, block_links: int, level: int = 0) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``root`` that uniquely identifies its component."""
    contract = partial(_contract_components, block_links=block_links, seed=level)
    contracted = materialize(
        edges.select("a", "b").mapInArrow(contract, "node bigint, local bigint")
    )
    # A node has at most one local root per block, and blocks that share many nodes mostly agree.
    hashed_roots = collect_set(struct(xxhash64(lit(level), "local"), "local"))
    local_roots = contracted.groupBy("node").agg(
        sort_array(hashed_roots)["local"].alias("locals")
    )
    parents = local_roots.selectExpr("node", "locals[0] AS root")
    root_edges = local_roots.selectExpr(
        "locals[0] AS a", "explode(locals) AS b"
    ).filter("a != b")
    root_edges = materialize(root_edges.distinct().sort("a", "b"))
    num_edges = root_edges.count()
    if not num_edges:
        return parents
    roots = _find_roots(
        root_edges.coalesce(-(-num_edges // block_links)), block_links, level + 1
    )
    joined = join_salted(
        parents, roots.selectExpr("node AS root", "root AS top"), "root", "left"
    )
    return joined.select("node", coalesce("top", "root").alias("root"))


def _contract_components(
    batches: Iterable[pa.RecordBatch], block_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for block in _coalesce_batches(batches, block_links):
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        _, first_idx, inverse = np.unique(
            hash_int64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = find_local_roots(len(nodes), *inverse.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "local": nodes[roots]})


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, count = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: max_rows - count])
            batch = batch[len(buffer[-1]) :]
            count = count + len(buffer[-1])
            if count == max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
