"""A k-nearest-neighbour join that avoids comparing every query with every point.

Points under a size threshold are broadcast and searched locally. Larger datasets are spatially
partitioned into cells, which are counted and stored as shards of bounded size. Each query is
shuffled to its home shard (the one it falls in), and then probes only the shards that could hold
a closer point. If these are few, as with geographic data, the query is routed to them. In high
dimensions most shards are candidates, so query blocks and shards are instead joined directly from
storage, without replicating either side.

The ``shelf`` column holds the shard ID, and the ``parcel`` column holds serialized rows.
"""

import math
import pickle
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from furrow.functions.scalars import group_id_or_default, haversine_km
from furrow.operators.batches import (
    iter_rows,
    from_matrix,
    indices_by_label,
    to_matrix,
    vectors_by_group,
    with_vector_result,
)
from furrow.operators.box_tree import BoxTree, PointIndex, indices_within_runs
from furrow.operators.distances import METRICS
from furrow.operators.frames import group_round_robin, ensure_parallelism, union_all
from furrow.operators.joins import (
    BROADCAST_BYTES,
    cogroup_in_lanes,
    fits_broadcast,
    join_salted,
)
from furrow.operators.parcels import (
    from_parcels,
    rebatch,
    serialize_by_label,
    serialize_rows,
)
from furrow.session import eager_shuffle_cleanup, task_slots
from furrow.sources.scratch import ScratchTable, materialize

CELL_ROWS = 100_000

# Each salt bucket (lane) gets its own copy of a shard, so give it about one query per shard point.
QUERIES_PER_LANE = 100_000
BLOCK_QUERIES = 32_768

# Route queries to other shards only if the average fan-out per query is at most this value.
MAX_COPIES = 2

# Sentinel shard ID for a query with no points to search.
NO_CELL = -1

# Tag given to all points when queries search their own group. No query excludes this tag.
UNTAGGED = -1

# Cells are hash-partitioned, so extra tasks make expensive cells less likely to share a task.
TASKS_PER_CELL = 8

SAMPLE_ROWS_PER_CELL = 64
MAX_OUTLINE_ROWS = 1_000_000

_PAYLOAD_SCHEMA = "shelf bigint, rows bigint, parcel binary"
# A block of queries with their home-shard neighbours, plus the probes for other shards.
# Vectors of pending queries (``unsettled``) are stored only once, with the probes (``visitors``).
_BLOCK_SCHEMA = (
    "block string, group bigint, home bigint, rows bigint, settled binary, unsettled binary,"
    " visitors binary, wanted array<bigint>, visits bigint"
)
_RESULT_SCHEMA = "block string, parcel binary"


@dataclass(frozen=True)
class NeighbourSearch:
    """Configuration for a k-nearest-neighbour search.

    The search is exact when ``slack`` is 0. Otherwise it prunes regions that could improve a
    distance by at most a factor of ``1 + slack``. With ``elsewhere``, a query searches every group
    except its own, as required for cross-validation. In that mode, ``scales`` may map each query
    group to an origin and units, which rescale the points as ``(vector - origin) / units``.
    """

    k: int
    metric: str = "euclidean"
    slack: float = 0.0
    elsewhere: bool = False
    broadcast_bytes: int = BROADCAST_BYTES
    cell_rows: int = CELL_ROWS
    scales: Mapping[int, np.ndarray] | None = None

    def __post_init__(self):
        if self.scales and (not self.elsewhere or self.metric == "great_circle"):
            raise ValueError(
                "Scales need a search elsewhere, by Euclidean or Manhattan distance."
            )

    @property
    def units(self) -> np.ndarray | float:
        """Axis scales used to split cells and leaves. They affect only speed and load balance."""
        return self.scales[min(self.scales)][1] if self.scales else 1.0

    def views(
        self, tree: BoxTree, tags: np.ndarray
    ) -> Iterator[tuple[BoxTree, np.ndarray]]:
        """Return (tree, query indices) pairs, rescaling the tree per tag if ``scales`` is set."""
        if not self.scales:
            return iter([(tree, np.arange(len(tags)))])
        return (
            (tree.rescaled(*self.scales[tag]), indices)
            for tag, indices in indices_by_label(tags)
        )

    def homes(
        self, tree: BoxTree, vectors: np.ndarray, tags: np.ndarray | None
    ) -> np.ndarray:
        """Return the leaf containing each query, or each point if ``tags`` is None."""
        coords = METRICS[self.metric].embed(vectors)
        leaves = np.empty(len(vectors), np.int64)
        for view, indices in (
            [(tree, slice(None))] if tags is None else self.views(tree, tags)
        ):
            leaves[indices] = view.home(coords[indices])
        return leaves

    def join(
        self,
        queries: DataFrame,
        points: DataFrame,
        vector_col: str,
        group_col: str | None = None,
    ) -> DataFrame:
        """Add each query's ``neighbours``, sorted by distance and then by id.

        ``points`` must have non-null ``group``, ``id``, ``label`` and ``vector`` columns, and is
        scanned more than once. A query searches its own group, or group 0 without ``group_col``.
        The result is null if the query has no vector or its group has no points. ``label`` may be
        any number and is returned with each neighbour.
        """
        num_points, num_dims = points.agg(
            count("*"), expr("coalesce(max(size(vector)), 0)")
        ).first()
        pooled_cols = {"group": lit(0), "tag": col("group")}
        points = points.withColumns(
            pooled_cols if self.elsewhere else {"tag": lit(UNTAGGED)}
        )
        if num_points * (num_dims + 3) * 8 <= self.broadcast_bytes:
            return _broadcast_join(self, queries, points, vector_col, group_col)
        with eager_shuffle_cleanup(queries.sparkSession):
            return _cell_join(self, queries, points, vector_col, group_col, num_points)


def with_nearest_site(
    locations: DataFrame,
    sites: DataFrame,
    site_id: str,
    distance_col: str,
    slack: float = 0.0,
    coordinate_cols: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """Add the nearest site's columns and its great-circle distance in km to each location.

    Ties are broken by the lowest ``site_id``. Locations missing either coordinate get nulls.
    """
    latitude, longitude = map(col, coordinate_cols)
    coords = when(
        latitude.isNotNull() & longitude.isNotNull(), array(latitude, longitude)
    )
    points = sites.select(
        lit(0).alias("group"),
        col(site_id).cast("bigint").alias("id"),
        lit(0).alias("label"),
        coords.alias("vector"),
    )
    search = NeighbourSearch(1, "great_circle", slack)
    neighbours_df = search.join(
        locations.withColumn("_spot", coords), points.dropna(), "_spot"
    )
    matched = neighbours_df.select(
        *locations.columns, expr("neighbours[0].id").alias(site_id)
    )
    site_aliases = dict(zip(coordinate_cols, ("_site_latitude", "_site_longitude")))
    matched = matched if fits_broadcast(sites) else materialize(matched)
    return join_salted(
        matched, sites.withColumnsRenamed(site_aliases), site_id, "left"
    ).select(
        *locations.columns,
        site_id,
        haversine_km(latitude, longitude, *map(col, site_aliases.values())).alias(
            distance_col
        ),
        *(name for name in sites.columns if name not in (site_id, *coordinate_cols)),
    )


class _LocalPointIndex:
    """In-memory index of one task's points that returns neighbours as Arrow arrays."""

    # Keep the annotation quoted, or the whole join would be pickled with the broadcast points.
    def __init__(
        self, points: pa.Table, search: "NeighbourSearch", tree: BoxTree | None = None
    ):
        ordered = points if tree else _sort_points(points)
        metric = METRICS[search.metric]
        self.ids = ordered["id"].to_numpy()
        self.labels = ordered["label"].to_numpy()
        vectors = to_matrix(ordered["vector"])
        tags = ordered["tag"].to_numpy()
        tree = tree or BoxTree(metric.embed(vectors), metric.leaf_size, search.units)
        self.index = PointIndex(vectors, tags, metric, search.k, tree)
        self.scales = search.scales

    def neighbours(
        self, vectors: np.ndarray, excluded_tags, slack: float, radius=np.inf
    ) -> pa.Array:
        if not self.scales:
            return self._lists(
                *self.index.search(vectors, excluded_tags, slack, radius)
            )
        tags, radius = (
            np.broadcast_to(value, len(vectors)) for value in (excluded_tags, radius)
        )
        results, order = [], []
        for tag, indices in indices_by_label(tags):
            index = self.index.rescaled(*self.scales[tag])
            results.append(
                self._lists(
                    *index.search(vectors[indices], tag, slack, radius[indices])
                )
            )
            order.append(indices)
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(order)))

    def _lists(
        self, counts: np.ndarray, indices: np.ndarray, distances: np.ndarray
    ) -> pa.Array:
        fields = {
            "distance": distances,
            "id": self.ids[indices],
            "label": self.labels[indices],
        }
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return _to_nullable_lists(entries, counts)


def _sort_points(points: pa.Table) -> pa.Table:
    return points.sort_by([("id", "ascending"), ("label", "ascending")])


def _to_nullable_lists(entries: pa.Array, counts: np.ndarray) -> pa.Array:
    """Split ``entries`` into lists of lengths ``counts``, using null for empty lists."""
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries, mask=pa.array(counts == 0))


def _neighbours_type(points: DataFrame) -> str:
    return f"array<struct<distance: double, id: bigint, label: {dict(points.dtypes)['label']}>>"


def _broadcast_join(
    search: NeighbourSearch,
    queries: DataFrame,
    points: DataFrame,
    vector_col: str,
    group_col: str | None,
) -> DataFrame:
    table = points.toArrow()
    slack = search.slack
    exclude_own_group = search.elsewhere
    index_by_group = {
        group: _LocalPointIndex(table.take(indices), search)
        for group, indices, _ in vectors_by_group(table, "vector", "group")
    }

    def find_neighbours(group: int, vectors: np.ndarray) -> pa.Array | None:
        local_index = index_by_group.get(0 if exclude_own_group else group)
        return local_index and local_index.neighbours(vectors, group, slack)

    return with_vector_result(
        ensure_parallelism(queries),
        find_neighbours,
        vector_col,
        group_col,
        "neighbours",
        _neighbours_type(points),
    )


class _CellIndex:
    """Mapping from each group's cells to shards. An oversized cell spans multiple shards."""

    def __init__(
        self, search: NeighbourSearch, trees: dict[int, BoxTree], cell_sizes: pa.Table
    ):
        self.search = search
        self.metric = METRICS[search.metric]
        self.trees = trees
        self.shelves, self.count = {}, 0
        for cell in cell_sizes.sort_by(
            [("group", "ascending"), ("cell", "ascending")]
        ).to_pylist():
            # Boundaries come from a sample, so allow up to twice the target size before splitting.
            num_shards = math.ceil(cell["n"] / (2 * search.cell_rows))
            self.shelves[cell["group"], cell["cell"]] = range(
                self.count, self.count + num_shards
            )
            self.count += num_shards

    def house(
        self,
        vector_col: str,
        group_col: str,
        tag_col: str | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Serialize rows by home shard. The ``_draw`` hash selects a shard within a cell."""
        for rows in rebatch(batches):
            shard_ids = np.full(len(rows), NO_CELL)
            hashes = rows["_draw"].to_numpy()
            for group, indices, vectors in vectors_by_group(
                rows, vector_col, group_col
            ):
                if tree := self.trees.get(group):
                    tags = rows[tag_col].to_numpy()[indices] if tag_col else None
                    for cell, members in indices_by_label(
                        self.search.homes(tree, vectors, tags)
                    ):
                        shards = self.shelves[group, cell]
                        row_indices = indices[members]
                        shard_ids[row_indices] = shards.start + hashes[
                            row_indices
                        ] % len(shards)
            yield from serialize_by_label(
                shard_ids, rows.drop_columns("_draw"), "shelf"
            )

    def visits(
        self, group: int, home: int, probes: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard ID, probe indices) for non-home shards that could hold a closer point."""
        if len(probes):
            coords, radii = _get_coords_and_radii(self.search, probes)
            for view, indices in self.search.views(
                self.trees[group], probes["tag"].to_numpy()
            ):
                excluded_cells = np.full(len(indices), NO_CELL)
                power = self.metric.power
                for cell, matches in view.away(
                    coords[indices], excluded_cells, radii[indices], power
                ):
                    if len(matches):
                        other_shards = (
                            shard_id
                            for shard_id in self.shelves[group, cell]
                            if shard_id != home
                        )
                        yield from (
                            (shard_id, indices[matches]) for shard_id in other_shards
                        )


def _cell_join(
    search: NeighbourSearch,
    queries: DataFrame,
    points: DataFrame,
    vector_col: str,
    group_col: str | None,
    rows: int,
) -> DataFrame:
    cell_index, shards = _build_shards(search, points, rows)
    tasks = max(
        task_slots(queries.sparkSession), TASKS_PER_CELL * rows // search.cell_rows
    )
    tag = coalesce(group_id_or_default(group_col), lit(NO_CELL))
    pooled_group = when(group_id_or_default(group_col).isNull(), NO_CELL).otherwise(0)
    tagged = queries.withColumns(
        {
            "_tag": tag,
            "_group": pooled_group if search.elsewhere else tag,
            "_draw": xxhash64(vector_col),
        }
    )
    assign_shards = partial(cell_index.house, vector_col, "_group", "_tag")
    assigned = ScratchTable(tagged.mapInArrow(assign_shards, _PAYLOAD_SCHEMA))
    is_unmatched = col("shelf") == NO_CELL

    def cogroup_with_shards(
        parcels: DataFrame, function: partial, schema: str
    ) -> DataFrame:
        salt_options = {
            "load": col("rows") / QUERIES_PER_LANE,
            "spread_by": "parcel",
            "tasks": tasks,
        }
        return cogroup_in_lanes(
            parcels, shards, ["shelf"], function, schema, **salt_options
        )

    search_home = partial(_search_home_shard, cell_index, vector_col)
    blocks = materialize(
        cogroup_with_shards(
            assigned.rows.where(~is_unmatched), search_home, _BLOCK_SCHEMA
        )
    )
    unmatched = materialize(assigned.rows.where(is_unmatched).select("parcel"))
    assigned.drop()
    num_queries, num_probes = blocks.agg(F.sum("rows"), F.sum("visits")).first()
    pending = blocks.where(col("visits") > 0)
    if (num_probes or 0) <= MAX_COPIES * (num_queries or 0):
        to_route = pending.select("block", "group", "home", "visitors")
        routed = to_route.mapInArrow(
            partial(_route_queries, cell_index), f"{_PAYLOAD_SCHEMA}, block string"
        )
        results = cogroup_with_shards(
            routed, partial(_search_routed_queries, search), _RESULT_SCHEMA
        )
    else:
        probe_blocks = pending.select("block", "wanted", "visitors").hint(
            "shuffle_replicate_nl"
        )
        joined = shards.join(probe_blocks, expr("array_contains(wanted, shelf)")).drop(
            "wanted"
        )
        results = joined.mapInArrow(
            partial(_search_joined_queries, search), _RESULT_SCHEMA
        )
    pending_by_block, results_by_block = (
        side.repartition(
            max(tasks // TASKS_PER_CELL, task_slots(side.sparkSession)), "block"
        )
        for side in (pending.select("block", "unsettled", "visitors"), results)
    )
    cogrouped = pending_by_block.groupBy("block").cogroup(
        results_by_block.groupBy("block")
    )
    merged = cogrouped.applyInArrow(
        lambda block, shard_results: _merge_top_k(
            block, shard_results, vector_col, search.k
        ),
        "parcel binary",
    )
    payloads = union_all([unmatched, blocks.selectExpr("settled AS parcel"), merged])
    null_neighbours = lit(None).cast(_neighbours_type(points))
    return _unpack_queries(
        payloads, queries.withColumn("neighbours", null_neighbours).schema
    )


def _build_shards(
    search: NeighbourSearch, points: DataFrame, rows: int
) -> tuple[_CellIndex, DataFrame]:
    """Return the cell index and one row per shard, holding its points and search ``tree``."""
    trees = _sample_cell_boundaries(search, points, rows)
    cell_sizes = _compute_cell_stats(trees, points, search.metric)
    if cell_sizes["n"].to_numpy().max() > 2 * search.cell_rows:
        # Duplicate points cannot be split across cells, but only the first k can ever be returned.
        dedup_keys = "group", "tag", "vector"
        dedup_window = Window.partitionBy(xxhash64(*dedup_keys), *dedup_keys).orderBy(
            "id", "label"
        )
        ranked = points.withColumn("copy", row_number().over(dedup_window))
        points = materialize(ranked.where(col("copy") <= search.k))
        cell_sizes = _compute_cell_stats(trees, points, search.metric)
    cell_index = _CellIndex(search, trees, cell_sizes)
    columns = ["tag", "id", "label", "vector"]
    metric = cell_index.metric

    def build_shard(parcels: pa.Table) -> pa.Table:
        shard_points = _sort_points(
            from_parcels(*parcels["parcel"].to_pylist()).select(columns)
        )
        tree = BoxTree(
            metric.embed(to_matrix(shard_points["vector"])),
            metric.leaf_size,
            search.units,
        )
        # A leaf ID per point takes far less space than a list of point indices per leaf.
        leaves, tree_state = np.empty(len(shard_points), np.int32), dict(vars(tree))
        for leaf, members in tree_state.pop("members").items():
            leaves[members] = leaf
        payload = serialize_rows(shard_points.append_column("leaf", [leaves]))
        shard = {
            "rows": len(shard_points),
            "points": payload,
            "tree": pickle.dumps(tree_state),
        }
        return pa.Table.from_pylist([{"shelf": parcels["shelf"][0].as_py()} | shard])

    hashed = points.select("group", *columns, xxhash64(*columns).alias("_draw"))
    assigned = hashed.mapInArrow(
        partial(cell_index.house, "vector", "group", None), _PAYLOAD_SCHEMA
    )
    tasks = max(task_slots(points.sparkSession), rows // search.cell_rows)
    shards = group_round_robin(assigned, ["shelf"], col("shelf"), tasks).applyInArrow(
        build_shard, "shelf bigint, rows bigint, points binary, tree binary"
    )
    return cell_index, materialize(shards)


def _sample_cell_boundaries(
    search: NeighbourSearch, points: DataFrame, rows: int
) -> dict[int, BoxTree]:
    """Estimate per-group cell boundaries from a bounded sample. They affect only performance."""
    fraction = min(
        1.0, SAMPLE_ROWS_PER_CELL / search.cell_rows, MAX_OUTLINE_ROWS / rows
    )
    is_sampled = pmod(xxhash64("vector", "id"), lit(1 << 40)) < fraction * (1 << 40)
    sample = points.where(is_sampled).select("group", "vector").distinct().toArrow()
    embed = METRICS[search.metric].embed
    leaf_size = max(1, int(fraction * search.cell_rows))
    return {
        group: BoxTree(embed(vectors[np.lexsort(vectors.T)]), leaf_size, search.units)
        for group, _, vectors in vectors_by_group(sample, "vector", "group")
    }


def _compute_cell_stats(
    trees: dict[int, BoxTree], points: DataFrame, metric: str
) -> pa.Table:
    """Count each cell's points and expand its sampled bounding box in place to cover them all.

    A group missing from the sample gets a single cell.
    """

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch(batches):
            for group, _, vectors in vectors_by_group(rows, "vector", "group"):
                coords = METRICS[metric].embed(vectors)
                cell_ids = (
                    trees[group].home(coords)
                    if group in trees
                    else np.zeros(len(coords), int)
                )
                cells, members = zip(*indices_by_label(cell_ids))
                counts = {
                    "group": [group] * len(cells),
                    "cell": cells,
                    "n": [*map(len, members)],
                }
                bounds = {
                    name: from_matrix(
                        np.array([agg(coords[indices], axis=0) for indices in members])
                    )
                    for name, agg in (("min", np.min), ("max", np.max))
                }
                yield pa.record_batch(counts | bounds)

    axes = range(
        METRICS[metric].embed(np.array(points.select("vector").first())).shape[1]
    )
    bounds = [
        expr(f"array({', '.join(f'{agg}({agg}[{axis}])' for axis in axes)}) AS {agg}")
        for agg in ("min", "max")
    ]
    partial_stats = points.select("group", "vector").mapInArrow(
        compute_partial_stats,
        "group bigint, cell bigint, n bigint, min array<double>, max array<double>",
    )
    boxes = (
        partial_stats.groupBy("group", "cell")
        .agg(*bounds, F.sum("n").alias("n"))
        .toArrow()
    )
    for group, indices, lower_bounds in vectors_by_group(boxes, "min", "group"):
        group_boxes = boxes.take(indices)
        tree = trees.setdefault(group, BoxTree(lower_bounds[:1], 1))
        tree.enclose(
            group_boxes["cell"].to_numpy(), lower_bounds, to_matrix(group_boxes["max"])
        )
    return boxes.select(["group", "cell", "n"])


def _load_shard_points(shelf: dict, search: NeighbourSearch) -> _LocalPointIndex:
    points = from_parcels(shelf["points"])
    tree_state = pickle.loads(shelf["tree"])
    members = dict(indices_by_label(points["leaf"].to_numpy()))
    return _LocalPointIndex(
        points, search, BoxTree.restored(tree_state | {"members": members})
    )


def _search_home_shard(
    atlas: _CellIndex, vector_col: str, parcels: pa.Table, shelves: pa.Table
) -> pa.Table:
    """Search the queries' home shard and return the queries and their results in blocks."""
    [shard], search, blocks = shelves.to_pylist(), atlas.search, []
    local_index = _load_shard_points(shard, search)
    queries = from_parcels(*parcels["parcel"].to_pylist())
    group = queries["_group"][0].as_py()
    home_shard = shard["shelf"]
    # Sort by leaf: queries in the same leaf share neighbours, so the results compress well.
    tags = queries["_tag"].to_numpy()
    leaves = search.homes(local_index.index.tree, to_matrix(queries[vector_col]), tags)
    queries = queries.take(np.lexsort([leaves, tags] if search.scales else [leaves]))
    block_size = math.ceil(len(queries) / math.ceil(len(queries) / BLOCK_QUERIES))
    for start in range(0, len(queries), block_size):
        batch = queries.slice(start, block_size)
        neighbours = local_index.neighbours(
            to_matrix(batch[vector_col]), batch["_tag"].to_numpy(), search.slack
        )
        offsets = neighbours.offsets.to_numpy()
        radius = np.full(len(batch), np.inf)
        has_k = np.diff(offsets) == search.k
        distances = neighbours.values.field("distance").to_numpy()
        radius[has_k] = np.fmin(distances[offsets[1:][has_k] - 1], np.inf)
        probes = pa.table(
            {"vector": batch[vector_col], "tag": batch["_tag"], "radius": radius}
        )
        fan_out = np.zeros(len(batch), int)
        candidate_shards = []
        for shard_id, indices in atlas.visits(group, home_shard, probes):
            fan_out[indices] += 1
            candidate_shards.append(shard_id)
        batch = batch.append_column("neighbours", neighbours)
        probes = probes.filter(fan_out > 0)
        block = {
            "block": uuid.uuid4().hex,
            "group": group,
            "home": home_shard,
            "rows": len(batch),
        }
        block["settled"] = serialize_rows(batch.filter(fan_out == 0))
        block["unsettled"] = serialize_rows(
            batch.drop_columns(vector_col).filter(fan_out > 0)
        )
        block["visitors"] = serialize_rows(
            probes.append_column("query", [np.arange(len(probes))])
        )
        blocks.append(
            block
            | {"wanted": np.array(candidate_shards, np.int64), "visits": fan_out.sum()}
        )
    return pa.Table.from_pylist(blocks)


def _get_coords_and_radii(
    search: NeighbourSearch, probes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    metric = METRICS[search.metric]
    radii = metric.relaxed(metric.cost(probes["radius"].to_numpy()), search.slack)
    return metric.embed(to_matrix(probes["vector"])), radii


def _route_queries(
    atlas: _CellIndex, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one payload of probes per block and candidate shard."""
    for block in iter_rows(blocks):
        probes = from_parcels(block["visitors"])
        for shard_id, indices in atlas.visits(block["group"], block["home"], probes):
            record = {
                "shelf": shard_id,
                "rows": len(indices),
                "parcel": serialize_rows(probes.take(indices)),
            }
            yield pa.RecordBatch.from_pylist([record | {"block": block["block"]}])


def _search_routed_queries(
    search: NeighbourSearch, sent: pa.Table, shelves: pa.Table
) -> pa.Table:
    local_index = _load_shard_points(shelves.to_pylist()[0], search)
    payloads = sent.to_pylist()
    results = [
        _search_shard(search, local_index, row["block"], from_parcels(row["parcel"]))
        for row in payloads
    ]
    return pa.Table.from_batches(results)


def _search_joined_queries(
    search: NeighbourSearch, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id, local_index = None, None
    for pair in iter_rows(pairs):
        if pair["shelf"] != shard_id:
            shard_id = pair["shelf"]
            local_index = _load_shard_points(pair, search)
        probes = from_parcels(pair["visitors"])
        coords, radii = _get_coords_and_radii(search, probes)
        in_range = np.empty(len(probes), bool)
        for view, indices in search.views(
            local_index.index.tree, probes["tag"].to_numpy()
        ):
            in_range[indices] = (
                view.costs(coords[indices], METRICS[search.metric].power)
                <= radii[indices]
            )
        if in_range.any():
            yield _search_shard(
                search, local_index, pair["block"], probes.filter(in_range)
            )


def _search_shard(
    search: NeighbourSearch, held: _LocalPointIndex, block: str, probes: pa.Table
) -> pa.RecordBatch:
    """Search one shard for neighbours within the radius of each probe from a block."""
    radius = METRICS[search.metric].cost(probes["radius"].to_numpy())
    vectors = to_matrix(probes["vector"])
    excluded_tags = probes["tag"].to_numpy()
    neighbours = held.neighbours(vectors, excluded_tags, search.slack, radius)
    results = pa.table({"query": probes["query"], "neighbours": neighbours}).drop_null()
    return pa.record_batch({"block": [block], "parcel": [serialize_rows(results)]})


def _merge_top_k(
    block: pa.Table, shard_results: pa.Table, vector_col: str, k: int
) -> pa.Table:
    """Merge per-shard results, keeping the ``k`` nearest for each pending query in a block."""
    queries, probes = (
        from_parcels(*block[name].to_pylist()) for name in ("unsettled", "visitors")
    )
    home_results = pa.table(
        {"query": np.arange(len(queries)), "neighbours": queries["neighbours"]}
    )
    results = pa.concat_tables(
        [home_results, *map(from_parcels, shard_results["parcel"].to_pylist())]
    )
    candidates = results["neighbours"].combine_chunks()
    entries = candidates.flatten()
    query_ids = results["query"].take(candidates.value_parent_indices()).to_numpy()
    sort_keys = pa.Table.from_struct_array(entries).add_column(0, "query", [query_ids])
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    counts = np.bincount(query_ids, minlength=len(queries))
    nearest = _to_nullable_lists(
        entries.take(order.filter(indices_within_runs(counts) < k)),
        np.minimum(counts, k),
    )
    merged = queries.drop_columns("neighbours").append_column("neighbours", nearest)
    return pa.table(
        {"parcel": [serialize_rows(merged.append_column(vector_col, probes["vector"]))]}
    )


def _unpack_queries(parcels: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize payloads into query rows. Queries that were not searched get null neighbours."""
    query_cols = schema.names[:-1]
    neighbours_type = to_arrow_type(schema["neighbours"].dataType)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            queries = from_parcels(row["parcel"])
            searched = "neighbours" in queries.column_names
            neighbours = (
                queries["neighbours"].cast(neighbours_type)
                if searched
                else pa.nulls(len(queries), neighbours_type)
            )
            yield from queries.select(query_cols).append_column(
                "neighbours", neighbours
            ).to_batches()

    return parcels.mapInArrow(deserialize, schema)
