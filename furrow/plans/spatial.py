"""Spatial autocorrelation of municipal yields, which location-based models rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from furrow.functions.scalars import EARTH_RADIUS_KM
from furrow.operators.frames import collect_bounded, create_local_df
from furrow.operators.joins import join_summary
from furrow.operators.neighbours import NeighbourSearch
from furrow.plans.geography import municipality_locations
from furrow.plans.harvests import HARVEST_KEY, YIELD, read_yields
from furrow.sources.scratch import materialize

CROP_YEAR_KEY = ["id_cultura", "ano"]

# Yields with a range below this tolerance differ only by rounding and are treated as constant.
MIN_SPAN = 1e-6


def yield_spatial_autocorrelation(
    spark: SparkSession, data_dir: str, neighbours: int = 7
) -> DataFrame:
    """Compute Moran's I of municipal yields per crop and year, using k-nearest-neighbour weights.

    Values near 1 mean neighbours have similar yields; values near 0 mean no spatial correlation.
    """
    locations = municipality_locations(spark, data_dir).dropna(
        subset=["latitude", "longitude"]
    )
    mean_yields = (
        read_yields(spark, data_dir)
        .groupBy(*HARVEST_KEY)
        .agg(avg(YIELD).alias("value"))
    )
    geocoded_yields = materialize(
        mean_yields.join(locations, "id_municipio").selectExpr(
            *CROP_YEAR_KEY,
            "id_municipio AS id",
            "array(latitude, longitude) AS vector",
            "value",
        )
    )
    groups = _assign_group_ids(geocoded_yields)
    points = join_summary(geocoded_yields, groups, CROP_YEAR_KEY).selectExpr(
        "group", "id", "vector", "value - mean AS z"
    )
    pairs = _find_neighbour_pairs(points, neighbours)
    # All points in a group have the same neighbour count, so sums over pairs weight them equally.
    pair_stats = pairs.groupBy("group").agg(
        expr("avg(km) AS mean_neighbour_km"),
        expr("try_divide(sum(z * other_z), sum(z * z)) AS ratio"),
    )
    return join_summary(pair_stats, groups, ["group"]).selectExpr(
        *CROP_YEAR_KEY,
        "n_places",
        "mean_neighbour_km",
        "if(varies, ratio, NULL) AS morans_i",
    )


def _assign_group_ids(yields: DataFrame) -> DataFrame:
    """Return a ``group`` ID and statistics for each crop-year with at least two municipalities."""
    stats = yields.groupBy(*CROP_YEAR_KEY).agg(
        count("*").alias("n_places"),
        avg("value").alias("mean"),
        (F.max("value") - F.min("value") >= MIN_SPAN).alias("varies"),
    )
    rows = collect_bounded(stats.filter("n_places > 1"), "crops in all years")
    schema = f"group int, {stats.schema.toDDL()}"
    return create_local_df(
        yields.sparkSession, [(i, *row) for i, row in enumerate(rows)], schema
    )


def _find_neighbour_pairs(points: DataFrame, neighbours: int) -> DataFrame:
    """Pair each point with its nearest neighbours except itself, adding ``other_z`` and ``km``."""
    search = NeighbourSearch(neighbours + 1, "great_circle")
    matches = search.join(
        points, points.withColumnRenamed("z", "label"), "vector", "group"
    )
    neighbour_expr = (
        f"explode(slice(filter(neighbours, x -> x.id != id), 1, {neighbours})) AS near"
    )
    distance_km_expr = (
        f"2 * asin(least(near.distance / 2, 1)) * {EARTH_RADIUS_KM}D AS km"
    )
    pairs = matches.selectExpr("group", "z", neighbour_expr)
    return pairs.selectExpr("group", "z", "near.label AS other_z", distance_km_expr)
