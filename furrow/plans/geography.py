"""Enrich municipalities with coordinates, region, nearest weather station and climate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    try_divide,
)

from furrow.functions.scalars import map_category
from furrow.operators.frames import create_local_df
from furrow.operators.joins import join_salted
from furrow.operators.neighbours import with_nearest_site
from furrow.operators.quantiles import exact_quantiles
from furrow.plans.harvests import read_yields
from furrow.sources.scratch import materialize
from furrow.sources.tables import COORDINATES, MUNICIPALITIES, WEATHER, read_tables

# State codes for each Brazilian region. Any other value, including null, maps to DEFAULT_REGION.
REGION_STATES = {
    "Sul": ("PR", "SC", "RS"),
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Centro-Oeste": ("MS", "MT", "GO", "DF"),
    "Nordeste": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
}
DEFAULT_REGION = "Norte"

# Years of weather history, used to annualize total rainfall.
WEATHER_YEARS = 2

# Maps each climate mean column to the daily measure it averages.
CLIMATE_MEANS = {
    "temp_max_media": "temp_max_c",
    "temp_min_media": "temp_min_c",
    "temp_media_anual": "temp_media_c",
    "umidade_media_anual": "umidade_media",
}
CLIMATE = ("precipitacao_anual_mm", *CLIMATE_MEANS, "amplitude_termica_media")
STATION = "id_estacao_proxima"
STATION_KM = "distancia_estacao_km"


def with_region(municipalities_df: DataFrame) -> DataFrame:
    """Add the ``regiao`` column, derived from the state code."""
    region = map_category(col("uf"), REGION_STATES, DEFAULT_REGION)
    return municipalities_df.withColumn("regiao", region)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region of each registered municipality."""
    return with_region(MUNICIPALITIES.read(spark, data_dir)).select(
        "id_municipio", "regiao"
    )


def read_regional_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yields of registered municipalities, with their region."""
    return join_salted(
        read_yields(spark, data_dir), read_regions(spark, data_dir), "id_municipio"
    )


def locate(municipalities_df: DataFrame, coordinates_df: DataFrame) -> DataFrame:
    """Add coordinates and region. IBGE codes join as strings, so malformed codes do not match."""
    lookup_df = coordinates_df.withColumn(
        "codigo_ibge", col("codigo_ibge").cast("string")
    )
    joined_df = join_salted(municipalities_df, lookup_df, "codigo_ibge", "left")
    return with_region(
        joined_df.select(*municipalities_df.columns, "latitude", "longitude")
    )


def climate_aggregates(years: float = WEATHER_YEARS) -> list[Column]:
    """Return aggregates for annual rainfall (0 if all null) and the mean of each other measure."""
    annual_rainfall = coalesce(F.sum("precipitacao_total_mm"), lit(0.0)) / years
    mean_exprs = [avg(measure).alias(name) for name, measure in CLIMATE_MEANS.items()]
    return [annual_rainfall.alias("precipitacao_anual_mm"), *mean_exprs]


def climate_profiles(weather_df: DataFrame, years: float = WEATHER_YEARS) -> DataFrame:
    """Aggregate all weather readings into one climate profile per station."""
    return (
        weather_df.groupBy("id_municipio")
        .agg(count("*").alias("n_readings"), *climate_aggregates(years))
        .withColumn("amplitude_termica_media", expr("temp_max_media - temp_min_media"))
    )


def locate_stations(locations_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return the profiles of stations that have coordinates, materialized for reuse."""
    coordinates_df = locations_df.select(
        "id_municipio", "latitude", "longitude"
    ).dropna()
    stations_df = coordinates_df.join(profiles_df, "id_municipio").withColumnRenamed(
        "id_municipio", STATION
    )
    return materialize(stations_df)


def with_nearest_station(
    locations_df: DataFrame, stations_df: DataFrame, slack: float = 0.0
) -> DataFrame:
    """Add the nearest station's ID, its distance and its other columns from ``stations_df``."""
    return with_nearest_site(locations_df, stations_df, STATION, STATION_KM, slack)


def _read_locations_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    *dimension_dfs, weather_df = read_tables(
        spark, data_dir, MUNICIPALITIES, COORDINATES, WEATHER
    )
    return (
        locate(*dimension_dfs).select(
            "id_municipio", "latitude", "longitude", "regiao"
        ),
        weather_df,
    )


def read_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered municipality with its region, nearest station and station climate."""
    locations_df, weather_df = _read_locations_and_weather(spark, data_dir)
    return with_nearest_station(
        locations_df, locate_stations(locations_df, climate_profiles(weather_df))
    )


def _match_stations(
    spark: SparkSession, data_dir: str, slack: float = 0.0
) -> DataFrame:
    locations_df, weather_df = _read_locations_and_weather(spark, data_dir)
    stations_df = locate_stations(
        locations_df, weather_df.select("id_municipio").distinct()
    )
    return with_nearest_station(locations_df, stations_df, slack).drop(
        "latitude", "longitude"
    )


def municipality_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality with its coordinates and region."""
    return locate(*read_tables(spark, data_dir, MUNICIPALITIES, COORDINATES))


def station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the climate profile of each station in the weather table."""
    return climate_profiles(WEATHER.read(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's nearest station and great-circle distance, with no radius limit."""
    return _match_stations(spark, data_dir).drop("regiao")


def approx_nearest_station(
    spark: SparkSession, data_dir: str, slack: float = 0.05
) -> DataFrame:
    """Find a station within ``1 + slack`` times the nearest distance, reducing search cost."""
    return _match_stations(spark, data_dir, slack).drop("regiao")


def municipality_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality with its nearest station's climate, preserving nulls."""
    return read_climates(spark, data_dir).select(
        "id_municipio", STATION, STATION_KM, *CLIMATE
    )


def station_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize municipality-to-station distances per region and overall (the ``all`` row)."""
    matches_df = materialize(_match_stations(spark, data_dir))
    exploded_df = matches_df.withColumn("regiao", explode(array("regiao", lit("all"))))
    station_stats_df = exploded_df.groupBy("regiao", STATION).agg(
        count("*").alias("places"),
        count(STATION).alias("matched"),
        F.sum(STATION_KM).alias("total_km"),
        F.max(STATION_KM).alias("max_km"),
    )
    default_total_df = create_local_df(
        spark, [("all", 0, 0)], "regiao string, places bigint, matched bigint"
    )
    totals_df = (
        station_stats_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("regiao")
        .agg(
            F.sum("places").alias("n_municipalities"),
            F.sum("matched").alias("n_matched"),
            count(STATION).alias("n_stations"),
            try_divide(F.sum("total_km"), F.sum("matched")).alias("mean_km"),
            F.max("max_km").alias("max_km"),
        )
    )
    medians_df = exact_quantiles(
        exploded_df, ["regiao"], STATION_KM, {"median_km": 0.5}
    )
    return totals_df.join(medians_df, "regiao", "left").select(
        "regiao",
        "n_municipalities",
        "n_matched",
        "n_stations",
        "mean_km",
        "median_km",
        "max_km",
    )
