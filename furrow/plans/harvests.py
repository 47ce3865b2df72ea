"""Harvest record validation, yields, and jobs that read only production and municipality data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, row_number, when

from furrow.functions.scalars import linear_score, parse_year, scaled_ratio
from furrow.operators.joins import HotKeys, join_salted
from furrow.operators.metrics import regression_metrics
from furrow.session import run_concurrently
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.tables import (
    HARVEST_MEASURES,
    MUNICIPALITIES,
    PRODUCTION,
    read_tables,
)
from furrow.sources.text_formats import read_csv, write_csv

HARVEST_KEY = ("id_municipio", "id_cultura", "ano")
YIELD = "produtividade_kg_ha"
KG_PER_TONNE = 1000

# Fixed coefficients of the linear model that predicts harvested area from planted area.
LINE_SLOPE, LINE_INTERCEPT = 0.9697, 0.667


def filter_valid_year(df: DataFrame) -> DataFrame:
    """Parse ``ano`` as an integer year and drop rows where it is invalid."""
    return df.withColumn("ano", parse_year(col("ano"))).dropna(subset="ano")


def filter_invalid_year(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_year`` drops, unchanged."""
    return df.filter(parse_year(col("ano")).isNull())


def filter_harvested(df: DataFrame) -> DataFrame:
    """Keep rows with a positive harvested area."""
    return df.filter("area_colhida_ha > 0")


def with_yield(df: DataFrame) -> DataFrame:
    """Add the yield in kg per harvested hectare."""
    quantity = col("qtde_produzida_ton")
    area = col("area_colhida_ha")
    return df.withColumn(YIELD, scaled_ratio(quantity, area, KG_PER_TONNE))


def usable_harvests(production: DataFrame) -> DataFrame:
    """Keep rows with a valid year, harvested area and quantity; add yield. Duplicates are kept."""
    return with_yield(
        filter_harvested(filter_valid_year(production)).dropna(
            subset="qtde_produzida_ton"
        )
    )


def read_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the municipality, crop, year and yield of every valid harvest record."""
    prefilter = expr("area_colhida_ha > 0 AND qtde_produzida_ton IS NOT NULL")
    return usable_harvests(PRODUCTION.read(spark, data_dir, prefilter)).select(
        *HARVEST_KEY, YIELD
    )


def get_latest_year(df: DataFrame) -> int | None:
    """Return the maximum ``ano``, or None if there are no rows."""
    return df.agg(F.max("ano")).first()[0]


def load_production_yields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records with their yield, and quarantine the rest with a rejection reason."""
    outputs = Outputs.at(spark, output_dir)
    production = PRODUCTION.read(spark, data_dir).select(
        *HARVEST_KEY, *HARVEST_MEASURES
    )
    reason = (
        when(parse_year(col("ano")).isNull(), "bad_year")
        .when(expr("(area_colhida_ha > 0) IS NOT TRUE"), "no_area")
        .when(col("qtde_produzida_ton").isNull(), "no_quantity")
    )
    rejected = production.withColumn("reason", reason).dropna(subset="reason")
    yields, _ = run_concurrently(
        spark,
        lambda: write_table(usable_harvests(production), outputs.data("yields")),
        lambda: write_table(rejected, outputs.data("yields_set_aside")),
    )
    return yields


def production_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export production records with municipality names to CSV, then read them back."""
    path = Outputs.at(spark, output_dir).data("production_csv")
    production, municipalities = read_tables(
        spark, data_dir, PRODUCTION, MUNICIPALITIES
    )
    enriched = join_salted(
        production.drop("carregado_em"), municipalities, "id_municipio", "left"
    )
    write_csv(enriched, path)
    return read_csv(spark, path, enriched.schema)


def top_yields(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top ``places`` municipalities per crop and year, ranked by their maximum yield."""
    municipalities = MUNICIPALITIES.read(spark, data_dir)
    max_yields = (
        read_yields(spark, data_dir)
        .groupBy(*HARVEST_KEY)
        .agg(F.max(YIELD).alias(YIELD))
    )
    # Spark also applies the rank limit map-side, so no task receives a whole crop-year group.
    rank_window = Window.partitionBy("id_cultura", "ano").orderBy(
        desc(YIELD), "id_municipio"
    )
    return (
        max_yields.join(municipalities, "id_municipio")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("id_cultura", "ano", "place", "id_municipio", "nome", "uf", YIELD)
    )


def score_fixed_line(
    spark: SparkSession,
    data_dir: str,
    slope: float = LINE_SLOPE,
    intercept: float = LINE_INTERCEPT,
) -> DataFrame:
    """Predict harvested area from planted area with a fixed linear model, and add residuals."""
    prediction = linear_score(col("area_plantada_ha"), slope, intercept)
    return PRODUCTION.read(spark, data_dir).select(
        *HARVEST_KEY,
        "area_plantada_ha",
        "area_colhida_ha",
        prediction.alias("prediction"),
        (col("area_colhida_ha") - prediction).alias("residual"),
    )


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each municipality's historical mean as a forecast of latest-year yield, per crop.

    A model is worth running only if it outperforms this baseline.
    """
    yields = read_yields(spark, data_dir)
    join_keys = ["id_municipio", "id_cultura"]
    latest_year, hot_keys = run_concurrently(
        spark,
        lambda: get_latest_year(yields),
        lambda: HotKeys.find(yields, "id_municipio"),
    )
    forecasts = (
        yields.filter(col("ano") < latest_year)
        .groupBy(*join_keys)
        .agg(avg(YIELD).alias("forecast"))
    )
    scored = hot_keys.join(
        yields.filter(col("ano") == latest_year), forecasts, join_keys
    )
    return regression_metrics(scored, YIELD, "forecast", ["id_cultura"])
