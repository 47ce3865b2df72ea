"""Enrich harvests with zoning, supplier, price and NDVI data, and impute missing values."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from furrow.operators.imputation import (
    fill_with_group_mean,
    fill_with_mean,
    level_means,
    with_fallback_mean,
)
from furrow.operators.joins import HotKeys, join_null_safe, materialize_summary
from furrow.plans.harvests import HARVEST_KEY, filter_harvested, filter_valid_year
from furrow.sources.scratch import materialize
from furrow.sources.tables import (
    MUNICIPALITIES,
    NDVI,
    NDVI_MEASURES,
    PRICES,
    PRODUCTION,
    SUPPLIERS,
    ZONING,
    read_tables,
)

MUNICIPALITY_CROP_KEY = ["id_municipio", "id_cultura"]
SEASON_KEY = ["id_municipio", "ano"]
RISK = "risco_zarc_medio"

# Despite its name ("previous year's mean price"), this is the mean over all months.
PRICE = "preco_medio_ano_anterior"

# Price aggregation levels in fallback order, from most to least specific.
PRICE_LEVELS = {
    "municipality": ("id_cultura", "id_municipio"),
    "state": ("id_cultura", "uf"),
    "national": ("id_cultura",),
}


def risk_means(zoning_df: DataFrame) -> DataFrame:
    """Average climate risk per municipality and crop. Partial aggregation mitigates key skew."""
    return zoning_df.groupBy(*MUNICIPALITY_CROP_KEY).agg(
        count("*").alias("n_rows"),
        count("risco_climatico").alias("n_values"),
        avg("risco_climatico").alias(RISK),
    )


class SupplierCounts(NamedTuple):
    """The number of fertilizer suppliers per municipality and per state."""

    local: DataFrame
    statewide: DataFrame

    @classmethod
    def of(cls, suppliers_df: DataFrame) -> "SupplierCounts":
        """Count suppliers at both levels. State counts include those with a null municipality."""
        return cls(
            suppliers_df.groupBy("id_municipio").agg(
                expr("count(*) AS qtd_fertilizantes_mun")
            ),
            materialize_summary(
                suppliers_df.groupBy("uf").agg(expr("count(*) AS qtd_fertilizantes_uf"))
            ),
        )

    def attach(self, municipalities_df: DataFrame) -> DataFrame:
        """Add both supplier counts, defaulting to 0. The join on state is null-safe."""
        joined_df = municipalities_df.join(self.local, "id_municipio", "left")
        enriched_df = join_null_safe(joined_df, self.statewide, ["uf"], "left")
        return enriched_df.fillna(0, ["qtd_fertilizantes_mun", "qtd_fertilizantes_uf"])


def price_means(prices_df: DataFrame) -> DataFrame:
    """Average prices per level. Quotes with no municipality count only at the higher levels."""
    means_df = level_means(prices_df, "valor_kg", PRICE_LEVELS)
    return means_df.filter("level != 'municipality' OR id_municipio IS NOT NULL")


def with_price(municipality_crops_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add the most specific price available in ``price_means``, and its ``price_level``."""
    return with_fallback_mean(
        municipality_crops_df, means_df, PRICE_LEVELS, PRICE, "price_level"
    )


def with_ndvi(
    harvests_df: DataFrame, ndvi_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join NDVI by season and flag missing values, giving one row per harvest and reading."""
    readings_df = filter_valid_year(ndvi_df).select(*SEASON_KEY, *NDVI_MEASURES)
    return hot_keys.join(harvests_df, readings_df, SEASON_KEY, "left").selectExpr(
        *harvests_df.columns,
        *NDVI_MEASURES,
        "ndvi_max_safra IS NULL AS max_missing",
        "ndvi_mean_safra IS NULL AS mean_missing",
    )


def zoning_risk_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean climate risk for each municipality and crop in the zoning table."""
    return risk_means(ZONING.read(spark, data_dir))


def fertilizer_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fertilizer suppliers in each municipality and in its state."""
    municipalities_df, suppliers_df = read_tables(
        spark, data_dir, MUNICIPALITIES, SUPPLIERS
    )
    return SupplierCounts.of(suppliers_df).attach(
        municipalities_df.select("id_municipio", "uf")
    )


def price_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crop's mean price per municipality, per state and nationwide."""
    return price_means(PRICES.read(spark, data_dir)).selectExpr(
        "level AS price_level",
        "id_cultura",
        "id_municipio",
        "uf",
        "n AS n_quotes",
        "mean AS preco_medio",
    )


def price_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per municipality and crop grown; fall back to state, then national."""
    production_df, municipalities_df, prices_df = read_tables(
        spark, data_dir, PRODUCTION, MUNICIPALITIES, PRICES
    )
    municipality_crops_df = (
        production_df.select(*MUNICIPALITY_CROP_KEY)
        .distinct()
        .join(municipalities_df, "id_municipio")
    )
    priced_df = with_price(municipality_crops_df, materialize(price_means(prices_df)))
    return priced_df.select(*MUNICIPALITY_CROP_KEY, PRICE, "price_level")


def fill_ndvi_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join harvests to their season's NDVI and impute nulls with the mean of the joined rows."""
    production_df, ndvi_df = read_tables(spark, data_dir, PRODUCTION, NDVI)
    harvests_df = filter_valid_year(production_df.select(*HARVEST_KEY))
    joined_df = with_ndvi(
        harvests_df, ndvi_df, HotKeys.find(production_df, "id_municipio")
    )
    weighted_ndvi_df = filter_valid_year(ndvi_df).join(
        harvests_df.groupBy(*SEASON_KEY).count(), SEASON_KEY
    )
    return fill_with_mean(
        joined_df, NDVI_MEASURES, among=weighted_ndvi_df, weight="count"
    )


def fill_risk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zoning risk per municipality and harvested crop, imputing nulls with the crop mean."""
    production_df, zoning_df = read_tables(spark, data_dir, PRODUCTION, ZONING)
    harvest_counts_df = (
        filter_harvested(production_df)
        .groupBy(*MUNICIPALITY_CROP_KEY)
        .agg(count("*").alias("n_rows"))
    )
    joined_df = harvest_counts_df.join(
        risk_means(zoning_df).select(*MUNICIPALITY_CROP_KEY, RISK),
        MUNICIPALITY_CROP_KEY,
        "left",
    )
    flagged_df = materialize(joined_df.withColumn("risk_missing", col(RISK).isNull()))
    return fill_with_group_mean(flagged_df, RISK, ["id_cultura"], weight="n_rows")
