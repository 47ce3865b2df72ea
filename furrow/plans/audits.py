"""Source and feature data quality audits: missing values, dropped rows, duplicates, imputation."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from furrow.functions.scalars import parse_year
from furrow.operators.frames import union_all
from furrow.operators.profiling import estimate_distinct_counts, null_counts
from furrow.plans.features import MODELLED_CROPS, AUDIT_COLUMNS, compute_features
from furrow.plans.geography import STATION, municipality_climate
from furrow.plans.harvests import filter_valid_year
from furrow.session import map_concurrently
from furrow.sources import tables
from furrow.sources.tables import Table

# Maps each imputation audit column to the predicate for the feature rows it counts.
IMPUTATION_FLAGS = {
    "n_ndvi_max_filled": "max_missing",
    "n_ndvi_mean_filled": "mean_missing",
    "n_risk_filled": "risk_missing",
    "n_no_establishment": "qtd_fertilizantes_mun = 0",
    "n_price_municipality": "price_level = 'municipality'",
    "n_price_state": "price_level = 'state'",
    "n_price_national": "price_level = 'national'",
    "n_price_none": "price_level = 'none'",
}

# Feature build steps in order, each with its row multiplier (output rows per input row).
BUILD_STEPS = {
    "read": "1",
    "crop": "int(is_modelled)",
    "year": "int(ano IS NOT NULL)",
    "registered": "int(place_known IS NOT NULL AND crop_known IS NOT NULL)",
    "ndvi": "coalesce(readings, 1)",
    "area": "int(has_area)",
    "yield": "int(has_quantity)",
    "station": f"int({STATION} IS NOT NULL)",
    "climate": "int(temp_media_anual IS NOT NULL)",
}


def source_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each feature source table and its missing value count per column."""

    def profile_table(table: Table) -> DataFrame:
        raw_df = table.read_stored(spark, data_dir)
        return null_counts(raw_df).select(
            lit(table.name).alias("table_name"),
            "column_name",
            "n_rows",
            lit(len(raw_df.columns)).alias("n_columns"),
            "n_missing",
            expr("n_rows > 0 AND n_missing = n_rows AS all_missing"),
        )

    return union_all(map_concurrently(spark, profile_table, tables.FEATURE_SOURCES))


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and rows with null or unmatched join keys in each fact table."""
    municipalities, crops = tables.read_tables(
        spark, data_dir, tables.MUNICIPALITIES, tables.CROPS
    )

    def audit_table(table: Table) -> DataFrame:
        key_stats = _compute_key_stats(
            table.read_stored(spark, data_dir), municipalities, crops
        )
        return key_stats.select(lit(table.name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, audit_table, tables.FACT_TABLES))


def _compute_key_stats(
    facts: DataFrame, municipalities: DataFrame, crops: DataFrame
) -> DataFrame:
    """Compute join key statistics, aggregating to one row per key before joining to avoid skew."""
    has_crop = "id_cultura" in facts.columns
    keys = ["id_municipio", "id_cultura"] if has_crop else ["id_municipio"]
    key_counts = (
        facts.groupBy(*facts.columns)
        .agg(expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(expr("sum(_copies) AS n"), expr("sum(_copies - 1) AS repeats"))
    )
    if has_crop:
        key_counts = (
            key_counts.join(
                crops.selectExpr("id_cultura", "true AS crop_known"),
                "id_cultura",
                "left",
            )
            .groupBy("id_municipio")
            .agg(
                expr("sum(n) AS n"),
                expr("sum(repeats) AS repeats"),
                expr("sum(if(crop_known, 0, n)) AS unknown_crop"),
            )
        )
    municipality_keys = municipalities.selectExpr("id_municipio", "true AS place_known")
    return key_counts.join(municipality_keys, "id_municipio", "left").selectExpr(
        "zeroifnull(sum(n)) AS n_rows",
        "zeroifnull(sum(n) FILTER (WHERE id_municipio IS NULL)) AS n_null_municipality",
        "zeroifnull(sum(n) FILTER (WHERE id_municipio IS NOT NULL AND place_known IS NULL))"
        " AS n_unregistered_municipality",
        "count(id_municipio) AS n_municipalities",
        f"{'zeroifnull(sum(unknown_crop))' if has_crop else 'bigint(NULL)'} AS n_unregistered_crop",
        "zeroifnull(sum(repeats)) AS n_repeats",
    )


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each feature build step and its change from the previous step.

    Feature rows are never built: reports that every step treats identically are aggregated into
    one weighted row.
    """
    production, crops, ndvi = tables.read_tables(
        spark, data_dir, tables.PRODUCTION, tables.CROPS, tables.NDVI
    )
    report_counts = production.groupBy(
        "id_municipio",
        "id_cultura",
        parse_year(col("ano")).alias("ano"),
        expr("(area_colhida_ha > 0) IS TRUE").alias("has_area"),
        expr("qtde_produzida_ton IS NOT NULL").alias("has_quantity"),
    ).agg(expr("count(*) AS n"))
    municipalities = municipality_climate(spark, data_dir).withColumn(
        "place_known", lit(True)
    )
    ndvi_counts = (
        filter_valid_year(ndvi)
        .groupBy("id_municipio", "ano")
        .agg(expr("count(*) AS readings"))
    )
    joined = (
        report_counts.withColumn(
            "is_modelled", col("id_cultura").isin(list(MODELLED_CROPS))
        )
        .join(
            crops.selectExpr("id_cultura", "true AS crop_known"), "id_cultura", "left"
        )
        .join(municipalities, "id_municipio", "left")
        .join(ndvi_counts, ["id_municipio", "ano"], "left")
    )
    weights = accumulate(BUILD_STEPS.values(), "{} * {}".format)
    totals = [f"zeroifnull(sum(n * {weight}))" for weight in weights]
    step_totals = zip(BUILD_STEPS, totals, totals[:1] + totals)
    step_exprs = [
        f"{step}, '{name}', {total}, {total} - {previous_total}"
        for step, (name, total, previous_total) in enumerate(step_totals, 1)
    ]
    return joined.selectExpr(
        f"stack({len(step_exprs)}, {', '.join(step_exprs)}) AS (step, step_name, n_rows, n_change)"
    )


def feature_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows with imputed or fallback values per region and crop."""
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in IMPUTATION_FLAGS.items()
    ]
    keys = ["regiao", "cultura"]
    features = compute_features(
        spark, data_dir, [*keys, "qtd_fertilizantes_mun", *AUDIT_COLUMNS]
    )
    return features.groupBy(*keys).agg(count("*").alias("n_rows"), *counts)


def approx_municipality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct municipality count, per crop and overall (null crop)."""

    def estimate_coverage(table: Table) -> DataFrame:
        counts = estimate_distinct_counts(
            table.read(spark, data_dir), "id_municipio", "id_cultura"
        )
        coverage = counts.withColumnRenamed("n_distinct", "n_municipalities")
        return coverage.select(lit(table.name).alias("table_name"), "*")

    sources = (tables.PRODUCTION, tables.ZONING, tables.PRICES)
    return union_all(map_concurrently(spark, estimate_coverage, sources))
