"""Build the feature table by joining nine sources into one row per harvest and NDVI reading."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit

from furrow.operators.frames import fingerprint
from furrow.operators.imputation import fill_with_group_mean, fill_with_mean
from furrow.operators.joins import HotKeys
from furrow.operators.profiling import table_shapes
from furrow.plans import enrichment, geography
from furrow.plans.enrichment import MUNICIPALITY_CROP_KEY, RISK
from furrow.plans.harvests import (
    HARVEST_KEY,
    YIELD,
    filter_harvested,
    filter_valid_year,
    with_yield,
    filter_invalid_year,
)
from furrow.session import run_concurrently
from furrow.sources import files, tables
from furrow.sources.outputs import Outputs, digest, write_table
from furrow.sources.scratch import materialize
from furrow.sources.text_formats import read_csv, write_csv

log = logging.getLogger(__name__)

# Crop IDs for soy and corn.
MODELLED_CROPS = (1, 2)

# Feature table schema, in output column order.
FEATURE_COLUMNS = {
    "id_municipio": "bigint",
    "id_cultura": "bigint",
    "ano": "int",
    "area_plantada_ha": "double",
    "area_colhida_ha": "double",
    "qtde_produzida_ton": "double",
    "valor_producao_mil_reais": "double",
    "codigo_ibge": "string",
    "nome": "string",
    "uf": "string",
    "latitude": "double",
    "longitude": "double",
    "cultura": "string",
    "id_estacao_proxima": "bigint",
    "distancia_estacao_km": "double",
    "precipitacao_anual_mm": "double",
    "temp_max_media": "double",
    "temp_min_media": "double",
    "temp_media_anual": "double",
    "umidade_media_anual": "double",
    "risco_zarc_medio": "double",
    "ndvi_max_safra": "double",
    "ndvi_mean_safra": "double",
    "qtd_fertilizantes_mun": "bigint",
    "qtd_fertilizantes_uf": "bigint",
    "preco_medio_ano_anterior": "double",
    "produtividade_kg_ha": "double",
    "regiao": "string",
    "amplitude_termica_media": "double",
}
REQUIRED_COLUMNS = [YIELD, "precipitacao_anual_mm", "temp_media_anual"]

# Columns needed for post-processing, and audit columns that record which values were imputed.
POSTPROCESSING_COLUMNS = (
    "id_cultura",
    "area_colhida_ha",
    "qtde_produzida_ton",
    RISK,
    *tables.NDVI_MEASURES,
    *REQUIRED_COLUMNS,
)
AUDIT_COLUMNS = ("max_missing", "mean_missing", "risk_missing", "price_level")

FEATURE_CSV = "features_csv"
BUILD_REPORT = "feature_build"
PREVIEW_ROWS = 5


@dataclass
class FeatureBuild:
    """Builds the feature table from source DataFrames keyed by table name."""

    spark: SparkSession
    sources: dict[str, DataFrame]
    crops: Sequence[int] = MODELLED_CROPS
    weather_years: float = geography.WEATHER_YEARS

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, **options) -> "FeatureBuild":
        """Open all nine sources up front to fail fast on a missing table or column."""
        source_dfs = tables.read_tables(spark, data_dir, *tables.FEATURE_SOURCES)
        return cls(
            spark,
            {table.name: df for table, df in zip(tables.FEATURE_SOURCES, source_dfs)},
            **options,
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The weather stations that have coordinates, with their climate profiles."""
        weather_df = self.sources[tables.WEATHER.name]
        profiles_df = geography.climate_profiles(weather_df, self.weather_years).drop(
            "n_readings"
        )
        return geography.locate_stations(self._locations, profiles_df)

    def rows(self, columns: Collection[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
        """Compute the requested feature table columns, which may include ``AUDIT_COLUMNS``.

        Step order affects the result: NDVI means include records with no harvested area, and
        risk means include records that are later dropped for missing yield or climate data.
        """
        joined_df = self._joined()
        input_cols = [
            name
            for name in joined_df.columns
            if name in (*columns, *POSTPROCESSING_COLUMNS)
        ]
        ndvi_imputed_df = fill_with_mean(
            materialize(joined_df.select(*input_cols)), tables.NDVI_MEASURES
        )
        flagged_df = filter_harvested(ndvi_imputed_df).withColumn(
            "risk_missing", col(RISK).isNull()
        )
        risk_imputed_df = fill_with_group_mean(flagged_df, RISK, ["id_cultura"])
        return (
            with_yield(risk_imputed_df).dropna(subset=REQUIRED_COLUMNS).select(*columns)
        )

    def of_crops(self, table: tables.Table) -> DataFrame:
        """Filter a source table to the modelled crops."""
        return self.sources[table.name].filter(col("id_cultura").isin(list(self.crops)))

    @cached_property
    def _locations(self) -> DataFrame:
        dimension_dfs = (
            self.sources[table.name]
            for table in (tables.MUNICIPALITIES, tables.COORDINATES)
        )
        return geography.locate(*dimension_dfs)

    def _joined(self) -> DataFrame:
        production_df = self.of_crops(tables.PRODUCTION).drop("carregado_em")
        hot_keys, conditions_df = run_concurrently(
            self.spark,
            lambda: HotKeys.find(production_df, "id_municipio"),
            self._growing_conditions,
        )
        production_ndvi_df = enrichment.with_ndvi(
            filter_valid_year(production_df), self.sources[tables.NDVI.name], hot_keys
        )
        return hot_keys.join(production_ndvi_df, conditions_df, MUNICIPALITY_CROP_KEY)

    def _growing_conditions(self) -> DataFrame:
        """Combine the features keyed by municipality and crop so production joins them once."""
        crop_names_df = self.of_crops(tables.CROPS).selectExpr(
            "id_cultura", "nome_padronizado AS cultura"
        )
        locations_df, supplier_counts, prices_df, risks_df = run_concurrently(
            self.spark,
            lambda: geography.with_nearest_station(self._locations, self.stations),
            lambda: enrichment.SupplierCounts.of(self.sources[tables.SUPPLIERS.name]),
            lambda: materialize(enrichment.price_means(self.of_crops(tables.PRICES))),
            lambda: materialize(enrichment.risk_means(self.of_crops(tables.ZONING))),
        )
        crop_id = explode(lit(sorted(set(self.crops))).cast("array<bigint>"))
        # The crop names are safe to broadcast: there is at most one per requested crop.
        municipality_crops_df = supplier_counts.attach(locations_df).withColumn(
            "id_cultura", crop_id
        )
        priced_df = enrichment.with_price(
            municipality_crops_df.join(broadcast(crop_names_df), "id_cultura"),
            prices_df,
        )
        return priced_df.join(
            risks_df.select(*MUNICIPALITY_CROP_KEY, RISK), MUNICIPALITY_CROP_KEY, "left"
        )


def compute_features(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    """Compute feature columns directly from the sources, for jobs that do not need the CSV."""
    return FeatureBuild.open(spark, data_dir).rows(columns)


def compute_feature_fingerprint(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[int] = MODELLED_CROPS,
    weather_years: float = geography.WEATHER_YEARS,
) -> str | None:
    """Hash the source file listing and build settings, or return None if there are no sources.

    The fingerprint is stored with the feature table and all derived datasets, models and results.
    """
    listing = tables.file_listing(spark, data_dir, *tables.FEATURE_SOURCES)
    return listing and digest(fingerprint(listing), sorted(crops), float(weather_years))


def read_feature_csv(outputs: Outputs) -> DataFrame:
    """Read the feature table written by a completed build."""
    path = outputs.data(FEATURE_CSV)
    if not files.is_complete(outputs.spark, path):
        raise FileNotFoundError(
            f"No feature table at {path}. Run build_feature_table first."
        )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_COLUMNS.items())
    return read_csv(outputs.spark, path, schema)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crops: Sequence[int] = MODELLED_CROPS,
    weather_years: float = geography.WEATHER_YEARS,
) -> DataFrame:
    """Join the nine sources into the feature table (soy and corn by default) and write it as CSV.

    Production rows with an invalid year are quarantined. Row counts and a preview are reported.
    """
    outputs = Outputs.at(spark, output_dir)
    settings = {"crops": list(crops), "weather_years": weather_years}
    # Fingerprint the sources before reading so changes during the build make the output stale.
    input_fingerprint = compute_feature_fingerprint(spark, data_dir, **settings)
    builder = FeatureBuild.open(spark, data_dir, **settings)
    invalid_year_df = filter_invalid_year(builder.of_crops(tables.PRODUCTION))
    features_df, source_shapes, _ = run_concurrently(
        spark,
        builder.rows,
        table_shapes(builder.sources).collect,
        lambda: write_table(invalid_year_df, outputs.data("features_set_aside")),
    )
    preview_df = features_df.orderBy(*HARVEST_KEY, YIELD).select(
        "cultura", "regiao", YIELD
    )
    _, n_stations, n_rows, preview_rows = run_concurrently(
        spark,
        lambda: write_csv(features_df, outputs.data(FEATURE_CSV)),
        builder.stations.count,
        features_df.count,
        lambda: preview_df.take(PREVIEW_ROWS),
    )
    outputs.report(
        BUILD_REPORT,
        settings=settings,
        source_rows={row.table_name: row.n_rows for row in source_shapes},
        stations=n_stations,
        feature_rows=n_rows,
        preview=[row.asDict() for row in preview_rows],
    )
    outputs.stamp(outputs.data(FEATURE_CSV), input_fingerprint)
    return features_df


def ensure_feature_csv(outputs: Outputs, data_dir: str) -> str:
    """Build the feature table if it is missing or stale, and return its input fingerprint.

    A rebuild reuses the previous build's settings. If no sources exist, the stored table is used.
    """
    spark = outputs.spark
    path = outputs.data(FEATURE_CSV)
    stored_fingerprint = outputs.origin_of(path)
    settings = (
        outputs.read_report(BUILD_REPORT)["settings"] if stored_fingerprint else {}
    )
    current_fingerprint = stored_fingerprint and compute_feature_fingerprint(
        spark, data_dir, **settings
    )
    if stored_fingerprint and current_fingerprint is None:
        log.warning(
            "There are no sources in %s. Using the stored feature table.", data_dir
        )
    elif not stored_fingerprint or current_fingerprint != stored_fingerprint:
        build_feature_table(spark, data_dir, outputs.root, **settings)
    return outputs.origin_of(path)
