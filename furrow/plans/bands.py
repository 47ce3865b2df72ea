"""Yield bands that classify each harvest as low, medium or high for its crop."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from furrow.ml.encoding import LabelEncoder
from furrow.ml.stage import save_model
from furrow.operators.frames import fingerprints_by, materialize_summary
from furrow.operators.joins import join_summary
from furrow.operators.quantiles import approx_quantiles, exact_quantiles, with_bands
from furrow.plans.harvests import YIELD, read_yields
from furrow.sources.outputs import Outputs
from furrow.sources.snapshots import TableLayout, SnapshotStore

BAND = "classe_desempenho"

# Band labels from low to high, and the quantiles that separate them (not exact tertiles).
BANDS = ("Baixo", "Médio", "Alto")
THRESHOLD_QUANTILES = {"cut_low": 0.333, "cut_high": 0.666}

THRESHOLDS_SCHEMA = "id_cultura bigint, n bigint, cut_low double, cut_high double"
BANDED_SCHEMA = (
    f"id_municipio bigint, id_cultura bigint, ano int, {YIELD} double,"
    f" previous_class string, {BAND} string, action string"
)


def compute_band_thresholds(
    yields: DataFrame, crop_col: str = "id_cultura"
) -> DataFrame:
    """Return each crop's yield count and its two exact band thresholds."""
    return materialize_summary(
        exact_quantiles(yields, [crop_col], YIELD, THRESHOLD_QUANTILES)
    )


def with_band(
    yields: DataFrame, thresholds: DataFrame, crop_col: str = "id_cultura"
) -> DataFrame:
    """Add the band column. Thresholds are inclusive upper bounds, so equal yields share a band."""
    return with_bands(
        yields, thresholds, [crop_col], YIELD, list(THRESHOLD_QUANTILES), BANDS, BAND
    )


def read_banded_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid yield reports and band each one relative to all reports for its crop."""
    yields = read_yields(spark, data_dir)
    return with_band(yields, compute_band_thresholds(yields))


def yield_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crop's exact thresholds and band sizes. Ties can make the sizes unequal."""
    yields = read_yields(spark, data_dir)
    return (
        join_summary(yields, compute_band_thresholds(yields), ["id_cultura"])
        .groupBy("id_cultura", "n", *THRESHOLD_QUANTILES)
        .agg(
            expr(f"count_if({YIELD} <= cut_low) AS n_baixo"),
            expr(f"count_if({YIELD} > cut_low AND {YIELD} <= cut_high) AS n_medio"),
            expr(f"count_if({YIELD} > cut_high) AS n_alto"),
        )
    )


def approx_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each crop's thresholds in a single scan, with a rank error of at most 0.1%."""
    thresholds = approx_quantiles(
        read_yields(spark, data_dir), ["id_cultura"], YIELD, THRESHOLD_QUANTILES
    )
    return thresholds.drop("min", "max")


def yield_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each harvest with its band and class code, and save the label encoder for decoding."""
    banded = read_banded_yields(spark, data_dir)
    encoder = LabelEncoder(input_col=BAND).fit(banded)
    save_model(spark, Outputs.at(spark, output_dir).model("band_names"), encoder)
    return encoder.transform(banded)


def band_store(outputs: Outputs) -> SnapshotStore:
    """Return the snapshot store for the banded ``yields`` and their thresholds (``cuts``)."""
    layouts = {
        "yields": TableLayout(BANDED_SCHEMA),
        "cuts": TableLayout(THRESHOLDS_SCHEMA),
    }
    return SnapshotStore(outputs.spark, outputs.data("banded_yields"), **layouts)


def _store_earlier_seasons(
    store: SnapshotStore,
    yields: DataFrame,
    fingerprints: Mapping[str, str],
    latest_year: int,
) -> None:
    past_yields = yields.filter(col("ano") < latest_year)
    thresholds = compute_band_thresholds(past_yields)
    past_fingerprints = {
        year: fingerprint
        for year, fingerprint in fingerprints.items()
        if int(year) < latest_year
    }
    change_cols = {
        "previous_class": lit(None).cast("string"),
        "action": lit("inserted"),
    }
    store.commit(
        {"seasons": past_fingerprints},
        yields=with_band(past_yields, thresholds).withColumns(change_cols),
        cuts=thresholds,
    )


def _merge_seasons(
    store: SnapshotStore,
    yields: DataFrame,
    fingerprints: Mapping[str, str],
    latest_year: int,
) -> None:
    """Merge new and changed seasons, then band all rows with and without the latest season."""
    stored_fingerprints = store.notes()["seasons"]
    unchanged_years = [
        int(year)
        for year, fingerprint in fingerprints.items()
        if stored_fingerprints.get(year) == fingerprint
    ]
    stored_yields = (
        store.read("yields")
        .select(*yields.columns)
        .filter(col("ano").isin(unchanged_years))
    )
    merged = stored_yields.unionByName(yields.filter(~col("ano").isin(unchanged_years)))
    only_adds_latest = (
        len(stored_fingerprints) == len(unchanged_years) == len(fingerprints) - 1
        and latest_year not in unchanged_years
    )
    past_thresholds = (
        store.read("cuts")
        if only_adds_latest
        else compute_band_thresholds(merged.filter(f"ano < {latest_year}"))
    )
    previous_band = when(col("ano") < latest_year, col(BAND)).alias("previous_class")
    previous_bands_df = with_band(merged, past_thresholds).select(
        *merged.columns, previous_band
    )
    thresholds = compute_band_thresholds(merged)
    action = (
        when(col("ano") == latest_year, "inserted")
        .when(col("previous_class") != col(BAND), "updated")
        .otherwise("unchanged")
    )
    banded = with_band(previous_bands_df, thresholds).withColumn("action", action)
    store.commit({"seasons": fingerprints}, yields=banded, cuts=thresholds)


def refresh_yield_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the latest season to the stored bands and flag earlier harvests whose band changes.

    The store keeps a fingerprint per season, so late-arriving and corrected reports are merged too.
    """
    store = band_store(Outputs.at(spark, output_dir))
    yields = read_yields(spark, data_dir)
    fingerprints = fingerprints_by(yields, "ano")
    latest_year = max(map(int, fingerprints), default=0)
    if "seasons" not in store.notes():
        _store_earlier_seasons(store, yields, fingerprints, latest_year)
    if store.notes()["seasons"] != fingerprints:
        _merge_seasons(store, yields, fingerprints, latest_year)
    return store.read("yields")
