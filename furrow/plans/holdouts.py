"""Train/test splits for harvests, and one-hot encoding fitted on training data only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from furrow.functions.scalars import stratum_key
from furrow.ml.encoding import IndicatorEncoder
from furrow.ml.stage import save_model
from furrow.operators import splits
from furrow.operators.joins import join_salted
from furrow.operators.splits import SEED, TEST, TRAIN
from furrow.plans.bands import BAND, read_banded_yields
from furrow.plans.geography import read_regional_yields
from furrow.plans.harvests import HARVEST_KEY, get_latest_year, read_yields
from furrow.session import run_concurrently
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.scratch import materialize
from furrow.sources.tables import CROPS


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split harvests 80/20, stratified by crop and yield band and exact up to rounding."""
    banded_yields = read_banded_yields(spark, data_dir)
    with_stratum = banded_yields.withColumn(
        "stratum", stratum_key(["id_cultura", BAND])
    ).drop(BAND)
    return splits.stratified_split(with_stratum, "stratum", seed=seed).drop("row_id")


def municipality_grouped_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split harvests by municipality, so that no municipality is in both train and test."""
    return splits.grouped_split(read_yields(spark, data_dir), "id_municipio", seed=seed)


def split_leakage_report(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Flag municipalities that leak across the row-level split, which inflates test scores."""
    return (
        stratified_split(spark, data_dir, seed)
        .groupBy("id_municipio")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id_cultura").alias("n_crops"),
            count_if(col("split") == TRAIN).alias("n_train"),
            count_if(col("split") == TEST).alias("n_test"),
        )
        .withColumn("leaks", expr("n_train > 0 AND n_test > 0"))
    )


def one_hot_crop_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder for crop and region on past seasons, and apply it to all seasons.

    Latest-season rows with an unseen category are rejected: their indicators are null.
    """
    outputs = Outputs.at(spark, output_dir)
    regional_yields = read_regional_yields(spark, data_dir)
    enriched = join_salted(regional_yields, CROPS.read(spark, data_dir), "id_cultura")
    features = materialize(
        enriched.selectExpr(*HARVEST_KEY, "nome_padronizado AS cultura", "regiao")
    )
    is_latest_year = col("ano") == get_latest_year(features)
    encoder = IndicatorEncoder(input_cols=["cultura", "regiao"]).fit(
        features.filter(~is_latest_year)
    )
    encoded = encoder.transform(
        features.withColumn("split", when(is_latest_year, "new").otherwise(TRAIN))
    )
    rejected = encoded.filter("indicators IS NULL")
    _, n_rejected = run_concurrently(
        spark,
        lambda: save_model(spark, outputs.model("crop_region_encoder"), encoder),
        lambda: write_table(rejected, outputs.data("unseen_categories")).count(),
    )
    outputs.report(
        "crop_region_encoding", columns=encoder.names(), rejected_rows=n_rejected
    )
    return encoded
