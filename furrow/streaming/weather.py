"""Station climate and monthly weather aggregates, updated incrementally from the daily feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from furrow.plans.geography import climate_aggregates
from furrow.sources.outputs import Outputs
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.tables import WEATHER
from furrow.streaming.sinks import merge_batches

STATION_DAY_KEY = ("id_municipio", "mes", "dia")

# Deduplication keeps the greatest reading per station and day, comparing these columns in order.
DAY_RECENCY_COLUMNS = ("carregado_em", "precipitacao_total_mm", "temp_media_c")


def stream_station_climate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running climate aggregates per station, with only a few sums each as state."""
    outputs = Outputs.at(spark, output_dir)
    name = "station_climates"
    by_station = WEATHER.read_stream(spark, data_dir).groupBy("id_municipio")
    profiles = by_station.agg(
        count("*").alias("n_readings"),
        F.max("dia").alias("last_day"),
        *climate_aggregates()
    )
    store = SnapshotStore(
        spark, outputs.data(name), profiles=TableLayout(profiles.schema)
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        key_col, *metric_cols = batch_df.columns
        store.upsert("profiles", batch_df, [key_col], metric_cols)

    merge_batches(profiles, outputs, name, upsert_batch)
    return store.read("profiles")


def monthly_weather(daily_df: DataFrame) -> DataFrame:
    """Compute the day count, total rainfall and mean temperature per station and month.

    ``daily_df`` must have one row per station and day.
    """
    return daily_df.groupBy("id_municipio", "mes").agg(
        expr("count(*) AS n_days"),
        expr("coalesce(sum(precipitacao_total_mm), 0D) AS precipitacao_mm"),
        expr("avg(temp_media_c) AS temp_media"),
    )


def stream_monthly_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly weather per station, recomputing it for late or corrected readings.

    Readings may be arbitrarily late, so a watermark cannot bound streaming state. They are stored
    in a table partitioned by month instead, and each batch rewrites only the affected partitions.
    """
    outputs = Outputs.at(spark, output_dir)
    name = "monthly_weather"
    weather = WEATHER.read_stream(spark, data_dir).withColumn(
        "mes", trunc("dia", "month")
    )
    readings = weather.select(*STATION_DAY_KEY, *DAY_RECENCY_COLUMNS)
    store = SnapshotStore(
        spark,
        outputs.data(name),
        days=TableLayout(readings.schema, partition_by="mes"),
        months=TableLayout(monthly_weather(readings).schema, partition_by="mes"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_months = store.upsert(
            "days", batch_df, STATION_DAY_KEY, DAY_RECENCY_COLUMNS
        )
        store.commit(months=monthly_weather(store.read("days", affected_months)))

    merge_batches(readings, outputs, name, upsert_batch)
    return store.read("months")
