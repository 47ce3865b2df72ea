"""Streaming upsert of the latest satellite NDVI reading per municipality and season."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.harvests import filter_valid_year, filter_invalid_year
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.tables import NDVI, NDVI_MEASURES
from furrow.streaming.sinks import merge_batches

SEASON_KEY = ("id_municipio", "ano")


def stream_ndvi_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest reading per key by load timestamp, regardless of arrival order.

    Rows without a valid year are quarantined.
    """
    outputs = Outputs.at(spark, output_dir)
    name = "current_ndvi"
    layout = TableLayout(NDVI.schema_with(ano="int"), partition_by="ano")
    store = SnapshotStore(spark, outputs.data(name), readings=layout)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            filter_invalid_year(batch_df),
            outputs.data(f"ndvi_set_aside/batch={batch_id}"),
        )
        store.upsert(
            "readings",
            filter_valid_year(batch_df),
            SEASON_KEY,
            ("carregado_em", *NDVI_MEASURES),
        )

    merge_batches(NDVI.read_stream(spark, data_dir), outputs, name, upsert_batch)
    return store.read("readings").select(*SEASON_KEY, *NDVI_MEASURES)
