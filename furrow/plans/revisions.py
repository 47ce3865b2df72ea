"""Incrementally upsert yearly deliveries of new, late and revised harvest records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrow.operators.frames import distinct_values, fingerprints_by, latest_per_key
from furrow.plans.harvests import HARVEST_KEY, filter_valid_year, filter_invalid_year
from furrow.session import map_concurrently
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.scratch import materialize
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.tables import HARVEST_MEASURES, PRODUCTION

# Deduplication keeps the record per harvest key that sorts highest by these columns, in order.
RECENCY_COLUMNS = (
    "carregado_em",
    "qtde_produzida_ton",
    "area_colhida_ha",
    "area_plantada_ha",
    "valor_producao_mil_reais",
)


def harvest_store(outputs: Outputs) -> SnapshotStore:
    """Return the ``harvests`` store, partitioned by year so only affected years are rewritten."""
    layout = TableLayout(PRODUCTION.schema_with(ano="int"), partition_by="ano")
    return SnapshotStore(
        outputs.spark, outputs.data("current_harvests"), harvests=layout
    )


def _recompute_seasons(
    store: SnapshotStore, source: DataFrame, changed_fingerprints: dict[str, str | None]
) -> None:
    """Recompute the seasons that changed deliveries affect now or affected previously.

    Upserting such a delivery again is not enough: a record it withdraws could remain current.
    """
    records = filter_valid_year(source).drop("delivery")
    is_changed = F.year("carregado_em").isin(list(map(int, changed_fingerprints)))
    seasons = distinct_values(
        store.read("harvests").unionByName(records).filter(is_changed), "ano"
    )
    latest = latest_per_key(
        records.filter(col("ano").isin(seasons)), HARVEST_KEY, RECENCY_COLUMNS
    )
    store.commit(changed_fingerprints, seasons, harvests=latest)


def upsert_production_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and changed deliveries, and return the current harvest table.

    A delivery is the batch of records loaded in one calendar year. The source must retain
    earlier deliveries: a missing delivery is treated as deleted.
    """
    outputs = Outputs.at(spark, output_dir)
    store = harvest_store(outputs)
    production = PRODUCTION.read(spark, data_dir)
    source = production.withColumn("delivery", F.year("carregado_em"))
    fingerprints = fingerprints_by(source, "delivery")
    stored_fingerprints = store.notes()
    pending_years = [
        year
        for year in sorted(fingerprints | stored_fingerprints)
        if fingerprints.get(year) != stored_fingerprints.get(year)
    ]
    # Stage once, partitioned by delivery, so each delivery scans only its own partition.
    is_pending = col("delivery").isin(list(map(int, pending_years)))
    staged = materialize(source.filter(is_pending), "delivery")
    deliveries = {
        year: staged.filter(col("delivery") == int(year)) for year in pending_years
    }

    def quarantine_invalid_records(year: str) -> None:
        rejected = filter_invalid_year(deliveries[year]).drop("delivery")
        write_table(rejected, outputs.data(f"harvests_set_aside/delivery={year}"))

    map_concurrently(spark, quarantine_invalid_records, deliveries)
    for year, records in deliveries.items():
        if not stored_fingerprints.get(year):
            store.upsert(
                "harvests",
                filter_valid_year(records),
                HARVEST_KEY,
                RECENCY_COLUMNS,
                {year: fingerprints[year]},
            )
    if changed_fingerprints := {
        year: fingerprints.get(year)
        for year in pending_years
        if stored_fingerprints.get(year)
    }:
        _recompute_seasons(store, source, changed_fingerprints)
    return store.read("harvests").select(*HARVEST_KEY, *HARVEST_MEASURES)
