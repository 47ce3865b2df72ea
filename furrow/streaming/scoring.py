"""Streaming classification using thresholds or a model fitted before the stream starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.ml.stage import load_model
from furrow.operators.frames import fingerprints_by
from furrow.operators.joins import HotKeys
from furrow.plans.bands import (
    BAND,
    THRESHOLDS_SCHEMA,
    compute_band_thresholds,
    with_band,
)
from furrow.plans.geography import read_regions
from furrow.plans.grading import (
    BAYES_GRADER,
    GRADE,
    PROBABILITY,
    SAMPLE,
    save_bayes_grader,
)
from furrow.plans.harvests import HARVEST_KEY, YIELD, read_yields, usable_harvests
from furrow.sources import files
from furrow.sources.outputs import Outputs, digest
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.tables import PRODUCTION, SAMPLES
from furrow.streaming.sinks import append_to_table


def _ensure_band_thresholds(
    outputs: Outputs, yields: DataFrame
) -> tuple[int, DataFrame]:
    """Return the latest season and the thresholds from prior seasons, recomputed if stale."""
    store = SnapshotStore(
        outputs.spark, outputs.model("season_cuts"), cuts=TableLayout(THRESHOLDS_SCHEMA)
    )
    fingerprints = fingerprints_by(yields, "ano")
    season = max(map(int, fingerprints), default=0)
    fingerprints.pop(str(season), None)
    if store.notes().get("past") != fingerprints:
        store.commit(
            {"past": fingerprints},
            cuts=compute_band_thresholds(yields.filter(col("ano") < season)),
        )
    return season, store.read("cuts")


def stream_band_new_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign yield bands to the latest season's harvests using thresholds from prior seasons.

    The output table and checkpoint are keyed by season and thresholds. When a new season begins,
    or late data for a prior season changes a threshold, the stream starts a new table, so bands
    never depend on arrival order. The job's report records the path of the current table.
    """
    outputs = Outputs.at(spark, output_dir)
    yields = read_yields(spark, data_dir)
    season, thresholds = _ensure_band_thresholds(outputs, yields)
    name = f"season_bands/{season}-{digest(fingerprints_by(thresholds.drop('n'), 'id_cultura'))}"
    harvests = usable_harvests(PRODUCTION.read_stream(spark, data_dir)).filter(
        f"ano = {season}"
    )
    hot_keys = HotKeys.find(yields, "id_municipio")
    enriched = hot_keys.join(
        harvests, read_regions(spark, data_dir), ["id_municipio"], "left"
    )
    banded = with_band(enriched, thresholds).select(*HARVEST_KEY, YIELD, "regiao", BAND)
    table = append_to_table(banded, outputs, name)
    outputs.report("season_bands", season=season, table=outputs.data(name))
    return table


def stream_grade_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade incoming samples with the saved naive Bayes model, fitting it first if missing."""
    outputs = Outputs.at(spark, output_dir)
    if not files.is_complete(spark, outputs.model(BAYES_GRADER)):
        save_bayes_grader(outputs, SAMPLES.read(spark, data_dir))
    model = load_model(spark, outputs.model(BAYES_GRADER))
    scored = model.transform(SAMPLES.read_stream(spark, data_dir))
    predictions = scored.selectExpr(SAMPLE, GRADE, "prediction", PROBABILITY)
    return append_to_table(predictions, outputs, "sample_grades")
