"""Tests for source lineage tracking of stored tables, datasets and models."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from furrow.plans import band_models, datasets, features
from furrow.plans.datasets import NUMERIC_FEATURES
from furrow.plans.features_sql import FEATURES
from furrow.plans.harvests import HARVEST_KEY
from furrow.sources import tables
from furrow.sources.outputs import Outputs
from tests.support import add_file, assert_same_rows, run_sql


@pytest.fixture
def feed(small_dir, tmp_path):
    """Return a source directory without the latest production season, and a function that appends it."""
    data_dir = tmp_path / "feed"
    is_latest = pc.match_substring(pc.field("ano"), "2022")
    sources = {
        t: pq.read_table(f"{small_dir}/{t.name}.parquet")
        for t in tables.FEATURE_SOURCES
    }
    for table, rows in sources.items():
        add_file(
            data_dir,
            table,
            rows.filter(~is_latest) if table is tables.PRODUCTION else rows,
        )
    latest_rows = sources[tables.PRODUCTION].filter(is_latest)
    return str(data_dir), lambda: add_file(data_dir, tables.PRODUCTION, latest_rows)


def test_job_rebuilds_only_when_sources_change(spark, feed, tmp_path):
    (data_dir, append_latest_season), outputs = feed, Outputs.at(
        spark, f"{tmp_path}/out"
    )
    features.build_feature_table(spark, data_dir, outputs.root, weather_years=4)
    initial_files = features.read_feature_csv(outputs).inputFiles()
    datasets.prepare_datasets(spark, data_dir, outputs.root)
    assert features.read_feature_csv(outputs).inputFiles() == initial_files

    append_latest_season()
    scored_df = band_models.naive_bayes_band_model(spark, data_dir, outputs.root)
    complete_rows = (
        run_sql(FEATURES, data_dir)
        .select([*HARVEST_KEY, *NUMERIC_FEATURES])
        .drop_null()
    )
    assert_same_rows(scored_df.select(*HARVEST_KEY), complete_rows.select(HARVEST_KEY))
    assert outputs.read_report(features.BUILD_REPORT)["settings"]["weather_years"] == 4
