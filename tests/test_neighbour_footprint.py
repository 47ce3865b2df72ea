"""Tests for the data that k-NN jobs persist and pass to the neighbour search."""

import pytest

from furrow.operators.neighbours import NeighbourSearch
from furrow.plans import band_models


@pytest.fixture
def searched(monkeypatch):
    """Record each search's query columns and reference point files, keyed by vector column."""
    original_join, calls = NeighbourSearch.join, {}

    def spy_join(search, queries_df, points_df, vector_col, *args):
        calls[vector_col] = queries_df.columns, points_df.inputFiles()
        return original_join(search, queries_df, points_df, vector_col, *args)

    monkeypatch.setattr(NeighbourSearch, "join", spy_join)
    return calls


def test_knn_band_model_reads_points_only_from_saved_model(
    spark, small_dir, tmp_path, searched
):
    scored_df = band_models.knn_band_model(spark, small_dir, str(tmp_path))
    _, files = searched["scaled_features"]
    assert files and all(str(tmp_path) in path for path in files)
    assert scored_df.filter("(prediction IS NULL) = (split = 'test')").isEmpty()
