"""Tests for memory usage and shuffle cleanup during forest training."""

import tracemalloc
from contextlib import ExitStack

import numpy as np
import pytest
from furrow.ml.trees import SplitRule, find_leaves, grow_subtree, init_tree
from furrow.session import SHUFFLE_CLEANUP_SETTING, eager_shuffle_cleanup
from tests.support import make_labelled_df

RNG = np.random.default_rng(8)
X = RNG.normal(size=(2000, 4))
Y = 100 * np.sign(X[:, 0]) + 20 * np.sign(X[:, 1]) + RNG.normal(size=2000)


@pytest.fixture
def frame(spark):
    return make_labelled_df(spark, X, Y)


def test_grow_subtree_bounds_peak_memory_by_batching_features():
    features = np.random.default_rng(9).normal(size=(20, 40_000)).astype(np.float32)
    labels = np.digitize(features[3] + features[7], [-1, 0, 1])
    tracemalloc.start()
    try:
        nodes = grow_subtree(
            init_tree(1),
            features,
            np.vstack([labels * 0 + 1, labels]),
            labels,
            SplitRule(),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (nodes["value"][find_leaves(nodes, features), 0] == labels).all()
    assert peak_bytes < 8 * features.nbytes


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(eager_shuffle_cleanup(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
