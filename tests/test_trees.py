"""Test forests and boosting against a recursive reference tree and for partition invariance."""

import gc

import numpy as np
import pytest

from furrow.ml import blocks
from furrow.ml.binning import Bins, ValueCounts
from furrow.ml.learner import bootstrap_counts
from furrow.operators import merging
from furrow.sources.scratch import ScratchTable
from tests.support import make_labelled_df

RNG = np.random.default_rng(5)
X = RNG.integers(0, 40, (600, 4)).astype(float)
X[::3] = X[0]
Y = 3 * X[:, 0] + 40 * np.sin(X[:, 1] / 4) + RNG.normal(size=600)


@pytest.fixture
def frame(spark):
    return make_labelled_df(spark, X, Y)


@pytest.fixture
def cramped(monkeypatch):
    """Lower the memory and fan-in limits to force early histogram flushes and multi-step merges."""
    monkeypatch.setattr(blocks, "HELD_BYTES", 10_000)
    monkeypatch.setattr(merging, "FAN_IN", 3)


@pytest.fixture
def copied_bytes(monkeypatch):
    """Record the total bytes of packed rows in shared scratch storage after each packed write."""
    original_init = ScratchTable.__init__
    original_drop = ScratchTable.drop
    bytes_by_table = {}
    history = []

    def init_and_record_size(table, *args):
        original_init(table, *args)
        for column in {"records", "block"} & set(table.rows.columns):
            bytes_by_table[table] = (
                table.rows.selectExpr(f"sum(length({column}))").first()[0] or 0
            )
            history.append(sum(bytes_by_table.values()))

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_size)
    monkeypatch.setattr(
        ScratchTable,
        "drop",
        lambda table: (bytes_by_table.pop(table, 0), original_drop(table)),
    )
    return history


def reference_tree_predictions(x, y, weights, depth, penalty=0.0):
    """Return each row's leaf value from a tree fitted by exhaustive split search."""

    def score(rows):
        return np.square(weights[rows] @ y[rows]).sum() / (
            weights[rows].sum() + penalty
        )

    predictions = np.full(y.shape, weights @ y / (weights.sum() + penalty))
    split_masks = [
        column <= value for column in x.T for value in np.unique(column)[:-1]
    ]
    left_mask = max(
        split_masks, key=lambda mask: score(mask) + score(~mask), default=None
    )
    if (
        depth
        and split_masks
        and score(left_mask) + score(~left_mask) > score(slice(None))
    ):
        for mask in (left_mask, ~left_mask):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1, penalty
            )
    return predictions


def test_bootstrap_counts_are_poisson_and_differ_by_ensemble_member():
    first, second = (
        bootstrap_counts(np.arange(-50_000, 50_000), 42, m, 0.7) for m in (0, 1)
    )
    assert [first.mean(), first.var()] == pytest.approx([0.7, 0.7], abs=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_value_counts_are_independent_of_partitioning():
    rng = np.random.default_rng(1)
    values = np.float32(
        [rng.normal(size=9000), rng.exponential(size=9000), np.arange(9000)]
    )
    partial_counts = [
        ValueCounts.of(partition.copy(), 4)
        for partition in np.split(values, [5, 100, 4000], axis=1)
    ]
    merged = ValueCounts.total(
        [ValueCounts.total(partial_counts[::2]), *partial_counts[1::2]]
    )
    assert merged.edges().tolist() == ValueCounts.of(values, 4).edges().tolist()
    assert all(
        summary.shape[1] <= merged.limit and summary[2].sum() == 9000
        for summary in merged.features
    )


def test_binned_rows_take_one_byte_per_feature():
    values = np.random.default_rng(2).normal(size=(19, 3000)).astype(np.float32)
    bins = Bins(ValueCounts.of(values, 256).edges())
    binned = bins.of(values)
    assert len(bins) > 4000 and binned.nbytes == values.size
    histogram = bins.tally(np.zeros(3000, int), 1, binned, np.ones((1, 3000), int))
    assert (
        histogram.cells.tolist() == list(range(len(bins)))
        and histogram.sums.sum() == values.size
    )
