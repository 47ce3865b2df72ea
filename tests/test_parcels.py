"""Tests for lossless, compact serialization of Arrow tables."""

import numpy as np
import pyarrow as pa
import pytest

from furrow.operators.batches import from_matrix, to_matrix
from furrow.operators.parcels import from_parcels, serialize_rows


def test_scaled_low_cardinality_values_serialize_compactly():
    values = np.random.default_rng(1).normal(size=(50_000, 13)).round(2)
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    table = pa.table({"vector": from_matrix(scaled)})
    payload = serialize_rows(table)
    assert from_parcels(payload).equals(table)
    assert len(payload) < 1.5 * scaled.size


def test_distinct_values_round_trip_bit_for_bit_without_size_overhead():
    vectors = np.random.default_rng(2).normal(size=(70_000, 2))
    vectors[:6, 0] = 0.0, -0.0, np.nan, np.inf, -np.inf, 5e-324
    payload = serialize_rows(pa.table({"vector": from_matrix(vectors)}))
    assert to_matrix(from_parcels(payload)["vector"]).tobytes() == vectors.tobytes()
    assert len(payload) < vectors.nbytes


@pytest.mark.parametrize("odd", [None, [], [1.0], [None, 2.0], [5.0, 6.0]])
def test_slices_with_nulls_or_ragged_arrays_round_trip(odd):
    table = pa.table(
        {"name": ["a", None, "c"], "vector": [[1.0, 2.0], [3.0, 4.0], odd]}
    )
    for offset in range(4):
        assert from_parcels(
            serialize_rows(table[:offset]), serialize_rows(table[offset:])
        ).equals(table)
