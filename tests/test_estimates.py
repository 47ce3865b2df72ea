"""Tests that the approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from furrow.plans import audits, bands, geography
from furrow.plans.geography_sql import NEAREST_STATIONS
from furrow.plans.harvests_sql import YIELDS
from tests.support import collect_sorted_rows, run_sql


def assert_within_rank_error(values, estimates):
    max_rank_error = 0.001 * len(values) + 1
    for p, estimate in estimates.items():
        assert (values < estimate).sum() <= p * len(values) + max_rank_error
        assert (values <= estimate).sum() >= p * len(values) - max_rank_error


def test_band_cuts(spark, large_dir):
    yields = run_sql(f"FROM {YIELDS}", large_dir).to_pandas()
    yields_by_crop = yields.groupby("id_cultura").produtividade_kg_ha
    actual = collect_sorted_rows(bands.approx_band_cuts(spark, large_dir))
    assert [row[:2] for row in actual] == list(yields_by_crop.size().items())
    for crop, _, low, high in actual:
        assert_within_rank_error(
            yields_by_crop.get_group(crop), {0.333: low, 0.666: high}
        )


def test_municipality_coverage(spark, large_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', id_cultura, count(*), count(DISTINCT id_municipio)"
        f" FROM {name} GROUP BY ROLLUP (id_cultura)"
        for name in ("fato_producao_pam", "fato_risco_zarc", "fato_precos_conab_mensal")
    )
    actual = collect_sorted_rows(audits.approx_municipality_coverage(spark, large_dir))
    for estimate, exact in zip(
        actual, collect_sorted_rows(run_sql(exact_sql, large_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_nearest_station(spark, large_dir):
    actual = collect_sorted_rows(geography.approx_nearest_station(spark, large_dir))
    for estimate, exact in zip(
        actual, collect_sorted_rows(run_sql(NEAREST_STATIONS, large_dir)), strict=True
    ):
        assert (
            estimate == exact
            or exact[2] - 1e-9 <= estimate[2] <= 1.05 * exact[2] + 1e-9
        )
