"""Tests for the feature build on a small handcrafted dataset that is sensitive to step order."""

import pytest

from furrow.plans import audits, features
from furrow.sources import tables
from furrow.sources.outputs import Outputs
from tests.support import assert_same_rows, collect_sorted_rows, write_source

NAN = float("nan")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write sources where municipality 1 is a station without rain data, 2 lacks a state and 3 lacks coordinates."""
    source_dir = tmp_path_factory.mktemp("hand_made")
    sources = {
        tables.CROPS: [(1, "soja"), (2, "milho"), (3, "trigo")],
        tables.MUNICIPALITIES: [
            (1, "11", "a", "SP"),
            (2, "22", "b", None),
            (3, "33", "c", "PR"),
        ],
        tables.COORDINATES: [(11, 0, 0), (22, 0, 1), (33, NAN, 2)],
        tables.WEATHER: [(1, None, 30, 10, 20), (1, NAN, 32, 12, 22), (3, 5, 1, 1, 1)],
        tables.PRODUCTION: [
            (1, 1, "2020", 5, 0, 0),
            (1, 1, " 2021", 5, 4, 12),
            (2, 1, "2021", 5, 2, 1),
            (3, 1, "2021", 5, 2, 1),
            (1, 1, "2020/21", 5, 4, 12),
            (1, 3, "2021", 5, 4, 12),
            (9, 1, "2021", 5, 4, 12),
        ],
        tables.NDVI: [
            (1, "2020", 0.2, None),
            (1, "2021", 0.8, None),
            (9, "2021", 0.0, 0.0),
        ],
        tables.ZONING: [(1, 1, 20), (3, 1, 40), (2, 1, NAN), (2, 2, 99)],
        tables.SUPPLIERS: [(1, "MG"), (None, "SP"), (None, "SP"), (None, None)],
        tables.PRICES: [(1, 1, "SP", 2), (1, None, None, 7)],
    }
    for table, rows in sources.items():
        write_source(source_dir, table, rows)
    return str(source_dir)


def test_missing_values_are_imputed_from_rows_present_at_each_step(
    spark, data_dir, tmp_path
):
    features_df = features.build_feature_table(spark, data_dir, str(tmp_path))
    expected = {
        "id_municipio": (1, 2),
        "produtividade_kg_ha": (3000, 500),
        "id_estacao_proxima": (1, 1),
        "precipitacao_anual_mm": (0, 0),
        "amplitude_termica_media": (20, 20),
        "ndvi_max_safra": (0.8, 0.5),
        "ndvi_mean_safra": (None, None),
        "risco_zarc_medio": (20, 30),
        "qtd_fertilizantes_mun": (1, 0),
        "qtd_fertilizantes_uf": (2, 1),
        "preco_medio_ano_anterior": (2, 7),
        "regiao": ("Sudeste", "Norte"),
    }
    assert_same_rows(features_df.select(*expected), zip(*expected.values()))

    outputs = Outputs.at(spark, str(tmp_path))
    assert collect_sorted_rows(
        features.read_feature_csv(outputs)
    ) == collect_sorted_rows(features_df)
    quarantined_df = spark.read.parquet(outputs.data("features_set_aside"))
    assert [row.ano for row in quarantined_df.collect()] == ["2020/21"]
    report = outputs.read_report("feature_build")
    assert (report["stations"], report["feature_rows"], len(report["preview"])) == (
        1,
        2,
        2,
    )
    assert report["source_rows"]["fato_producao_pam"] == 7


def test_row_attrition_matches_build_steps(spark, data_dir):
    steps = collect_sorted_rows(audits.feature_row_attrition(spark, data_dir))
    assert [n_rows for _, _, n_rows, _ in steps] == [7, 6, 5, 4, 4, 3, 3, 2, 2]
