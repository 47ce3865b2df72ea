"""Tests for encoders, feature scaling and assembly, and model loading."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from furrow.ml.encoding import Assembler, IndicatorEncoder, LabelEncoder, Standardizer
from furrow.ml.stage import load_model
from furrow.operators.frames import create_local_df
from tests.support import assert_same_rows, make_labelled_df

RNG = np.random.default_rng(7)
CLASSES = RNG.integers(0, 3, 240)
X = RNG.normal(size=(240, 2)) * (1 + CLASSES[:, None]) + CLASSES[:, None]


@pytest.fixture
def frame(spark):
    return make_labelled_df(spark, X, CLASSES).withColumn(
        "fold", expr("int(row_id % 3)")
    )


def test_label_encoder_indexes_alphabetically_and_decodes(spark):
    bands_df = create_local_df(
        spark, zip(["Médio", "Baixo", "Alto", None, "other"]), "label string"
    )
    encoder = LabelEncoder().fit(bands_df.filter("label != 'other'"))
    encoded_df = encoder.transform(bands_df)
    assert [row.class_code for row in encoded_df.collect()] == [2, 1, 0, None, None]
    decoded_df = encoder.decoder("class_code").transform(encoded_df)
    assert [row.class_code for row in decoded_df.collect()] == [
        "Médio",
        "Baixo",
        "Alto",
        None,
        None,
    ]


def test_indicator_encoder_drops_first_category_and_returns_null_for_unseen(spark):
    df = create_local_df(
        spark, zip(["b", "Z", "é", "new", None], "xxxxx"), "a string, b string"
    )
    encoder = IndicatorEncoder(input_cols=["a", "b"]).fit(df.filter("a != 'new'"))
    assert encoder.names() == ["a_b", "a_é"]
    actual = [row.indicators for row in encoder.transform(df).collect()]
    assert actual == [[1, 0], [0, 0], [0, 1], None, None]
    lenient_df = encoder.with_settings(keep_unseen=True).transform(df)
    assert [row.indicators for row in lenient_df.collect()][3:] == [[0, 0], [0, 0]]


def test_standardizer_uses_population_stddev_and_scales_only_leading_features(spark):
    rows = [([x, 0.1, None, x],) for x in (1, 2, 3, 6, None)]
    train_df = create_local_df(spark, rows, "features array<double>")
    test_df = create_local_df(
        spark, zip([[4, 2.1, 1, 4], [None, 0.1, 1, 0], None]), train_df.schema
    )
    scaled_df = Standardizer(leading=3).fit(train_df).transform(test_df)
    assert_same_rows(
        scaled_df, zip([[1 / 3.5**0.5, 2, None, 4], [None, 0, None, 0], None])
    )


def test_assembler_returns_null_if_any_input_is_null(spark):
    rows = [(1, 2, [0]), (None, 2, [0]), (1, 2, None)]
    df = create_local_df(spark, rows, "a int, b int, c array<int>")
    assembled_df = Assembler(input_cols=["b", "a"], indicators_col="c").transform(df)
    assert [row.features for row in assembled_df.collect()] == [[2, 1, 0], None, None]


def test_load_model_raises_without_completed_save(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished model"):
        load_model(spark, str(tmp_path))
