"""Tests for column expressions against hand-computed values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from furrow.functions import scalars, voting
from furrow.functions.sql_text import double, quote_identifier
from furrow.operators.frames import create_local_df
from furrow.plans.geography import with_region


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


def test_haversine_known_distances(spark):
    rows = [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (0, 0, None, 1),
    ]
    distance = scalars.haversine_km(*map(col, "abcd"))
    actual = evaluate(spark, "a double, b double, c double, d double", rows, distance)
    assert actual == pytest.approx([0, 111.194927, 20015.086796, 111.194927, None])
    assert actual[0] == 0


def test_haversine_is_defined_for_antipodal_points(spark):
    latitude = col("id") / 100
    distance = scalars.haversine_km(latitude, lit(10.0), -latitude, lit(-170.0))
    min_max = spark.range(9000).agg(F.min(distance), F.max(distance)).first()
    assert list(min_max) == pytest.approx([20015.0868] * 2, abs=1e-3)


def test_parse_year_accepts_only_four_ascii_digits(spark):
    valid = {"2021": 2021, " 2021 ": 2021, "0042": 42}
    invalid = [
        "2020/21",
        "...",
        "",
        "+202",
        "20211",
        "2021\n",
        "\t2021",
        "２０２１",
        None,
    ]
    actual = evaluate(
        spark, "ano string", zip([*valid, *invalid]), scalars.parse_year(col("ano"))
    )
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_scaled_ratio_returns_null_for_zero_denominator_or_null_input(spark):
    ratio = scalars.scaled_ratio(col("a"), col("b"), 1000)
    rows = [(3, 2), (3, 0), (None, 1)]
    assert evaluate(spark, "a double, b double", rows, ratio) == [1500, None, None]


def test_linear_score_applies_slope_and_intercept(spark):
    score = scalars.linear_score(col("x"), 0.9697, 0.667)
    assert evaluate(spark, "x double", zip([1, 10]), score) == pytest.approx(
        [1.6367, 10.364]
    )


def test_unknown_states_default_to_north_region(spark):
    states_df = create_local_df(
        spark, zip(["SP", "RS", "DF", "MA", "AM", "sp", "SP ", None]), "uf string"
    )
    regions = [row.regiao for row in with_region(states_df).collect()]
    assert regions == ["Sudeste", "Sul", "Centro-Oeste", "Nordeste"] + ["Norte"] * 4


def test_stratum_key_propagates_nulls(spark):
    rows = [(2, "Alto"), (2, None)]
    key = scalars.stratum_key(["crop", "band"])
    assert evaluate(spark, "crop int, band string", rows, key) == ["2_Alto", None]


def test_bin_index_clamps_to_first_and_last_bin(spark):
    values = list(zip([-5, 0, 1.99, 2, 10, 1e300]))
    assert evaluate(
        spark, "x double", values, scalars.bin_index(col("x"), 0, 10, 5)
    ) == [
        *(0, 0, 0),
        *(1, 4, 4),
    ]
    assert (
        evaluate(spark, "x double", values, scalars.bin_index(col("x"), 2, 2, 5))
        == [0] * 6
    )


def test_plurality_vote_breaks_ties_by_lowest_label_and_ignores_nulls(spark):
    rows = [("B", "A", "B"), ("C", "B", "a"), (None, None, "B"), (None, None, None)]
    actual = evaluate(
        spark, "x string, y string, z string", rows, voting.plurality_vote(list("xyz"))
    )
    assert actual == ["B", "B", "B", None]


def test_majority_vote_falls_back_to_default(spark):
    rows = [("A", "A", None), ("A", "a", "A "), (None, None, None)]
    vote = voting.majority_vote_or_default("A", "B", list("xyz"))
    assert evaluate(spark, "x string, y string, z string", rows, vote) == [
        "A",
        "B",
        "B",
    ]


def test_sql_text_escapes_identifiers_and_preserves_double_precision(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, float("inf"), None]
    df = spark.range(1).toDF("odd `name`.x")
    row = df.selectExpr(quote_identifier("odd `name`.x"), *map(double, values)).first()
    assert list(row) == [0, *values]
