"""Category ladders, scores and parsers at their boundaries, and a hand-worked
risk example."""

import pytest
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.functions import parsing as P


def _eval(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_wind_category(spark):
    got = _eval(spark, [None, 0, 1, 10, 11, 20, 21, 33, 34], "int", L.wind_category)
    assert got == ["UNKNOWN", "CALM", "LIGHT", "LIGHT", "MODERATE", "MODERATE", "STRONG", "STRONG", "GALE"]


def test_visibility_category(spark):
    got = _eval(spark, [None, 0.75, 1.0, 2.75, 3.0, 4.75, 5.0, 6.75, 7.0], "double", L.visibility_category)
    assert got == ["UNKNOWN", "VERY_POOR", "POOR", "POOR", "MODERATE", "MODERATE", "GOOD", "GOOD", "CLEAR"]


def test_ceiling_category(spark):
    got = _eval(spark, [None, 199, 200, 499, 500, 999, 1000, 2999, 3000], "int", L.ceiling_category)
    assert got == ["UNKNOWN", "VERY_LOW", "LOW", "LOW", "BROKEN", "BROKEN", "SCATTERED", "SCATTERED", "HIGH"]


def test_flight_category_rank(spark):
    got = _eval(spark, ["VFR", "MVFR", "IFR", "LIFR", "vfr", None], "string", L.flight_category_rank)
    assert got == [1, 2, 3, 4, 0, 0]


def test_forecast_penalty(spark):
    got = _eval(spark, [None, 0.399, 0.4, 0.599, 0.6, 0.799, 0.8], "double", L.forecast_penalty)
    assert got == [10, 20, 10, 10, 5, 5, 0]


def test_risk_level(spark):
    got = _eval(spark, [19, 20, 39, 40, 69, 70], "int", L.risk_level)
    assert got == ["LOW", "MODERATE", "MODERATE", "HIGH", "HIGH", "SEVERE"]


def test_visibility_parsers(spark):
    values = ["10+", "6+", "1/2", "15", "0.25", "P6", None]
    assert _eval(spark, values, "string", P.observed_visibility) == [10.0, None, None, 15.0, 0.25, None, None]
    assert _eval(spark, values, "string", P.forecast_visibility) == [10.0, 10.0, None, 15.0, 0.25, None, None]


def test_rounded_int(spark):
    assert _eval(spark, ["VRB", "7.6", "7.5", "270", None, "-2.5"], "string", P.rounded_int) == [
        None, 8, 8, 270, None, -3,
    ]


def test_round_half_away_uses_binary_value(spark):
    got = _eval(spark, [201 / 400, 0.0005, 2.675], "double", lambda c: L.round_half_away(c, 3))
    assert got == [0.502, 0.001, 2.675]


@pytest.mark.parametrize(
    "rank,wind,rate,score,level",
    [
        (3, 14, 1.0, 43, "HIGH"),  # IFR, 14 kt, perfect forecasts: 30 + 12.6 + 0 rounds to 43
        (4, 40, None, 82, "SEVERE"),
        (4, 40, 0.1, 84, "SEVERE"),  # the maximum
        (1, None, 0.9, 0, "LOW"),
        (2, 10, 0.5, 24, "MODERATE"),  # 12.5 + 9 + 2 = 23.5, half rounds up
    ],
)
def test_composite_risk(spark, rank, wind, rate, score, level):
    df = spark.createDataFrame([(rank, wind, rate)], "r int, w int, a double")
    c, w, p = L.conditions_score("r"), L.wind_score("w"), L.forecast_penalty("a")
    row = df.select(L.composite_risk(c, w, p).alias("s")).select("s", L.risk_level("s").alias("l")).first()
    expected = (5 * {1: 0, 2: 25, 3: 60, 4: 100}[rank] + 3 * min(100, 3 * (wind or 0))
                + 2 * (10 if rate is None else 0 if rate >= 0.8 else 5 if rate >= 0.6 else 10 if rate >= 0.4 else 20)
                + 5) // 10
    assert row.s == expected
    assert row.s == score and row.l == level
