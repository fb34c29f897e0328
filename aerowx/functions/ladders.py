"""Category ladders, scores and exact rounding.

In every ladder the first matching rung wins. Scores that weight integer
parts use integer arithmetic so halves round exactly as decimals would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flight categories, best to worst, with their rank (anything else ranks 0).
FLIGHT_CATEGORY_RANKS = {"VFR": 1, "MVFR": 2, "IFR": 3, "LIFR": 4}
FLIGHT_CATEGORIES = tuple(FLIGHT_CATEGORY_RANKS)
LOW_CATEGORIES = ("IFR", "LIFR")

# Hazard thresholds: visibility below 3 miles; sustained wind from 25 kt or
# gusts from 35 kt.
LOW_VISIBILITY_MILES = 3.0
HIGH_WIND_KT = 25
HIGH_GUST_KT = 35


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Scales by 10^places first and rounds the product, so the binary value
    decides (201/400 to 3 places is 0.502, not 0.503).
    """
    scale = float(10**places)
    return F.round(_c(col) * F.lit(scale)) / F.lit(scale)


def wind_category(speed: Column | str) -> Column:
    """Sustained wind speed (kt) to a label; gusts are ignored."""
    s = _c(speed)
    return (
        F.when(s.isNull(), "UNKNOWN")
        .when(s == 0, "CALM")
        .when(s <= 10, "LIGHT")
        .when(s <= 20, "MODERATE")
        .when(s <= 33, "STRONG")
        .otherwise("GALE")
    )


def visibility_category(miles: Column | str) -> Column:
    v = _c(miles)
    return (
        F.when(v.isNull(), "UNKNOWN")
        .when(v >= 7, "CLEAR")
        .when(v >= 5, "GOOD")
        .when(v >= 3, "MODERATE")
        .when(v >= 1, "POOR")
        .otherwise("VERY_POOR")
    )


def ceiling_category(feet: Column | str) -> Column:
    c = _c(feet)
    return (
        F.when(c.isNull(), "UNKNOWN")
        .when(c >= 3000, "HIGH")
        .when(c >= 1000, "SCATTERED")
        .when(c >= 500, "BROKEN")
        .when(c >= 200, "LOW")
        .otherwise("VERY_LOW")
    )


def flight_category_rank(category: Column | str) -> Column:
    """VFR 1, MVFR 2, IFR 3, LIFR 4; anything else, NULL included, 0."""
    c = _c(category)
    expr = F.when(c == "VFR", 1)
    for name, rank in list(FLIGHT_CATEGORY_RANKS.items())[1:]:
        expr = expr.when(c == name, rank)
    return expr.otherwise(0).cast("int")


def max_wind(gust: Column | str, speed: Column | str) -> Column:
    """Gust when reported, else sustained speed (not the greater of both)."""
    return F.coalesce(_c(gust), _c(speed))


def conditions_score(rank: Column | str) -> Column:
    r = _c(rank)
    return (
        F.when(r == 1, 0).when(r == 2, 25).when(r == 3, 60).when(r == 4, 100).otherwise(0)
    ).cast("int")


def wind_score(max_wind_kt: Column | str) -> Column:
    """Three points per knot, NULL as calm, capped at 100 (from 34 kt)."""
    return F.least(F.lit(100), F.coalesce(_c(max_wind_kt), F.lit(0)) * 3).cast("int")


def forecast_penalty(rate: Column | str) -> Column:
    """Penalty for an unreliable forecast record, from the rounded hit rate."""
    r = _c(rate)
    return (
        F.when(r.isNull(), 10)
        .when(r >= 0.8, 0)
        .when(r >= 0.6, 5)
        .when(r >= 0.4, 10)
        .otherwise(20)
    ).cast("int")


def composite_risk(conditions: Column | str, wind: Column | str, penalty: Column | str) -> Column:
    """0.5 conditions + 0.3 wind + 0.2 penalty, halves rounded up, exactly.

    Done in integers: (5c + 3w + 2p + 5) div 10 on non-negative parts.
    """
    total = _c(conditions) * 5 + _c(wind) * 3 + _c(penalty) * 2 + 5
    return F.floor(total / F.lit(10)).cast("int")


def risk_level(score: Column | str) -> Column:
    s = _c(score)
    return (
        F.when(s < 20, "LOW").when(s < 40, "MODERATE").when(s < 70, "HIGH").otherwise("SEVERE")
    )


def ladder_score(label: Column | str, labels: tuple[str, ...], scores: tuple[int, ...]) -> Column:
    """Map a category label to a score; unlisted labels score 0."""
    c = _c(label)
    expr = None
    for name, score in zip(labels, scores, strict=True):
        expr = F.when(c == name, score) if expr is None else expr.when(c == name, score)
    return expr.otherwise(0).cast("int")


def visibility_score(miles: Column | str) -> Column:
    """Visibility ladder scored 0, 25, 50, 75, 100 from CLEAR down; UNKNOWN 0."""
    return ladder_score(
        visibility_category(miles),
        ("CLEAR", "GOOD", "MODERATE", "POOR", "VERY_POOR"),
        (0, 25, 50, 75, 100),
    )


def ceiling_score(feet: Column | str) -> Column:
    """Ceiling ladder scored 0, 25, 50, 75, 100 from HIGH down; UNKNOWN 0."""
    return ladder_score(
        ceiling_category(feet),
        ("HIGH", "SCATTERED", "BROKEN", "LOW", "VERY_LOW"),
        (0, 25, 50, 75, 100),
    )


def is_low_visibility(miles: Column | str) -> Column:
    """Visibility under 3 miles; NULL counts as not low."""
    return F.coalesce(_c(miles) < LOW_VISIBILITY_MILES, F.lit(False))


def is_high_wind(speed: Column | str, gust: Column | str) -> Column:
    """Speed from 25 kt or gust from 35 kt; a NULL side counts as false."""
    return F.coalesce(_c(speed) >= HIGH_WIND_KT, F.lit(False)) | F.coalesce(
        _c(gust) >= HIGH_GUST_KT, F.lit(False)
    )


def is_low_category(category: Column | str) -> Column:
    """Flight category exactly IFR or LIFR (case-sensitive); NULL is false."""
    return F.coalesce(_c(category).isin(*LOW_CATEGORIES), F.lit(False))
