"""One observation and one forecast through every layer, checked against
values worked out by hand."""

from aerowx.plans import bronze, gold, quality, silver
from tests.rows import airports, at, bulletins, epoch, reports


def test_worked_example(spark):
    metar = reports(
        spark,
        dict(icaoId="QWZZ", reportTime="2031-07-04T05:30:00.000Z", temp=18.4, dewp=12.9, wdir="110", wspd=23, wgst=36,
             visib="4", fltCat="MVFR", clouds=[("BKN", 1800)], landed="2031-07-04T06:02:11"),
    )
    taf = bulletins(
        spark,
        dict(icaoId="QWZZ", issueTime="2031-07-03T22:40:00.000Z", landed="2031-07-03T23:01:00", periods=[
            {"timeFrom": epoch("2031-07-04T00:00"), "timeTo": epoch("2031-07-04T12:00"), "wdir": 100, "wspd": 15, "visib": 2.5}
        ]),
    )
    directory = airports(spark, "QWZZ")
    enriched = silver.enriched_observations(bronze.bronze_observations(metar), directory)
    o = enriched.first()
    assert o.metar_id == "QWZZ_20310704T053000"
    assert round(o.temp_dewpoint_spread_c, 6) == 5.5 and o.max_wind_kt == 36
    assert (o.wind_category, o.visibility_category, o.ceiling_category) == ("STRONG", "MODERATE", "SCATTERED")
    assert o.flt_cat_rank == 2

    periods = silver.forecast_periods(bronze.surviving_bulletins(taf), directory)
    p = periods.first()
    assert p.taf_period_id == "QWZZ_20310703T224000_p01"
    assert (p.period_valid_from, p.period_valid_to) == (at("2031-07-04T00:00"), at("2031-07-04T12:00"))
    assert p.forecast_visibility_miles == 2.5

    pairs = silver.forecast_actuals(periods, enriched)
    (pair,) = pairs.collect()
    assert (pair.wind_speed_error_kt, pair.wind_speed_accurate) == (8, 0)
    assert (pair.visibility_error_miles, pair.visibility_accurate) == (1.5, 0)
    assert pair.forecast_lead_hours == 2

    acc = gold.accuracy_by_station(pairs).first()
    assert (acc.total_verifications, acc.wind_verifications, acc.visibility_verifications) == (1, 1, 1)
    assert (acc.wind_accuracy_rate, acc.avg_wind_error_kt, acc.wind_accuracy_0_6h) == (0.0, 8.0, 0.0)
    assert acc.wind_accuracy_7_12h is None and acc.wind_accuracy_12h_plus is None

    # 0.5 x 25 + 0.3 x 100 + 0.2 x 20 = 46.5, halves up
    risk = gold.airport_risk(gold.latest_conditions(enriched), gold.accuracy_by_station(pairs)).first()
    assert (risk.conditions_score, risk.wind_score, risk.forecast_penalty) == (25, 100, 20)
    assert risk.composite_risk_score == 47 and risk.risk_level == "HIGH"

    report = quality.check_report(
        {
            "bronze_observations": bronze.bronze_observations(metar),
            "bronze_forecasts": bronze.bronze_forecasts(taf),
            "enriched_observations": enriched,
            "forecast_periods": periods,
            "forecast_actuals": pairs,
        }
    )
    assert report.count() == 31 and report.where("not passed").count() == 0
