"""Period sequencing and typing on a bulletin built for the test."""

import datetime as dt

from aerowx.plans import bronze, silver
from aerowx.sources import schemas


def test_sequence_orders_by_start_nulls_last_ties_by_position(spark):
    row = {f.name: None for f in schemas.TAF_BULLETINS.fields}
    row.update(
        icaoId="QAAA",
        issueTime="2025-01-01T05:20:00.000Z",
        fcsts='[{"timeFrom":300,"timeTo":400,"wspd":7.6,"visib":"6+"},'
        '{"timeFrom":null,"timeTo":500,"wdir":"VRB"},'
        '{"timeFrom":100,"timeTo":200,"visib":"0.5"},'
        '{"timeFrom":300,"timeTo":350,"visib":3}]',
        _meta=(dt.datetime(2025, 1, 1, 6), "taf", "noaa_awc"),
        batch_pos=0,
    )
    taf = spark.createDataFrame([tuple(row.values())], schemas.TAF_BULLETINS)
    airports = spark.createDataFrame([], schemas.AIRPORT_DIRECTORY)
    rows = silver.forecast_periods(bronze.surviving_bulletins(taf), airports).orderBy("period_sequence").collect()
    assert [r.taf_period_id for r in rows] == [f"QAAA_20250101T052000_p0{i}" for i in range(1, 5)]
    assert [r.period_valid_from and r.period_valid_from.timestamp() for r in rows][:3] == [100, 300, 300]
    assert rows[3].period_valid_from is None and rows[3].forecast_wind_dir_deg is None
    # ties keep array order: the 300-400 period came before the 300-350 one
    assert rows[1].forecast_wind_speed_kt == 8 and rows[1].forecast_visibility_miles == 10.0
    assert rows[2].forecast_visibility_raw == "3" and rows[2].forecast_visibility_miles == 3.0
    assert rows[0].forecast_visibility_miles == 0.5
