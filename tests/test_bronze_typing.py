"""Bronze typing, validation and last-write-wins on rows built for the test."""

import datetime as dt

from aerowx.plans import bronze
from aerowx.sources import schemas

LANDED = dt.datetime(2025, 1, 1, 2)


def _row(**values):
    row = {f.name: None for f in schemas.METAR_REPORTS.fields}
    row.update(_meta=(LANDED, "metar", "noaa_awc"), batch_pos=0)
    row.update(values)
    return tuple(row.values())


def test_typing_and_validation(spark):
    t = "2025-01-01T01:00:00.000Z"
    rows = [
        _row(icaoId="QAAA", reportTime=t, wdir="VRB", visib="6+", wspd=12, rawOb="first",
             clouds=[("FEW", 800), ("OVC", 300)]),
        _row(icaoId="QAAA", reportTime=t, wdir="275", visib="10+", rawOb="later position", batch_pos=3,
             clouds=[("FEW", 800), ("OVC", 300)]),
        _row(icaoId="QAAB", reportTime=t, wdir="7.6", visib="15", clouds=[]),
        _row(icaoId=None, reportTime=t),
        _row(icaoId="QAAC", reportTime="yesterday"),
        _row(icaoId="QAAD", reportTime=""),
    ]
    df = spark.createDataFrame(rows, schemas.METAR_REPORTS)
    out = {r.station_id: r for r in bronze.bronze_observations(df).collect()}
    assert set(out) == {"QAAA", "QAAB"}
    a, b = out["QAAA"], out["QAAB"]
    assert a.raw_ob == "later position" and a.wind_dir_deg == 275 and a.visibility_miles == 10.0
    assert a.ceiling_ft == 800  # the first layer, whatever its cover
    assert b.wind_dir_deg == 8 and b.visibility_miles == 15.0 and b.ceiling_ft is None
    assert a.obs_time == dt.datetime(2025, 1, 1, 1) and a.ingested_at == LANDED
