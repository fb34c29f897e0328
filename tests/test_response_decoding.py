"""Decoding stored responses, on bodies built for the test."""

import datetime as dt
import json

from aerowx.plans import ingestion

AT = dt.datetime(2025, 1, 2, 3, 0, 0)


def test_bodies_decode_or_are_rejected_with_a_reason(spark):
    # made-up response bodies covering the forms a weather service returns
    bodies = [
        (1, "metar", '[{"icaoId":"QAAA","reportTime":"2025-01-01T00:00:00.000Z","temp":-0.0}, 3, null, '
                     '{"reportTime":"junk"}, {"icaoId":"QAAA","reportTime":"2025-01-01T00:00:00.000Z","temp":-0.0}]'),
        (2, "taf", '{"icaoId":"QAAB"}'),
        (3, "metar", "   "),
        (4, "metar", None),
        (5, "metar", "null"),
        (6, "metar", '[{"icaoId":"QAAC"'),
        (7, "taf", "[]"),
        (8, "taf", '[{"icaoId":"QAAD","issueTime":"2025-01-01T05:20:00.000Z"}]'),
    ]
    df = spark.createDataFrame(
        [(i, f, AT, "QAAA", 200, b) for i, f, b in bodies],
        "response_id long, feed string, requested_at timestamp, station_param string, http_status int, body string",
    )
    reasons = {r.response_id: r.reason for r in ingestion.rejected_responses(df).collect()}
    assert reasons == {2: "not_array", 3: "empty_body", 4: "null_body", 5: "not_array", 6: "not_json"}
    rows = sorted(ingestion.decode_responses(df).collect(), key=lambda r: (r.response_id, r.position))
    assert [(r.response_id, r.position) for r in rows] == [(1, 0), (1, 3), (1, 4), (8, 0)]
    assert [r.station_id for r in rows] == ["QAAA", "UNKNOWN", "QAAA", "QAAD"]
    assert rows[1].event_time == AT and rows[0].event_time == dt.datetime(2025, 1, 1)
    record = json.loads(rows[0].record)
    assert record["_meta"] == {"ingested_at": "2025-01-02T03:00:00.000Z", "data_type": "metar", "source": "noaa_awc"}
    assert str(record["temp"]) == "-0.0"
