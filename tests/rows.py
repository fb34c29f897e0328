"""Landed rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from aerowx.sources import schemas


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def epoch(text: str) -> int:
    return int(at(text).replace(tzinfo=dt.UTC).timestamp())


def _frame(spark, rows, schema, feed):
    full = []
    for row in rows:
        landed, pos = row.pop("landed"), row.pop("pos", 0)
        own = {f.name: None for f in schema.fields} | row
        own |= {"_meta": (at(landed), feed, "noaa_awc"), "batch_pos": pos}
        full.append(tuple(own[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def reports(spark, *rows):
    """Observation rows; each needs icaoId, reportTime and ``landed``."""
    return _frame(spark, [{"rawOb": "made up", "fltCat": "VFR", **r} for r in rows], schemas.METAR_REPORTS, "metar")


def bulletins(spark, *rows):
    """Bulletin rows; ``periods`` is a list of period objects."""
    full = []
    for r in rows:
        r = dict(r)
        full.append({"rawTAF": "made up", "fcsts": json.dumps(r.pop("periods")), **r})
    return _frame(spark, full, schemas.TAF_BULLETINS, "taf")


def airports(spark, *codes):
    rows = [(c, None, f"{c} Field", "Town", "TS", "US", 40.0, -80.0, 100, "UTC", None) for c in codes]
    return spark.createDataFrame(rows, schemas.AIRPORT_DIRECTORY)
