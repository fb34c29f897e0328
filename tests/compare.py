"""Compare a Spark result with a DuckDB cross-check statement."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = ("metar_reports", "taf_bulletins", "airport_directory", "feed_responses", "departures")


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables (``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.toPandas())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


def _parse_json_columns(cols, rows, json_columns):
    idx = [cols.index(c) for c in json_columns]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i], parse_int=float), sort_keys=True)
        out.append(tuple(r))
    return out


def assert_same(spark_df, con, sql: str, ordered: bool = False, json_columns=()) -> int:
    """Spark result equals the statement's rows (as multisets unless ``ordered``).

    ``json_columns`` hold JSON text and are compared as parsed JSON.
    Returns the number of rows compared.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if json_columns:
        s_rows = _parse_json_columns(s_cols, s_rows, json_columns)
        d_rows = _parse_json_columns(d_cols, d_rows, json_columns)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duck {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if a != b:
            diffs = [
                (c, x, y) for c, x, y in zip(s_cols, a, b) if x != y
            ]
            raise AssertionError(f"row {i} differs: {diffs}\n spark {a}\n duck  {b}")
    return len(s_rows)
