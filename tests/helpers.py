"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "sensor_readings",
    "sensor_arrivals",
    "sensor_messages",
    "word_lines",
    "user_behavior",
    "app_marketing",
    "order_events",
    "receipts",
    "login_events",
    "switch_commands",
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(_value(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in pdf.astype(object).itertuples(index=False)), key=repr)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con.execute(sql).df()


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only got: {sorted(sa - sb, key=repr)[:5]}; only expected: {sorted(sb - sa, key=repr)[:5]}"
        )
