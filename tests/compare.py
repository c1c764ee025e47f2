"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "site_records", "core_surveys", "carbon_surveys", "grain_samples", "isotope_samples",
    "habitat_polygons", "sediment_polygons", "stations", "station_readings", "ocean_grid", "covariate_cache",
)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return [_norm(x) for x in seq]
    if hasattr(v, "asDict"):
        return v
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def _close(u, v, rel, abs_) -> bool:
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, (list, tuple)) or isinstance(v, (list, tuple)):
        u, v = list(u), list(v)
        return len(u) == len(v) and all(_close(a, b, rel, abs_) for a, b in zip(u, v))
    if isinstance(u, bool) or isinstance(v, bool):
        return bool(u) == bool(v)
    if isinstance(u, (int, float)) and isinstance(v, (int, float)):
        return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_)
    return u == v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, str(v)[:200]) if isinstance(v, (list, tuple)) else (1, str(v)) for v in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both are equal as multisets (floats within tolerance), else a message."""
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(list(x), list(y), rel, abs_):
            return f"value differs: {str(x)[:600]} vs {str(y)[:600]}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
