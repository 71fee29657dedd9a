"""Helpers that run expected-result SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("gps_pings", "landing_files", "truck_details", "truck_loads")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in rec)
           for rec in pdf[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_pdf(df) -> pd.DataFrame:
    return pd.DataFrame([list(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same(df, expected: pd.DataFrame, label: str = "") -> None:
    cols = list(df.columns)
    assert sorted(cols) == sorted(expected.columns), (label, cols, list(expected.columns))
    expected = expected.copy()
    for name, dtype in df.dtypes:
        if dtype in ("bigint", "int", "smallint", "tinyint", "double", "float"):
            cast = int if dtype not in ("double", "float") else float
            expected[name] = pd.Series([None if (x is None or x is pd.NA or x is pd.NaT
                                                 or (isinstance(x, float) and math.isnan(x))) else cast(x)
                                        for x in expected[name].astype(object)],
                                       index=expected.index, dtype=object)
        if dtype == "date":
            expected[name] = pd.Series([None if (x is None or x is pd.NaT or (isinstance(x, float) and math.isnan(x)))
                                        else pd.Timestamp(x).date() for x in expected[name].astype(object)],
                                       index=expected.index, dtype=object)
    got = rows_of(spark_pdf(df), cols)
    want = rows_of(expected, cols)
    problems = _diff(got, want)
    if problems:
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n{problems}")


def _split(row):
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def _diff(got, want) -> str:
    """Multiset difference with float tolerance; empty string when equal."""
    from collections import defaultdict
    g, w = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        g[k].append(f)
    for r in want:
        k, f = _split(r)
        w[k].append(f)
    bad = []
    for k in set(g) | set(w):
        a, b = sorted(g.get(k, [])), sorted(w.get(k, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((k, a[:3], b[:3]))
    if not bad:
        return ""
    return "\n".join(f"key={k} got={a} want={b}" for k, a, b in bad[:6])
