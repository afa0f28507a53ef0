"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["quotes", "specimens", "rating_lines", "district_counts", "replace_rules",
          "text_lines", "point_lines", "drop_lines"]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        # Materialized, so that NaN checks see the values and not Parquet statistics.
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_canon(float(x)) for x in v.toArray())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0.0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6g}"), ""))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v), ""))
        else:
            key.append((2, 0.0, str(v)))
    return key


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_canon(v) for v in r) for r in df.collect()]


def assert_same_rows(got_names, got, exp_names, exp, tol: float = 1e-9) -> None:
    assert list(got_names) == list(exp_names), (list(got_names), list(exp_names))
    got = sorted(got, key=_sort_key)
    exp = sorted([tuple(_canon(v) for v in r) for r in exp], key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"row differs: {g} vs {e}"


def assert_matches(got_df, sql: str, base_dir: str, tol: float = 1e-9) -> None:
    """The Spark DataFrame and the SQL give the same bag of rows (doubles compared with a tolerance)."""
    names, got = spark_rows(got_df)
    exp_names, exp = duck_rows(base_dir, sql)
    assert_same_rows(names, got, exp_names, exp, tol)
