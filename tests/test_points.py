import re

from cobble.plans import points as P
from cobble.sources.points import parse_points_of, rejected_points_of

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _brute(value):
    s = value.strip(" ")
    tokens = re.split(" +", s) if s else []
    if len(tokens) == 3 and all(DECIMAL.match(t) for t in tokens):
        return [float(t) for t in tokens]
    return None


def test_parse_equals_brute_force(spark, odd):
    raw = spark.read.parquet(f"{odd}/point_lines.parquet").collect()
    expected = sorted((r["file_name"], r["line_no"], _brute(r["value"])) for r in raw if _brute(r["value"]))
    got = sorted((r["file_name"], r["line_no"], list(r["features"])) for r in P.parse_point_lines(spark, odd).collect())
    assert got == expected
    assert P.rejected_point_lines(spark, odd).count() == len(raw) - len(expected)


def test_fail_mode_raises(spark):
    import pytest
    df = spark.createDataFrame([("f", 1, "1 2 3"), ("f", 2, "1 x 3")], "file_name string, line_no bigint, value string")
    assert parse_points_of(df).count() == 1
    assert [r["line_no"] for r in rejected_points_of(df).collect()] == [2]
    with pytest.raises(Exception):
        parse_points_of(df, on_error="fail").collect()


def test_cost_for_centers_equals_brute_force(spark, odd):
    centers = [(0.0, 0.0, 0.0), (9.0, 9.0, 9.0), (100.0, 100.0, 100.0)]
    pts = [list(r["features"]) for r in P.parse_point_lines(spark, odd).collect()]
    n = [0] * 3
    cost = [0.0] * 3
    for p in pts:
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers]
        k = min(range(3), key=lambda i: (d[i], i))
        n[k] += 1
        cost[k] += d[k]
    got = P.cost_for_centers(P.parse_point_lines(spark, odd), centers).orderBy("center").collect()
    assert [r["n_points"] for r in got] == n
    assert all(abs(r["cost"] - c) <= 1e-6 * max(1.0, c) for r, c in zip(got, cost))
    assert got[2]["n_points"] == 0 and got[2]["cost"] == 0.0
