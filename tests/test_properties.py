import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cobble.functions.rewrite import rewrite_lines, rule_dictionary
from cobble.functions.udf import apply_row_function_to, simple_ratio
from cobble.operators.stats import describe, sigma_band

ALPHABET = "xyz.ab é🙂"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rules=st.lists(st.tuples(st.text(ALPHABET, min_size=0, max_size=3), st.text(ALPHABET, max_size=3)),
                      max_size=6),
       texts=st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=8))
def test_rewrite_is_an_ordered_fold(spark, rules, texts):
    rows = [(i + 1, old, new) for i, (old, new) in enumerate(rules)]
    rules_df = spark.createDataFrame(rows, "pos int, old string, new string")
    dictionary, _ = rule_dictionary(rules_df)
    kept = {}
    for pos, old, new in rows:
        if old:
            kept[old] = (pos, new)
    ordered = sorted((pos, old, new) for old, (pos, new) in kept.items())
    lines = spark.createDataFrame([("d", i, t) for i, t in enumerate(texts)], "doc_name string, line_no bigint, value string")
    got = {r["line_no"]: r["value"] for r in rewrite_lines(lines, dictionary).collect()}
    for i, t in enumerate(texts):
        for _, old, new in ordered:
            t = t.replace(old, new)
        assert got[i] == t


@SLOW
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=2, max_size=40))
def test_statistics_agree_with_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = describe(df, ["x"], population=True).first()
    arr = np.array(values)
    assert row["n"] == len(values)
    assert math.isclose(row["mean"], arr.mean(), rel_tol=1e-9, abs_tol=1e-6)
    assert math.isclose(row["stddev"], arr.std(ddof=1), rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(row["stddev_pop"], arr.std(), rel_tol=1e-6, abs_tol=1e-6)
    kept = sorted(r["x"] for r in sigma_band(df, ["x"]).collect())
    lo, hi = arr.mean() - arr.std(), arr.mean() + arr.std()
    expected = sorted(v for v in values if lo < v < hi)
    # Values within rounding distance of a bound may fall either way.
    assert abs(len(kept) - len(expected)) <= sum(1 for v in values if min(abs(v - lo), abs(v - hi)) < 1e-6)


def test_row_function_declared_types(spark):
    df = spark.createDataFrame([(3.1, 4.1), (None, 1.0), (1.0, 0.0), (float("nan"), 2.0)], "a double, b double")
    got = [r["r"] for r in apply_row_function_to(df, simple_ratio, ["a", "b"], "double", "r").collect()]
    assert got == [0.75, None, None, None]
    df = spark.createDataFrame([(3.0,), (None,)], "a double")
    as_int = apply_row_function_to(df, lambda a: None if a is None else a + 2.0, ["a"], "int", "r")
    assert [r["r"] for r in as_int.collect()] == [5, None]
