import os

from pyspark.sql import functions as F

from cobble.functions.columns import parse_long
from cobble.operators.lookup import lookup


def _write_landed(spark, base, prefix, target):
    """Write the landed lines of ``prefix`` back out as real text files, one per source file."""
    lines = spark.read.parquet(f"{base}/drop_lines.parquet").where(F.col("file_name").startswith(prefix)).collect()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["value"])
    os.makedirs(target, exist_ok=True)
    for i, (name, values) in enumerate(sorted(by_file.items())):
        with open(f"{target}/{os.path.basename(name)}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(values) + "\n")
    return by_file


def test_lookup_keeps_last_value_and_all_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "k string")
    pairs = spark.createDataFrame([(1, "a", "A1"), (2, "b", "B"), (3, "a", "A3")], "pos int, k string, v string")
    got = {r["k"]: r["v"] for r in lookup(df, pairs, "k", order="pos").collect()}
    assert got == {"a": "A3", "b": "B", "z": None, None: None}


def test_integers_of_any_length_that_fit(spark):
    values = {"1000000000000000001": 10**18 + 1, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-007": -7, "+3": 3, "1e3": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_long("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == values
