import pytest
from pyspark.sql import functions as F

from cobble.operators.grid import scatter_grid
from cobble.operators.ranking import dense_index, top_k
from cobble.operators.stats import describe, extreme_rows, sigma_band, with_stats


def _values(spark, xs):
    return spark.createDataFrame([(i, float(x) if x is not None else None) for i, x in enumerate(xs)],
                                 "id int, x double")


def test_population_sigma_band(spark):
    df = _values(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    assert sorted(r["x"] for r in sigma_band(df, ["x"]).collect()) == [4, 4, 4, 5, 5]


def test_constant_column_keeps_nothing(spark):
    assert sigma_band(_values(spark, [3, 3, 3]), ["x"]).count() == 0


def test_extremes_keep_ties_and_relative_top_k(spark):
    df = _values(spark, [1, 1, 4, 5, 9])
    ext = sorted((r["kind"], r["x"]) for r in extreme_rows(df, "x").collect())
    assert ext == [("max", 9.0), ("min", 1.0), ("min", 1.0)]
    above = with_stats(df, [F.avg("x").alias("mean")]).where(F.col("x") > F.col("mean"))
    assert [r["x"] for r in top_k(above, [F.col("x").desc(), F.col("id")], 1).collect()] == [9.0]
    assert [r["x"] for r in top_k(above, [F.col("x").asc(), F.col("id")], 1).collect()] == [5.0]


def test_describe_single_value(spark):
    row = describe(_values(spark, [7, None]), ["x"]).first()
    assert row["n"] == 1 and row["mean"] == 7.0 and row["stddev"] is None


def test_grid_edges(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (5.0, 5.0), (None, 1.0)], "x double, y double")
    cells = {(r["bx"], r["by"]): r["n"] for r in scatter_grid(df, "x", "y", 20).collect()}
    assert cells == {(1, 1): 1, (20, 1): 1, (11, 1): 1}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_index_is_a_permutation(spark, parts):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("s"))
    idx = dense_index(df.repartition(parts), [F.col("n").desc(), F.col("s").asc()], "i").collect()
    ordered = sorted(idx, key=lambda r: (-r["n"], r["s"]))
    assert [r["i"] for r in ordered] == list(range(500))


def test_dense_index_over_many_ranges(spark):
    """20,000 wide rows in ranges that Spark may not merge."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), F.lit(200)).alias("text"), "id").repartition(7)
        found = dense_index(rows, [F.col("key").desc()], "place").select("key", "place").toPandas().sort_values("place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found["place"].tolist() == list(range(20_000)) and found["key"].is_monotonic_decreasing
