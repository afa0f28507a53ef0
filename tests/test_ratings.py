import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cobble.plans import ratings as R
from cobble.sources.ratings import parse_rating_lines_of, quarantine_rating_lines_of
from tests.oracle import assert_matches, duck_rows

NAMES = ["parse_rating_lines", "quarantine_rating_lines", "rating_file_quality", "ratings_profile",
         "rating_value_histogram", "item_rating_summary", "user_activity_profile", "top_items_by_count",
         "latest_rating_per_pair", "redelivered_rating_lines"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_jobs_match_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_matches(getattr(R, name)(spark, base), getattr(R, name.upper() + "_SQL"), base)


def test_parser_edge_cases(spark):
    # Made-up raw lines covering each rule.
    lines = [
        ("f", 1, "7\t3\t4\t1500000000"),
        ("f", 2, "7\t3\t4\t1500000000\r"),
        ("f", 3, "   "),
        ("f", 4, "7\t3"),
        ("f", 5, "u7\t3\t4"),
        ("f", 6, "7\t3000000000\t4"),
        ("f", 7, "7\t3\tfour"),
        ("f", 8, "7\t3\t 3.5 \tx\tweb"),
        ("f", 9, "007\t3\t4,5"),
        ("f", 10, "\r"),
        ("f", 11, "0\t3\t4"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    ok = {r["line_no"]: r for r in parse_rating_lines_of(df).collect()}
    bad = {r["line_no"]: r["reason"] for r in quarantine_rating_lines_of(df).collect()}
    assert sorted(ok) == [1, 2, 8]
    assert ok[8]["rating"] == 3.5 and ok[8]["rated_at"] is None
    assert ok[1]["rated_at"] == ok[2]["rated_at"] is not None
    assert bad == {3: "empty", 4: "too_few_fields", 5: "bad_user", 6: "bad_item", 7: "bad_rating",
                   9: "bad_rating", 10: "empty", 11: "bad_user"}


def test_parse_and_quarantine_partition_the_lines(spark, odd):
    raw = R.rating_lines(spark, odd).select("file_name", "line_no")
    ok = R.parse_rating_lines(spark, odd).select("file_name", "line_no")
    bad = R.quarantine_rating_lines(spark, odd).select("file_name", "line_no")
    assert ok.unionAll(bad).exceptAll(raw).count() == 0
    assert raw.exceptAll(ok.unionAll(bad)).count() == 0


def _exact(base):
    return {r[0]: r[1] for r in duck_rows(base, R.PARSED_RATINGS_CTE +
                                          "SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY 1")[1]}


def test_approx_distinct_raters_within_bounds(spark, odd):
    exact = _exact(odd)
    est = {r["item_id"]: r["est_users"] for r in R.approx_distinct_raters_per_item(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] + 1 for k in exact)


def test_approx_profile_within_five_percent(spark, odd):
    exact = R.ratings_profile(spark, odd).first()
    est = R.approx_ratings_profile(spark, odd).first()
    assert est["n_ratings"] == exact["n_ratings"]
    assert abs(est["est_users"] - exact["n_users"]) <= 0.05 * exact["n_users"]
    assert abs(est["est_items"] - exact["n_items"]) <= 0.05 * exact["n_items"]


def test_heavy_items_bounds(spark, odd):
    ratings = R.parsed_ratings(spark, odd)
    counts = {r["item_id"]: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    n = sum(counts.values())
    got = {r["item_id"]: r["est_count"] for r in R.approx_heavy_items(spark, odd).collect()}
    assert got and {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n and abs(counts[i] - e) <= 0.001 * n for i, e in got.items())


def test_latest_rating_ignores_read_order(spark):
    import datetime as dt
    rows = [("b", 1, 5, 9, 1.0, dt.datetime(2020, 1, 2)), ("a", 1, 5, 9, 2.0, dt.datetime(2021, 1, 2)),
            ("c", 1, 5, 9, 3.0, None), ("a", 2, 5, 9, 4.0, dt.datetime(2021, 1, 2))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, user_id int, item_id int, rating double, "
                                     "rated_at timestamp")
    got = R.latest_per_pair_of(df.repartition(3)).first()
    assert got["rating"] == 4.0 and got["n_lines"] == 4


def test_any_integer_time_that_a_timestamp_holds_is_kept(spark):
    times = {"0001500000000": 1500000000, "-5": -5, "300000000000": 300000000000, "9223372036854": 9223372036854,
             "9223372036855": None, "-9223372036854": -9223372036854, f"{-2**63}": None, f"{2**63 - 1}": None, "1" * 30: None, "1.5": None, "": None}
    lines = spark.createDataFrame([("f", i, f"1\t2\t3\t{t}") for i, t in enumerate(times)], "file_name string, line_no bigint, value string")
    got = parse_rating_lines_of(lines).selectExpr("line_no", "unix_seconds(rated_at) AS s").collect()
    assert {r.line_no: r.s for r in got} == dict(enumerate(times.values()))


def test_trailing_profile_from_summaries_of_several_loads(spark, odd, workdir):
    ratings = R.parsed_ratings(spark, odd)
    late = F.xxhash64("file_name") % 2 == 0
    assert R.keep_day_summaries(spark, ratings.where(late), workdir) + R.keep_day_summaries(spark, ratings, workdir) == ratings.select("file_name").distinct().count()
    assert R.keep_day_summaries(spark, ratings, workdir) == 0
    days = R.read_day_summaries(spark, workdir)
    rows = ratings.where("rated_at IS NOT NULL").selectExpr("to_date(rated_at) AS day", "user_id", "item_id").toPandas()
    rows["day"] = pd.to_datetime(rows["day"])
    found = {(pd.Timestamp(r.day), r.period_days): r for r in R.trailing_profile(days).collect()}
    assert set(found) == {(day, n) for day in rows["day"] for n in (1, 7, 30)}

    def check(got, part):
        assert got.n_ratings == len(part)
        for estimate, exact in ((got.est_users, part["user_id"].nunique()), (got.est_items, part["item_id"].nunique())):
            assert abs(estimate - exact) <= 0.05 * exact + 1

    for day, n in random.Random(1).sample(sorted(found), 60):
        check(found[day, n], rows[(rows["day"] <= day) & (rows["day"] > day - pd.Timedelta(days=n))])
    first, last = sorted(rows["day"].unique())[len(rows["day"].unique()) // 3], rows["day"].max()
    check(R.ratings_between(days, first.date(), last.date()).first(), rows[rows["day"].between(first, last)])


def test_items_with_few_raters_are_counted_exactly(spark, tmp_path):
    value = F.concat_ws("\t", F.col("id") + 1, F.col("id") % 200 + 1, F.lit("3"))
    spark.range(20_000).select(F.lit("a").alias("file_name"), F.col("id").alias("line_no"), value.alias("value")).write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert {r["est_users"] for r in R.approx_distinct_raters_per_item(spark, str(tmp_path)).collect()} == {100}
