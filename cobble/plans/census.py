"""Census counts of two years: per-district change, statistics, top growth and the total check.

The census table is small and fixed, but the jobs are written like every
other: one scan, one aggregation, statistics joined in-plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k
from ..operators.stats import with_stats
from ..tables import read_table

# Name of the row that holds every column's total over all districts.
TOTAL_ROW = "合計"
COUNT_COLUMNS = ["house_100", "people_100", "house_107", "people_107"]


def census_change_of(counts: DataFrame, total_row: str = TOTAL_ROW) -> DataFrame:
    """Per district (total row left out): later minus earlier households and people, as bigint (NULL beyond it)."""
    districts = counts.where(F.col("city") != total_row)
    return districts.select(
        "city",
        *[F.try_subtract(F.col(f"{c}_107").cast("bigint"), F.col(f"{c}_100").cast("bigint")).alias(f"{c}_change") for c in ("house", "people")])


def census_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in households and people per district between the two census years."""
    return census_change_of(read_table(spark, base_dir, "district_counts"))


def write_census_change(spark: SparkSession, base_dir: str, out_path: str) -> None:
    census_change(spark, base_dir).write.mode("overwrite").parquet(out_path)


CENSUS_CHANGE_SQL = """
SELECT city, house_107 - house_100 AS house_change, people_107 - people_100 AS people_change
FROM district_counts WHERE city <> '合計'
"""


def census_change_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of both district changes."""
    ch = census_change(spark, base_dir)
    aggs = []
    for c in ["house_change", "people_change"]:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    wide = ch.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("n"), F.col(f"{c}_mean").alias("mean"),
                     F.col(f"{c}_sd").alias("stddev"), F.col(f"{c}_min").alias("min"), F.col(f"{c}_max").alias("max"))
            for c in ["house_change", "people_change"]]
    return wide.select(F.inline(F.array(*rows)))


CENSUS_CHANGE_STATS_SQL = "WITH ch AS (" + CENSUS_CHANGE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM ch" for c in ["house_change", "people_change"])


def census_top_growth(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` districts with the largest population growth among those above the mean change."""
    ch = census_change(spark, base_dir).where(F.col("people_change").isNotNull())
    above = with_stats(ch, [F.avg("people_change").alias("_mean")]).where(F.col("people_change") > F.col("_mean"))
    ranked = top_k(above, [F.col("people_change").desc(), F.col("city").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "city", "people_change")


CENSUS_TOP_GROWTH_SQL = "WITH ch AS (" + CENSUS_CHANGE_SQL + """),
ok AS (SELECT * FROM ch WHERE people_change IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, city, people_change FROM (
  SELECT city, people_change, row_number() OVER (ORDER BY people_change DESC, city COLLATE "C") AS rank
  FROM ok WHERE people_change > (SELECT avg(people_change) FROM ok)) t
WHERE rank <= 10
"""


def census_total_check(spark: SparkSession, base_dir: str, total_row: str = TOTAL_ROW) -> DataFrame:
    """Per count column: the total row's value, the sum of the districts, their NULL count and a match flag."""
    counts = read_table(spark, base_dir, "district_counts")
    is_total = F.col("city") == total_row
    aggs = []
    for c in COUNT_COLUMNS:
        aggs += [F.max(F.when(is_total, F.col(c))).alias(f"{c}_total"),
                 F.sum(F.when(~is_total, F.col(c))).alias(f"{c}_sum"),
                 F.count_if(~is_total & F.col(c).isNull()).alias(f"{c}_nulls")]
    wide = counts.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_total").cast("bigint").alias("total_row"),
                     F.col(f"{c}_sum").cast("bigint").alias("district_sum"), F.col(f"{c}_nulls").alias("n_null"),
                     F.coalesce(F.col(f"{c}_total") == F.col(f"{c}_sum"), F.lit(False)).alias("matches"))
            for c in COUNT_COLUMNS]
    return wide.select(F.inline(F.array(*rows)))


CENSUS_TOTAL_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST(max({c}) FILTER (WHERE city = '合計') AS BIGINT) AS total_row,
       CAST(sum({c}) FILTER (WHERE city <> '合計') AS BIGINT) AS district_sum,
       CAST(count(*) FILTER (WHERE city <> '合計' AND {c} IS NULL) AS BIGINT) AS n_null,
       coalesce(max({c}) FILTER (WHERE city = '合計') = sum({c}) FILTER (WHERE city <> '合計'), false) AS matches
FROM district_counts""" for c in COUNT_COLUMNS)
