"""Rating reports over the parsed rating lines.

Ratings are heavy-tailed: one item holds about a tenth of all lines and one
user is a bulk rater.  Every per-item or per-user report is an aggregation
that Spark combines on the map side before the shuffle, and distinct counts
are planned as a first aggregation on (key, other id) that spreads a hot key
over many tasks; no report gathers the rows of one key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k
from ..session import scratch_path
from ..sources.ratings import (file_quality_of, parse_rating_lines_of, quarantine_rating_lines_of,
                               without_trailing_cr)
from ..sources.sinks import read_appended, summarize_new_files
from ..storage import saved
from ..tables import read_table


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def parsed_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating lines as typed rows, repeated deliveries included."""
    return parse_rating_lines_of(rating_lines(spark, base_dir))


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings (user, item, rating, time) of every valid raw line."""
    return parsed_ratings(spark, base_dir)


# The parser's checks, written in SQL; the reports below build on it.
PARSED_RATINGS_CTE = r"""
WITH b AS (SELECT file_name, line_no, value,
                  regexp_replace(value, '\r$', '') AS body FROM rating_lines),
p AS (SELECT *, string_split(body, chr(9)) AS parts FROM b),
f AS (SELECT *, trim(parts[1], ' ') AS f1, trim(parts[2], ' ') AS f2, trim(parts[3], ' ') AS f3,
             trim(parts[4], ' ') AS f4, len(parts) AS nf FROM p),
c AS (SELECT *,
        CASE WHEN trim(body, ' ') = '' THEN 'empty'
             WHEN nf < 3 THEN 'too_few_fields'
             WHEN NOT regexp_full_match(f1, '[0-9]+') OR TRY_CAST(f1 AS HUGEINT) NOT BETWEEN 1 AND 2147483647 THEN 'bad_user'
             WHEN NOT regexp_full_match(f2, '[0-9]+') OR TRY_CAST(f2 AS HUGEINT) NOT BETWEEN 1 AND 2147483647 THEN 'bad_item'
             WHEN NOT regexp_full_match(f3, '[0-9]+(\.[0-9]+)?') THEN 'bad_rating' END AS reason
      FROM f),
ratings AS (SELECT file_name, line_no, CAST(f1 AS INTEGER) AS user_id, CAST(f2 AS INTEGER) AS item_id,
                   CAST(f3 AS DOUBLE) AS rating,
                   CASE WHEN regexp_full_match(f4, '-?[0-9]+') AND TRY_CAST(f4 AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
                        THEN timezone('UTC', to_timestamp(TRY_CAST(f4 AS BIGINT))) END AS rated_at
            FROM c WHERE reason IS NULL)
"""

PARSE_RATING_LINES_SQL = PARSED_RATINGS_CTE + "SELECT * FROM ratings"


def quarantine_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected raw rating line with the first reason it fails."""
    return quarantine_rating_lines_of(rating_lines(spark, base_dir))


QUARANTINE_RATING_LINES_SQL = PARSED_RATINGS_CTE + "SELECT file_name, line_no, value, reason FROM c WHERE reason IS NOT NULL"


def rating_file_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, valid lines and rejections by reason."""
    return file_quality_of(rating_lines(spark, base_dir))


RATING_FILE_QUALITY_SQL = PARSED_RATINGS_CTE + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'empty') AS n_empty,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_user') AS n_bad_user,
       count(*) FILTER (WHERE reason = 'bad_item') AS n_bad_item,
       count(*) FILTER (WHERE reason = 'bad_rating') AS n_bad_rating
FROM c GROUP BY file_name
"""


def ratings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers of ratings, distinct users and distinct items (exact)."""
    return parsed_ratings(spark, base_dir).agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"))


RATINGS_PROFILE_SQL = PARSED_RATINGS_CTE + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM ratings
"""


def approx_ratings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of ratings and HyperLogLog sketch estimates of distinct users and items."""
    return parsed_ratings(spark, base_dir).agg(
        F.count("*").alias("n_ratings"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id")).alias("est_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id")).alias("est_items"))


#: Logarithm of a sketch's size; estimates are within 1 % two times in three, however many days are merged.
SKETCH_SIZE = 14
DAYS_SCHEMA = "day date, n_ratings bigint, users binary, items binary"


def day_summaries(ratings: DataFrame) -> DataFrame:
    """Per day of rating time: number of ratings and mergeable sketches of its users and items; ratings without a time are left out."""
    timed = ratings.where(F.col("rated_at").isNotNull())
    return timed.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count("*").alias("n_ratings"), *[F.hll_sketch_agg(f"{c}_id", SKETCH_SIZE).alias(f"{c}s") for c in ("user", "item")])


def keep_day_summaries(spark: SparkSession, ratings: DataFrame, path: str) -> int:
    """Summarize the ratings of files that ``path`` doesn't know yet; returns their number."""
    return summarize_new_files(spark, ratings, day_summaries, f"{path}/days", f"{path}/files")


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of all loads; a day may have several rows."""
    return read_appended(spark, f"{path}/days", f"{path}/files", DAYS_SCHEMA)


def merged_summaries(days: DataFrame, *by: str | Column) -> DataFrame:
    """Number of ratings and estimated numbers of different users and items over all given days, or per group."""
    return days.groupBy(*by).agg(F.sum("n_ratings").alias("n_ratings"), *[
        F.hll_sketch_estimate(F.hll_union_agg(f"{c}s")).alias(f"est_{c}s") for c in ("user", "item")])


def ratings_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """One row for any range of days, both ends included, from the stored summaries alone."""
    return merged_summaries(days.where(F.col("day").between(first, last)))


def trailing_profile(days: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every day with ratings, the profile of the last so many days, that one included."""
    days = saved(days.groupBy("day").agg(F.sum("n_ratings").alias("n_ratings"), *[F.hll_union_agg(c).alias(c) for c in ("users", "items")]), "rating-days")
    # Each day counts for the days after it; there are only as many rows as days.
    periods = F.explode(F.array(*[F.lit(n) for n in periods])).alias("period_days")
    ahead = days.select("*", periods).select("*", F.explode(F.expr("sequence(0, period_days - 1)")).alias("_later"))
    ahead = ahead.withColumn("day", F.date_add("day", F.col("_later"))).join(F.broadcast(days.select("day")), "day", "left_semi")
    return merged_summaries(ahead, "day", "period_days")


def trailing_ratings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and active users and items of the last 1, 7 and 30 days, for every day, from summaries kept per day."""
    path = scratch_path(spark, "rating-days")
    keep_day_summaries(spark, parsed_ratings(spark, base_dir), path)
    return trailing_profile(read_day_summaries(spark, path))


def rating_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines carry each rating value."""
    return parsed_ratings(spark, base_dir).groupBy("rating").agg(F.count("*").alias("n"))


RATING_VALUE_HISTOGRAM_SQL = PARSED_RATINGS_CTE + "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def _activity(df: DataFrame, key: str, other: str, other_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.count_distinct(other).alias(other_name),
        F.avg("rating").alias("mean_rating"), F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))


def item_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: lines, distinct raters, mean rating, first and last rating time."""
    return _activity(parsed_ratings(spark, base_dir), "item_id", "user_id", "n_users")


ITEM_RATING_SUMMARY_SQL = PARSED_RATINGS_CTE + """
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at FROM ratings GROUP BY item_id
"""


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: lines, distinct items, mean rating, first and last rating time."""
    return _activity(parsed_ratings(spark, base_dir), "user_id", "item_id", "n_items")


USER_ACTIVITY_PROFILE_SQL = PARSED_RATINGS_CTE + """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at FROM ratings GROUP BY user_id
"""


def top_items_by_count(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-rated items, ties to the smaller id."""
    counts = parsed_ratings(spark, base_dir).groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    ranked = top_k(counts, [F.col("n_ratings").desc(), F.col("item_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "item_id", "n_ratings")


TOP_ITEMS_BY_COUNT_SQL = PARSED_RATINGS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, item_id, n_ratings FROM (
  SELECT item_id, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, item_id) AS rank
  FROM (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id) t) u
WHERE rank <= 20
"""


def latest_per_pair_of(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, item): greatest time (NULL oldest), then file name, then line.

    One map-side-combined aggregation keyed by the pair; the result does not
    depend on read order.
    """
    order = F.struct("rated_at", "file_name", "line_no", "rating")
    return ratings.groupBy("user_id", "item_id").agg(F.max(order).alias("_b"), F.count("*").alias("n_lines")) \
        .select("user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
                "n_lines")


def latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest rating of each user for each item, with the number of lines for the pair."""
    return latest_per_pair_of(parsed_ratings(spark, base_dir))


LATEST_RATING_PER_PAIR_SQL = PARSED_RATINGS_CTE + """
SELECT user_id, item_id, rating, rated_at, n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC NULLS LAST, file_name DESC, line_no DESC) AS rn,
            count(*) OVER (PARTITION BY user_id, item_id) AS n_lines
  FROM ratings) t WHERE rn = 1
"""


def redelivered_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines (compared exactly, empty ones left out) that occur in two or more rows."""
    lines = rating_lines(spark, base_dir)
    grouped = lines.where(F.trim(without_trailing_cr(F.col("value"))) != "").groupBy("value").agg(
        F.count("*").alias("n_copies"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    return grouped.where(F.col("n_copies") >= 2)


REDELIVERED_RATING_LINES_SQL = r"""
SELECT value, count(*) AS n_copies, min(file_name) AS first_file, max(file_name) AS last_file
FROM rating_lines WHERE trim(regexp_replace(value, '\r$', ''), ' ') <> ''
GROUP BY value HAVING count(*) >= 2
"""


def approx_distinct_raters_per_item(spark: SparkSession, base_dir: str, sketch_size: int = 12) -> DataFrame:
    """Per item, a HyperLogLog estimate of distinct raters (a sketch per item that grows with its raters up to a fixed size)."""
    return parsed_ratings(spark, base_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_size)).alias("est_users"))


def approx_heavy_items(spark: SparkSession, base_dir: str, report_share: float = 0.0075, counters: int = 10_000) -> DataFrame:
    """Items whose estimated count reaches ``report_share`` of all ratings, from Spark's frequent-items sketch.

    The sketch keeps at most ``counters`` items however many there are.
    """
    most = int(1 / report_share) + 1  # more items can't reach the share
    found = parsed_ratings(spark, base_dir).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(item_id, {most}, {counters})").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * report_share)
            .select(F.col("item").alias("item_id"), F.col("count").alias("est_count")))
