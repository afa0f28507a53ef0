"""Streaming versions of the parse, count, latest-value, upsert, rewrite and window jobs.

Each ``run_*`` function processes what has landed in a source folder and
returns when done (or keeps running when ``available_now`` is false); all
progress lives in the given checkpoint and output folders, so a later run
resumes where the previous one stopped.  ``read_*`` functions give the
maintained table.  The ``stream_*`` functions run a job over a data folder
into a fresh folder below the session's checkpoint root and return the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rewrite import rewrite_lines, rule_dictionary
from ..plans.ingest import merge_quote_drops
from ..plans.quotes import PRICE_COLUMNS, current_bars
from ..session import scratch_path
from ..sources.drops import QUOTE_PREFIX, SPECIMEN_PREFIX, lines_under, quote_drops_of, specimen_drops_of
from ..sources.ratings import parsed_fields, rejected_lines, typed_ratings
from ..tables import read_table
from .common import landed_files, line_stream, read_batches, read_table_log, run_to_completion, write_batch

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "rated_at"]
RATING_SCHEMA = "file_name string, line_no bigint, user_id int, item_id int, rating double, rated_at timestamp"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string, reason string"


# --- Parse rating files ----------------------------------------------------------

def run_rating_parse(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str, checkpoint: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Append typed ratings and rejected lines (with reasons) of each batch of landed files."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = parsed_fields(batch)  # read twice, as a large batch takes more room in memory than in its files
        write_batch(typed_ratings(checked), out_dir, batch_id)
        write_batch(rejected_lines(checked), quarantine_dir, batch_id)
    stream = line_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return run_to_completion(stream, checkpoint, sink, available_now=available_now)


def read_parsed_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, RATING_SCHEMA).select(*RATING_COLUMNS)


def stream_parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the rating lines as a stream and return the appended typed ratings."""
    root = scratch_path(spark, "rating-parse")
    folder, glob = landed_files(spark, base_dir, "rating_lines")
    run_rating_parse(spark, folder, f"{root}/ratings", f"{root}/quarantine", f"{root}/checkpoint", glob=glob)
    return read_parsed_ratings(spark, f"{root}/ratings")


# --- Running counts per item ---------------------------------------------------------

ITEM_COUNT_SCHEMA = "item_id int, n_ratings bigint, n_users bigint"


def running_item_counts(ratings: DataFrame) -> DataFrame:
    """Streaming ratings and distinct raters per item.

    Every valid line adds one rating; the first line of each (item, user) pair,
    found by streaming deduplication, adds one rater.  Both streams feed one
    aggregation per item.  The seen pairs and the per-item totals live in the
    query's state store (partitioned by key, kept in the checkpoint), so no
    batch rescans earlier input and a hot item is spread over tasks by the
    pair key before its counts are combined.
    """
    lines = ratings.select("item_id", F.lit(1).alias("_line"), F.lit(0).alias("_rater"))
    raters = ratings.dropDuplicates(["item_id", "user_id"]).select("item_id", F.lit(0).alias("_line"),
                                                                   F.lit(1).alias("_rater"))
    return lines.unionByName(raters).groupBy("item_id").agg(
        F.sum("_line").cast("bigint").alias("n_ratings"), F.sum("_rater").cast("bigint").alias("n_users"))


def run_item_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    glob: str | None = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Maintain ratings and distinct raters per item; each batch upserts the items it changed."""
    ratings = typed_ratings(parsed_fields(line_stream(spark, source_dir, glob=glob,
                                                      max_files_per_trigger=max_files_per_trigger)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)
    return run_to_completion(running_item_counts(ratings), checkpoint, sink, output_mode="update",
                             available_now=available_now)


def read_item_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table_log(spark, out_dir, ITEM_COUNT_SCHEMA, ["item_id"], ["n_ratings", "n_users"])


def stream_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running ratings and raters per item, maintained over the rating stream."""
    root = scratch_path(spark, "item-counts")
    folder, glob = landed_files(spark, base_dir, "rating_lines")
    run_item_counts(spark, folder, f"{root}/counts", f"{root}/checkpoint", glob=glob)
    return read_item_counts(spark, f"{root}/counts")


# --- Latest rating per pair ----------------------------------------------------------

LATEST_SCHEMA = "user_id int, item_id int, rating double, rated_at timestamp"


def run_latest_per_pair(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep the latest rating per (user, item) in the streaming state store; upsert changed pairs.

    The state holds, per pair, the greatest (time, file, line) seen, so a late
    line with an older time never replaces a newer one, whatever the arrival
    order.  Update mode emits only changed pairs, which are written to the
    output log of their batch.
    """
    ratings = typed_ratings(parsed_fields(line_stream(spark, source_dir, glob=glob,
                                                      max_files_per_trigger=max_files_per_trigger)))
    best = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "file_name", "line_no", "rating")).alias("_b"))
    changed = best.select("user_id", "item_id", F.col("_b.rating").alias("rating"),
                          F.col("_b.rated_at").alias("rated_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)
    return run_to_completion(changed, checkpoint, sink, output_mode="update", available_now=available_now)


def read_latest_per_pair(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table_log(spark, out_dir, LATEST_SCHEMA, ["user_id", "item_id"], ["rating", "rated_at"])


def stream_latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating per user and item, maintained over the rating stream."""
    root = scratch_path(spark, "latest-pair")
    folder, glob = landed_files(spark, base_dir, "rating_lines")
    run_latest_per_pair(spark, folder, f"{root}/latest", f"{root}/checkpoint", glob=glob)
    return read_latest_per_pair(spark, f"{root}/latest")


# --- Hourly windows with a lateness allowance ---------------------------------------------

HOUR_SCHEMA = "window_start timestamp, window_end timestamp, n bigint, newest timestamp, late boolean"
LATENESS = "1 day"


def hourly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per hour of rating time, with the newest time in the hour."""
    timed = ratings.where(F.col("rated_at").isNotNull())
    counts = timed.groupBy(F.window("rated_at", "1 hour")).agg(F.count("*").alias("n"), F.max("rated_at").alias("newest"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", "newest")


def closed_by(newest: Column, lateness: str) -> Column:
    """Whether an hour is closed: a rating is newer than its end by ``lateness``."""
    return F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {lateness}") <= newest, F.lit(False))


def run_hourly_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, lateness: str = LATENESS):
    """Count ratings per hour; an hour closes once earlier batches hold a rating newer than its end by ``lateness``.

    Each batch writes what it adds to every hour, and marks what it has for hours
    that were closed before it as late.  Nothing is kept in memory between batches,
    and a closed hour's count never changes.
    """
    ratings = typed_ratings(parsed_fields(line_stream(spark, source_dir, glob=glob,
                                                      max_files_per_trigger=max_files_per_trigger)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = read_batches(batch.sparkSession, out_dir, HOUR_SCHEMA, batch_id).agg(F.max("newest").alias("_newest"))
        counts = hourly_rating_counts(batch).crossJoin(F.broadcast(newest))  # one row
        write_batch(counts.withColumn("late", closed_by(F.col("_newest"), lateness)).drop("_newest"), out_dir, batch_id)
    return run_to_completion(ratings, checkpoint, sink, available_now=available_now)


def read_hourly_windows(spark: SparkSession, out_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Ratings per hour, those that came after it had closed (``n_late``), and whether it is ``closed`` by now."""
    hours = read_batches(spark, out_dir, HOUR_SCHEMA).groupBy("window_start", "window_end").agg(
        *[F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name) for name, test in (("n_ratings", ~F.col("late")), ("n_late", F.col("late")))],
        F.max("newest").alias("newest"))
    newest = F.broadcast(hours.agg(F.max("newest").alias("_newest")))  # one row
    return hours.crossJoin(newest).select("window_start", "window_end", "n_ratings", "n_late", closed_by(F.col("_newest"), lateness).alias("closed"))


def stream_hourly_rating_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per hour of rating time over the rating stream; late ratings of closed hours are counted apart."""
    root = scratch_path(spark, "hourly")
    folder, glob = landed_files(spark, base_dir, "rating_lines")
    run_hourly_windows(spark, folder, f"{root}/hours", f"{root}/checkpoint", glob=glob)
    return read_hourly_windows(spark, f"{root}/hours")


# --- Specimen drop files -------------------------------------------------------------

def run_specimen_drops(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Parse landed specimen CSV lines and append them to a Parquet file sink, each file once."""
    lines = lines_under(line_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                        SPECIMEN_PREFIX)
    return run_to_completion(specimen_drops_of(lines), checkpoint, fmt="parquet", path=out_dir,
                             available_now=available_now)


def stream_specimen_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed specimen drop rows loaded incrementally from the landed lines."""
    root = scratch_path(spark, "specimen-drops")
    folder, glob = landed_files(spark, base_dir, "drop_lines")
    run_specimen_drops(spark, folder, f"{root}/specimens", f"{root}/checkpoint", glob=glob)
    return spark.read.parquet(f"{root}/specimens")


# --- Quote upserts ---------------------------------------------------------------------

DROP_SCHEMA = ("file_name string, line_no bigint, ticker string, asof date, seq int, trade_date date, "
               + ", ".join(f"{c} double" for c in PRICE_COLUMNS))


def run_quote_upsert(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> list[int]:
    """Upsert each batch of landed quote files into the bar table's change log.

    Each batch keeps, per (ticker, trade_date), its row from the greatest
    (asof, seq, line_no); reading the table takes the greatest such row over
    all batches, so replaying a batch changes nothing and arrival order does
    not matter.  Returns the number of skipped rows (unparsable date) per batch.
    """
    skipped: list[int] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"quote_upsert_{batch_id}")
        drops = quote_drops_of(batch).observe(obs, F.count_if(F.col("trade_date").isNull()).alias("skipped"))
        best = drops.where(F.col("trade_date").isNotNull()).groupBy("ticker", "trade_date").agg(
            F.max(F.struct("asof", "seq", "line_no", "file_name", *PRICE_COLUMNS)).alias("_b"))
        rows = best.select(F.col("_b.file_name").alias("file_name"), F.col("_b.line_no").alias("line_no"), "ticker",
                           F.col("_b.asof").alias("asof"), F.col("_b.seq").alias("seq"), "trade_date",
                           *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS])
        write_batch(rows, log_dir, batch_id)
        skipped.append(int(obs.get["skipped"]))

    lines = lines_under(line_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                        QUOTE_PREFIX)
    run_to_completion(lines, checkpoint, sink, available_now=available_now)
    return skipped


def read_quote_table(spark: SparkSession, base_bars: DataFrame, log_dir: str) -> DataFrame:
    """The bar table: starting bars with every logged drop row upserted."""
    return merge_quote_drops(base_bars, read_batches(spark, log_dir, DROP_SCHEMA).drop("batch_id"))


def stream_quote_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars with the landed quote files upserted batch by batch."""
    root = scratch_path(spark, "quote-upsert")
    folder, glob = landed_files(spark, base_dir, "drop_lines")
    run_quote_upsert(spark, folder, f"{root}/log", f"{root}/checkpoint", glob=glob)
    return read_quote_table(spark, current_bars(spark, base_dir), f"{root}/log")


# --- Text rewrite with running totals -------------------------------------------------------

TEXT_SCHEMA = "doc_name string, line_no bigint, value string"


def run_text_rewrite(spark: SparkSession, source_dir: str, rules: DataFrame, out_dir: str, totals_dir: str,
                     checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Rewrite arriving lines with the dictionary read once at start; keep per-batch line and char totals.

    The dictionary is built once at start and kept in memory, so later edits
    of the rule table do not change a running job.
    """
    dictionary, _ = rule_dictionary(rules)
    dictionary = dictionary.persist()
    dictionary.count()

    def sink(batch: DataFrame, batch_id: int) -> None:
        rewritten = rewrite_lines(batch.select("doc_name", "line_no", "value"), dictionary)
        obs = Observation(f"rewrite_{batch_id}")
        write_batch(rewritten.observe(obs, F.count(F.lit(1)).alias("n_lines"),
                                      F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("n_chars")),
                    out_dir, batch_id)
        totals = obs.get
        spark.createDataFrame([(int(totals["n_lines"]), int(totals["n_chars"] or 0))],
                              "n_lines bigint, n_chars bigint").write.mode("overwrite") \
            .parquet(f"{totals_dir.rstrip('/')}/batch_id={int(batch_id)}")

    stream = line_stream(spark, source_dir, TEXT_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    query = run_to_completion(stream, checkpoint, sink, available_now=available_now)
    if available_now:
        dictionary.unpersist()
    return query


def read_running_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Per batch and cumulative line and character totals (one row per batch)."""
    batches = read_batches(spark, totals_dir, "n_lines bigint, n_chars bigint")
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return batches.select("batch_id", "n_lines", "n_chars", F.sum("n_lines").over(w).alias("total_lines"),
                          F.sum("n_chars").over(w).alias("total_chars"))


def stream_text_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines rewritten by the dictionary as they arrive."""
    root = scratch_path(spark, "text-rewrite")
    folder, glob = landed_files(spark, base_dir, "text_lines")
    run_text_rewrite(spark, folder, read_table(spark, base_dir, "replace_rules"), f"{root}/lines",
                     f"{root}/totals", f"{root}/checkpoint", glob=glob)
    return read_batches(spark, f"{root}/lines", TEXT_SCHEMA).select("doc_name", "line_no", "value")
