"""Daily price bars: current bars, spreads, statistics, relative filters and top-k reports.

Vendor deliveries repeat and correct days, so every report starts from the
*current bars*: one row per ticker and trading day.  Per-ticker statistics are
one aggregation joined back to the bars; a ticker holds at most one bar per
business day, so every per-ticker group is bounded by the calendar.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import direction, is_number, spread
from ..operators.grid import scatter_grid
from ..operators.lookup import lookup
from ..operators.ranking import dense_index, top_k
from ..operators.stats import describe, relative_to_mean, sigma_band
from ..session import scratch_path
from ..tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volumn", "adjclose"]
BAR_COLUMNS = ["ticker", "trade_date", *PRICE_COLUMNS, "loaded_at"]


def current_bars_of(quotes: DataFrame) -> DataFrame:
    """Collapse deliveries into one current bar per (ticker, trade_date).

    The delivery with the greatest ``loaded_at`` wins; among equal load times
    the greater close wins (NULL close loses), then the other prices, so the
    choice never depends on read order.  ``n_deliveries`` counts every input
    row of the day, exact copies included.  One aggregation, combined on the
    map side before the shuffle.
    """
    order = F.struct("loaded_at", "close", "open", "high", "low", "volumn", "adjclose")
    best = quotes.groupBy("ticker", "trade_date").agg(
        F.max(order).alias("_b"), F.count("*").alias("n_deliveries"))
    return best.select("ticker", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS],
                       F.col("_b.loaded_at").alias("loaded_at"), "n_deliveries")


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bar table from the ``quotes`` deliveries."""
    return current_bars_of(read_table(spark, base_dir, "quotes"))


def write_current_bars(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the current-bar table as Parquet, replacing earlier output."""
    current_bars(spark, base_dir).write.mode("overwrite").parquet(out_path)


CURRENT_BARS_SQL = """
SELECT ticker, trade_date, open, high, low, close, volumn, adjclose, timezone('UTC', loaded_at) AS loaded_at,
       n_deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC,
           close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
           volumn DESC NULLS LAST, adjclose DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY ticker, trade_date) AS n_deliveries
  FROM quotes) t
WHERE rn = 1
"""


def spreads_of(bars: DataFrame) -> DataFrame:
    """Bars with ``m = open - close`` (positive on a falling day) and ``n = high - low``."""
    return bars.select("ticker", "trade_date", "open", "high", "low", "close",
                       spread("open", "close").alias("m"), spread("high", "low").alias("n"))


def quote_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current bar with its open-close and high-low spreads."""
    return spreads_of(current_bars(spark, base_dir))


def write_quote_spreads(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the spread table as Parquet, replacing earlier output."""
    quote_spreads(spark, base_dir).write.mode("overwrite").parquet(out_path)


CURRENT_BARS_CTE = "WITH bars AS (" + CURRENT_BARS_SQL + ")\n"

QUOTE_SPREADS_SQL = CURRENT_BARS_CTE + """
SELECT ticker, trade_date, open, high, low, close, open - close AS m, high - low AS n FROM bars
"""


def quote_top_high_above_mean(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per ticker, the ``k`` highest highs strictly above the ticker's mean high, with spreads.

    Ties go to the earlier trade date; rank 1 is the greatest high.  The mean
    is joined in-plan and the ranking is a window group limit, so at most ``k``
    rows per ticker leave each task.
    """
    bars = relative_to_mean(current_bars(spark, base_dir), "high", by=["ticker"])
    above = bars.where(F.col("high") > F.col("_mean"))
    ranked = top_k(above, [F.col("high").desc(), F.col("trade_date").asc()], k, by=["ticker"])
    return ranked.select("ticker", F.col("rank").cast("int"), "trade_date", "high",
                         spread("open", "close").alias("m"), spread("high", "low").alias("n"))


QUOTE_TOP_HIGH_ABOVE_MEAN_SQL = CURRENT_BARS_CTE + """
, usable AS (SELECT *, avg(high) OVER (PARTITION BY ticker) AS mean_high FROM bars
             WHERE high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')))
SELECT ticker, CAST(rank AS INTEGER) AS rank, trade_date, high, m, n FROM (
  SELECT ticker, trade_date, high, open - close AS m, high - low AS n,
         row_number() OVER (PARTITION BY ticker ORDER BY high DESC, trade_date ASC) AS rank
  FROM usable WHERE high > mean_high) t
WHERE rank <= 10
"""


def quote_bottom_high_below_mean(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per ticker, the ``k`` lowest highs strictly below the mean high; rank 1 is the lowest."""
    bars = relative_to_mean(current_bars(spark, base_dir), "high", by=["ticker"])
    below = bars.where(F.col("high") < F.col("_mean"))
    ranked = top_k(below, [F.col("high").asc(), F.col("trade_date").asc()], k, by=["ticker"])
    return ranked.select("ticker", F.col("rank").cast("int"), "trade_date", "high")


QUOTE_BOTTOM_HIGH_BELOW_MEAN_SQL = CURRENT_BARS_CTE + """
, usable AS (SELECT *, avg(high) OVER (PARTITION BY ticker) AS mean_high FROM bars
             WHERE high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')))
SELECT ticker, CAST(rank AS INTEGER) AS rank, trade_date, high FROM (
  SELECT ticker, trade_date, high,
         row_number() OVER (PARTITION BY ticker ORDER BY high ASC, trade_date ASC) AS rank
  FROM usable WHERE high < mean_high) t
WHERE rank <= 10
"""


def quote_days_vs_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day whose high is strictly above ('above') or below ('below') its ticker's mean high."""
    bars = relative_to_mean(current_bars(spark, base_dir), "high", by=["ticker"])
    side = (F.when(F.col("high") > F.col("_mean"), F.lit("above"))
            .when(F.col("high") < F.col("_mean"), F.lit("below")))
    return bars.select("ticker", "trade_date", "high", side.alias("side")).where(F.col("side").isNotNull())


QUOTE_DAYS_VS_MEAN_SQL = CURRENT_BARS_CTE + """
, usable AS (SELECT *, avg(high) OVER (PARTITION BY ticker) AS mean_high FROM bars
             WHERE high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')))
SELECT ticker, trade_date, high, CASE WHEN high > mean_high THEN 'above' ELSE 'below' END AS side
FROM usable WHERE high <> mean_high
"""


def quote_extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day on which a ticker reached its highest high or its lowest low, ties included.

    One per-ticker aggregation gives both extremes (NULL and NaN ignored);
    one join brings them back to the bars, and a day at both extremes gives
    two rows.
    """
    bars = current_bars(spark, base_dir).select("ticker", "trade_date", "high", "low")
    stats = bars.groupBy("ticker").agg(F.max(F.when(is_number("high"), F.col("high"))).alias("_max_high"),
                                       F.min(F.when(is_number("low"), F.col("low"))).alias("_min_low"))
    hit_high = F.col("high") == F.col("_max_high")
    hit_low = F.col("low") == F.col("_min_low")
    joined = bars.join(stats, "ticker").where(hit_high | hit_low)
    kinds = F.array(F.when(hit_high, F.struct(F.lit("max_high").alias("kind"), F.col("high").alias("value"))),
                    F.when(hit_low, F.struct(F.lit("min_low").alias("kind"), F.col("low").alias("value"))))
    return joined.select("ticker", "trade_date", F.inline(F.filter(kinds, lambda x: x.isNotNull()))) \
        .select("ticker", "kind", "trade_date", "value")


QUOTE_EXTREME_DAYS_SQL = CURRENT_BARS_CTE + """
, h AS (SELECT ticker, trade_date, high, max(high) OVER (PARTITION BY ticker) AS mx FROM bars
        WHERE high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))),
  l AS (SELECT ticker, trade_date, low, min(low) OVER (PARTITION BY ticker) AS mn FROM bars
        WHERE low IS NOT NULL AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')))
SELECT ticker, 'max_high' AS kind, trade_date, high AS value FROM h WHERE high = mx
UNION ALL
SELECT ticker, 'min_low' AS kind, trade_date, low AS value FROM l WHERE low = mn
"""

STAT_COLUMNS = ["open", "high", "low", "close", "volumn"]


def quote_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and price column: n, mean, sample and population stddev, min and max.

    NaN propagates to mean, both deviations and max, as Spark orders NaN above
    every number.  One aggregation per ticker covers all five columns.
    """
    desc = describe(current_bars(spark, base_dir), STAT_COLUMNS, by=["ticker"], population=True)
    return desc.select("ticker", "column_name", "n", "mean", F.col("stddev").alias("stddev_samp"),
                       "stddev_pop", "min", "max")


QUOTE_PRICE_STATS_SQL = CURRENT_BARS_CTE + "\nUNION ALL\n".join(
    f"""SELECT ticker, '{c}' AS column_name, count({c}) AS n,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE avg({c}) END AS mean,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) AND count({c}) >= 2 THEN 'NaN'::DOUBLE ELSE stddev_samp({c}) END AS stddev_samp,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE stddev_pop({c}) END AS stddev_pop,
       min({c}) AS min, max({c}) AS max
FROM bars GROUP BY ticker
""" for c in STAT_COLUMNS)


def quote_direction_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current bar labeled 0 for a falling day and 1 otherwise; NULL without usable prices."""
    bars = current_bars(spark, base_dir)
    return bars.select("ticker", "trade_date", "open", "close", direction("open", "close").alias("direction"))


QUOTE_DIRECTION_LABELS_SQL = CURRENT_BARS_CTE + """
SELECT ticker, trade_date, open, close,
       CAST(CASE WHEN open IS NULL OR close IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan')) OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                 WHEN open > close THEN 0 ELSE 1 END AS INTEGER) AS direction
FROM bars
"""


def quote_spread_sigma_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, days whose two spreads both lie strictly within one population sigma of the means."""
    sp = spreads_of(current_bars(spark, base_dir))
    return sigma_band(sp, ["m", "n"], by=["ticker"]).select("ticker", "trade_date", "m", "n")


QUOTE_SPREAD_SIGMA_BAND_SQL = CURRENT_BARS_CTE + """
, sp AS (SELECT ticker, trade_date, open - close AS m, high - low AS n FROM bars),
  ok AS (SELECT * FROM sp WHERE m IS NOT NULL AND n IS NOT NULL AND NOT (CAST(m AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n AS VARCHAR) IN ('nan', '-nan'))),
  st AS (SELECT *, avg(m) OVER w AS am, stddev_pop(m) OVER w AS sm, avg(n) OVER w AS an, stddev_pop(n) OVER w AS sn
         FROM ok WINDOW w AS (PARTITION BY ticker))
SELECT ticker, trade_date, m, n FROM st
WHERE m > am - sm AND m < am + sm AND n > an - sn AND n < an + sn
"""


def quote_scatter_grid(spark: SparkSession, base_dir: str, size: int = 20) -> DataFrame:
    """Counts of current bars on a ``size`` by ``size`` grid of the two spreads, all tickers together."""
    sp = spreads_of(current_bars(spark, base_dir))
    return scatter_grid(sp, "m", "n", size, count_col="n_days")


QUOTE_SCATTER_GRID_SQL = CURRENT_BARS_CTE + """
, sp AS (SELECT open - close AS m, high - low AS n FROM bars),
  ok AS (SELECT * FROM sp WHERE m IS NOT NULL AND n IS NOT NULL AND NOT (CAST(m AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n AS VARCHAR) IN ('nan', '-nan'))),
  r AS (SELECT min(m) AS mlo, max(m) AS mhi, min(n) AS nlo, max(n) AS nhi FROM ok),
  b AS (SELECT CASE WHEN mhi = mlo THEN 1 ELSE least(CAST(floor(((m - mlo) / (mhi - mlo)) * 20) AS BIGINT) + 1, 20) END AS bx,
               CASE WHEN nhi = nlo THEN 1 ELSE least(CAST(floor(((n - nlo) / (nhi - nlo)) * 20) AS BIGINT) + 1, 20) END AS "by"
        FROM ok, r)
SELECT CAST(bx AS INTEGER) AS bx, CAST("by" AS INTEGER) AS "by", count(*) AS n_days FROM b GROUP BY 1, 2
"""

VALIDATION_RULES = ["null_price", "nan_price", "high_below_low", "open_outside_range", "close_outside_range"]


def validation_reason() -> F.Column:
    """The first failing check of a delivered bar, or NULL when the bar passes."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for p in prices:
        any_null = any_null | p.isNull()
        any_nan = any_nan | F.isnan(p)
    o, h, lo, c = prices
    return (F.when(any_null, F.lit("null_price"))
            .when(any_nan, F.lit("nan_price"))
            .when(h < lo, F.lit("high_below_low"))
            .when((o < lo) | (o > h), F.lit("open_outside_range"))
            .when((c < lo) | (c > h), F.lit("close_outside_range")))


def split_valid_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing, failing)``: passing rows unchanged, failing rows with their first ``reason``."""
    checked = quotes.withColumn("_reason", validation_reason())
    passing = checked.where(F.col("_reason").isNull()).drop("_reason")
    failing = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passing, failing


def quote_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered bar that fails a price check, with the first failing reason."""
    _, failing = split_valid_quotes(read_table(spark, base_dir, "quotes"))
    return failing.select("ticker", "trade_date", "loaded_at", "reason")


def write_quote_quarantine(spark: SparkSession, base_dir: str, quarantine_path: str, passing_path: str) -> None:
    """Write failing deliveries to a quarantine table and passing ones on, unchanged."""
    passing, failing = split_valid_quotes(read_table(spark, base_dir, "quotes"))
    failing.write.mode("overwrite").parquet(quarantine_path)
    passing.write.mode("overwrite").parquet(passing_path)


QUOTE_VALIDATION_SQL = """
SELECT ticker, trade_date, timezone('UTC', loaded_at) AS loaded_at, reason FROM (
  SELECT ticker, trade_date, loaded_at,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
         WHEN (CAST(open AS VARCHAR) IN ('nan', '-nan')) OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) OR (CAST(low AS VARCHAR) IN ('nan', '-nan')) OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN 'nan_price'
         WHEN high < low THEN 'high_below_low'
         WHEN open < low OR open > high THEN 'open_outside_range'
         WHEN close < low OR close > high THEN 'close_outside_range' END AS reason
  FROM quotes) t
WHERE reason IS NOT NULL
"""


def approx_close_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per ticker, approximate quartiles and 90th percentile of usable closes, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per ticker (relative rank
    error ``1/accuracy``) and merges sketches across tasks.
    """
    bars = current_bars(spark, base_dir).where(is_number("close"))
    q = F.percentile_approx("close", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (bars.groupBy("ticker").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("ticker", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])]))


def quote_spread_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and spread (m = open - close, n = high - low): n, mean, sample and population stddev, min, max.

    The statistics the one-sigma spread filter is built on, reported for
    every ticker in one aggregation; NaN propagates as in the price statistics.
    """
    desc = describe(spreads_of(current_bars(spark, base_dir)), ["m", "n"], by=["ticker"], population=True)
    return desc.select("ticker", "column_name", "n", "mean", F.col("stddev").alias("stddev_samp"),
                       "stddev_pop", "min", "max")


QUOTE_SPREAD_STATS_SQL = CURRENT_BARS_CTE + ", sp AS (SELECT ticker, open - close AS m, high - low AS n FROM bars)\n" \
    + "\nUNION ALL\n".join(
        f"""SELECT ticker, '{c}' AS column_name, count({c}) AS n,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE avg({c}) END AS mean,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) AND count({c}) >= 2 THEN 'NaN'::DOUBLE
            ELSE stddev_samp({c}) END AS stddev_samp,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE stddev_pop({c}) END AS stddev_pop,
       min({c}) AS min, max({c}) AS max
FROM sp GROUP BY ticker""" for c in ["m", "n"])


def export_history(bars: DataFrame, out_path: str) -> None:
    """Write all bars oldest first with their ``position`` from 1; the files in name order give the rows in order."""
    numbered = dense_index(bars.select("ticker", "trade_date", *PRICE_COLUMNS), [F.col("trade_date").asc(), F.col("ticker").asc()], "position")
    rows = numbered.select((F.col("position") + 1).cast("bigint").alias("position"), "ticker", "trade_date", *PRICE_COLUMNS)
    rows.repartitionByRange("position").sortWithinPartitions("position").write.mode("overwrite").parquet(out_path)


def quote_history_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported history of all current bars, sorted by date and ticker."""
    path = scratch_path(spark, "quote-history")
    export_history(current_bars(spark, base_dir), path)
    return spark.read.parquet(path)


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Every version of each bar with the time from which and until which it was the current one.

    Of different rows delivered at the same moment the one that :func:`current_bars_of` would take counts, so
    the versions valid at any moment are the current bars of that moment.
    """
    order = F.struct("close", "open", "high", "low", "volumn", "adjclose")
    best = quotes.groupBy("ticker", "trade_date", F.col("loaded_at").alias("valid_from")).agg(F.max(order).alias("_b"))
    later = F.lead("valid_from").over(Window.partitionBy("ticker", "trade_date").orderBy("valid_from"))
    return best.select("ticker", "trade_date", "valid_from", later.alias("valid_to"), *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS])


def bars_as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The bars as they were known at a moment."""
    return versions.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


def write_bar_versions(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write all versions as a table, replacing earlier output."""
    bar_versions(read_table(spark, base_dir, "quotes")).write.mode("overwrite").parquet(out_path)


def quote_bar_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each daily bar with the time it was valid."""
    path = scratch_path(spark, "bar-versions")
    write_bar_versions(spark, base_dir, path)
    return spark.read.parquet(path)


QUOTE_BAR_VERSIONS_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date, loaded_at ORDER BY close DESC NULLS LAST, open DESC NULLS LAST,
                  high DESC NULLS LAST, low DESC NULLS LAST, volumn DESC NULLS LAST, adjclose DESC NULLS LAST) AS rn FROM quotes)
SELECT ticker, trade_date, timezone('UTC', loaded_at) AS valid_from,
       timezone('UTC', lead(loaded_at) OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at)) AS valid_to,
       open, high, low, close, volumn, adjclose
FROM v WHERE rn = 1
"""


def quote_monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per ticker and month: first open, last close, highest high, lowest low, total volume, days."""
    def used(c: str) -> Column:
        return F.when(is_number(c), F.col(c))

    bars = current_bars(spark, base_dir)
    return bars.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", F.when(is_number("open"), F.col("trade_date"))).alias("open"),
        F.max(used("high")).alias("high"), F.min(used("low")).alias("low"),
        F.max_by("close", F.when(is_number("close"), F.col("trade_date"))).alias("close"),
        F.sum(used("volumn")).alias("volumn"), F.count("*").alias("n_days"))


QUOTE_MONTHLY_BARS_SQL = CURRENT_BARS_CTE + """
, ok AS (SELECT ticker, trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS month, """ + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END AS {c}" for c in ["open", "high", "low", "close", "volumn"]) + """ FROM bars)
SELECT ticker, month, arg_min(open, trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) FILTER (close IS NOT NULL) AS close, sum(volumn) AS volumn, count(*) AS n_days
FROM ok GROUP BY ticker, month
"""


def quote_market_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each ticker's daily return follows the market's, the mean return of all tickers looked up by day."""
    price = F.col("adjclose")
    bars = current_bars(spark, base_dir).where(is_number("adjclose") & (price > 0) & (price < float("inf")))
    before = F.lag("adjclose").over(Window.partitionBy("ticker").orderBy("trade_date"))
    returns = bars.select("ticker", "trade_date", (price / before - 1).alias("r")).where(F.col("r").isNotNull())
    market = returns.groupBy("trade_date").agg(F.avg("r").alias("market"))
    both = lookup(returns, market, "trade_date").groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.covar_pop("r", "market").alias("together"), F.var_pop("market").alias("of_market"),
        F.min("market").alias("low"), F.max("market").alias("high"), F.min("r").alias("r_low"), F.max("r").alias("r_high"),
        F.corr("r", "market").alias("corr"))
    moves = (F.col("n_days") > 1) & (F.col("low") < F.col("high"))
    return both.select("ticker", "n_days", F.when(moves, F.try_divide("together", "of_market")).alias("beta"),
                       F.when(moves & (F.col("r_low") < F.col("r_high")), F.col("corr")).alias("correlation"))


QUOTE_MARKET_BETA_SQL = CURRENT_BARS_CTE + """
, r AS (SELECT ticker, trade_date, adjclose / lag(adjclose) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r
        FROM bars WHERE adjclose > 0 AND isfinite(adjclose)),
m AS (SELECT trade_date, avg(r) AS m FROM r WHERE r IS NOT NULL GROUP BY trade_date)
SELECT ticker, count(*) AS n_days, CASE WHEN count(*) > 1 AND min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN count(*) > 1 AND min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM r JOIN m USING (trade_date) WHERE r IS NOT NULL GROUP BY ticker
"""
