import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cobble.functions.columns import direction
from cobble.plans import quotes as Q
from cobble.plans.quotes import current_bars_of
from tests.oracle import assert_matches

CASES = [
    (Q.current_bars, Q.CURRENT_BARS_SQL),
    (Q.quote_spreads, Q.QUOTE_SPREADS_SQL),
    (Q.quote_top_high_above_mean, Q.QUOTE_TOP_HIGH_ABOVE_MEAN_SQL),
    (Q.quote_bottom_high_below_mean, Q.QUOTE_BOTTOM_HIGH_BELOW_MEAN_SQL),
    (Q.quote_days_vs_mean, Q.QUOTE_DAYS_VS_MEAN_SQL),
    (Q.quote_extreme_days, Q.QUOTE_EXTREME_DAYS_SQL),
    (Q.quote_price_stats, Q.QUOTE_PRICE_STATS_SQL),
    (Q.quote_direction_labels, Q.QUOTE_DIRECTION_LABELS_SQL),
    (Q.quote_spread_sigma_band, Q.QUOTE_SPREAD_SIGMA_BAND_SQL),
    (Q.quote_scatter_grid, Q.QUOTE_SCATTER_GRID_SQL),
    (Q.quote_validation, Q.QUOTE_VALIDATION_SQL),
    (Q.quote_spread_stats, Q.QUOTE_SPREAD_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quote_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base)


QUOTE_SCHEMA = ("ticker string, trade_date date, open double, high double, low double, close double, "
                "volumn double, adjclose double, loaded_at timestamp")


def test_current_bar_prefers_latest_load_then_greater_close(spark):
    d = dt.date(2020, 1, 2)
    t1, t2 = dt.datetime(2020, 1, 2, 18), dt.datetime(2020, 1, 3, 9)
    rows = [
        ("ABCD", d, 1.0, 2.0, 0.5, 1.5, 10.0, 1.5, t1),
        ("ABCD", d, 1.0, 2.0, 0.5, 1.7, 10.0, 1.7, t2),   # later load wins
        ("ABCD", d, 1.0, 2.0, 0.5, None, 10.0, 1.9, t2),  # NULL close loses the tie
        ("ABCD", d, 1.0, 2.0, 0.5, 1.7, 10.0, 1.7, t2),   # exact copy
    ]
    bars = current_bars_of(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()
    assert len(bars) == 1
    assert bars[0]["close"] == 1.7 and bars[0]["n_deliveries"] == 4


def test_direction_label_edge_cases(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 2.0), (1.0, 1.0), (None, 1.0), (float("nan"), 1.0)],
                               "open double, close double")
    got = [r[0] for r in df.select(direction("open", "close")).collect()]
    assert got == [0, 1, 1, None, None]


def test_quote_reports_rank_and_bounds(spark, sf001):
    top = Q.quote_top_high_above_mean(spark, sf001).collect()
    assert top and all(1 <= r["rank"] <= 10 for r in top)
    per = {}
    for r in sorted(top, key=lambda r: (r["ticker"], r["rank"])):
        per.setdefault(r["ticker"], []).append(r["high"])
    assert all(h == sorted(h, reverse=True) for h in per.values())


def test_quantiles_within_rank_window(spark, sf001):
    bars = Q.current_bars(spark, sf001).where(F.col("close").isNotNull() & ~F.isnan("close")).collect()
    closes = {}
    for r in bars:
        closes.setdefault(r["ticker"], []).append(r["close"])
    for r in Q.approx_close_quantiles(spark, sf001).collect():
        values = sorted(closes[r["ticker"]])
        n = len(values)
        assert r["n"] == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            import math
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_validation_reason_order(spark):
    d = dt.date(2020, 1, 2)
    t = dt.datetime(2020, 1, 2)
    rows = [("A", d, None, 2.0, 1.0, 1.5, 1.0, 1.0, t), ("A", d, float("nan"), 2.0, 1.0, 1.5, 1.0, 1.0, t),
            ("A", d, 1.5, 1.0, 2.0, 1.5, 1.0, 1.0, t), ("A", d, 3.0, 2.0, 1.0, 1.5, 1.0, 1.0, t),
            ("A", d, 1.5, 2.0, 1.0, 0.5, 1.0, 1.0, t), ("A", d, 1.5, 2.0, 1.0, 1.5, 1.0, 1.0, t)]
    passing, failing = Q.split_valid_quotes(spark.createDataFrame(rows, QUOTE_SCHEMA))
    assert [r["reason"] for r in failing.collect()] == Q.VALIDATION_RULES
    assert passing.count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_months_and_market_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(Q.quote_monthly_bars(spark, base), Q.QUOTE_MONTHLY_BARS_SQL, base)
    assert_matches(Q.quote_market_beta(spark, base), Q.QUOTE_MARKET_BETA_SQL, base)


def test_history_files_follow_the_positions(spark, sf001, workdir):
    bars = Q.current_bars(spark, sf001)
    Q.export_history(bars, f"{workdir}/history")
    rows = [r for name in sorted(glob.glob(f"{workdir}/history/part-*")) for r in pq.read_table(name).to_pylist()]
    assert [r["position"] for r in rows] == list(range(1, bars.count() + 1))
    keys = [(r["trade_date"], r["ticker"]) for r in rows]
    assert keys == sorted((r.trade_date, r.ticker) for r in bars.collect())


def test_versions_give_the_bars_of_any_moment(spark, odd):
    assert_matches(Q.quote_bar_versions(spark, odd), Q.QUOTE_BAR_VERSIONS_SQL, odd)
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    versions = Q.bar_versions(quotes)
    times = sorted(r.loaded_at for r in quotes.select("loaded_at").distinct().collect())
    for moment in (times[0], times[len(times) // 2], times[-1]):
        known = Q.current_bars_of(quotes.where(F.col("loaded_at") <= F.lit(moment)))
        got = Q.bars_as_of(versions, moment).select("ticker", "trade_date", F.col("valid_from").alias("loaded_at"), *Q.PRICE_COLUMNS)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, known.select(got.columns).collect()))
