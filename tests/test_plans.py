"""Plan shapes the jobs rely on for scale, read from the executed (adaptive) plan."""

from cobble.plans import ingest as I, quotes as Q, ratings as R, specimens as S, text as T


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flagship_reuses_current_bars_and_limits_before_shuffle(spark, sf001):
    plan = _final_plan(Q.quote_top_high_above_mean(spark, sf001))
    assert "ReusedExchange" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan


def test_parsing_does_not_shuffle(spark, sf001):
    for df in [R.parse_rating_lines(spark, sf001), R.quarantine_rating_lines(spark, sf001),
               I.ingest_specimen_drops(spark, sf001), I.ingest_quote_drops(spark, sf001),
               T.rewrite_text_lines(spark, sf001)]:
        plan = _final_plan(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_describe_is_one_pass(spark, sf001):
    plan = _final_plan(S.describe_specimens(spark, sf001))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1


def test_global_top_k_uses_bounded_heap(spark, sf001):
    plan = _final_plan(S.specimen_product_ranks(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan or "ReusedExchange" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _final_plan(S.specimen_ratio_filter(spark, sf001))
    assert "ReadSchema: struct<specimen_id:bigint,m2:double,n2:double>" in plan


def test_specimens_are_not_shuffled_to_be_compared_with_a_few_numbers(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (S.specimen_rows_at_extreme, S.specimen_sigma_band_by_shape):
            plan = _final_plan(job(spark, sf001))
            assert "SortMergeJoin" not in plan and "BroadcastExchange" in plan
            assert all("partial_" in below for below in plan.split("Exchange hashpartitioning")[1:])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
