import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cobble.plans import ingest as I, ratings as R, text as T
from cobble.plans.quotes import current_bars
from cobble.streaming import jobs as J
from tests.oracle import assert_same_rows, spark_rows


def _same(a, b):
    n1, r1 = spark_rows(a)
    n2, r2 = spark_rows(b)
    assert_same_rows(n1, r1, n2, r2)


def _land(base, table, key, target, order=1):
    """Split a line table into one Parquet file per source file, as landed files would arrive."""
    df = pq.read_table(f"{base}/{table}.parquet").to_pandas()
    names = sorted(df[key].unique())[::order]
    os.makedirs(target, exist_ok=True)
    paths = []
    for i, name in enumerate(names):
        path = f"{target}/part-{i:05d}.parquet"
        df[df[key] == name].to_parquet(path, index=False)
        paths.append(path)
    return paths


def _stage(paths, source, upto):
    os.makedirs(source, exist_ok=True)
    for p in paths[:upto]:
        dest = f"{source}/{os.path.basename(p)}"
        if not os.path.exists(dest):
            os.link(p, dest)


def _replay_last_batch(checkpoint):
    commits = sorted(int(x) for x in os.listdir(f"{checkpoint}/commits") if x.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_rating_parse_resumes_without_loss_or_repeat(spark, sf001, workdir):
    paths = _land(sf001, "rating_lines", "file_name", f"{workdir}/all")
    src, out, qua, ck = f"{workdir}/src", f"{workdir}/out", f"{workdir}/qua", f"{workdir}/ck"
    _stage(paths, src, len(paths) // 2)
    J.run_rating_parse(spark, src, out, qua, ck, max_files_per_trigger=1)
    _stage(paths, src, len(paths))
    _replay_last_batch(ck)
    J.run_rating_parse(spark, src, out, qua, ck, max_files_per_trigger=2)
    _same(J.read_parsed_ratings(spark, out), R.parse_rating_lines(spark, sf001))
    quarantined = spark.read.parquet(qua).drop("batch_id")
    _same(quarantined, R.quarantine_rating_lines(spark, sf001))


@pytest.mark.parametrize("order", [1, -1])
def test_item_counts_and_latest_pairs_any_order(spark, sf001, workdir, order):
    paths = _land(sf001, "rating_lines", "file_name", f"{workdir}/all", order)
    src = f"{workdir}/src"
    _stage(paths, src, 3)
    J.run_item_counts(spark, src, f"{workdir}/counts", f"{workdir}/ck1", max_files_per_trigger=1)
    J.run_latest_per_pair(spark, src, f"{workdir}/latest", f"{workdir}/ck2", max_files_per_trigger=1)
    _stage(paths, src, len(paths))
    _replay_last_batch(f"{workdir}/ck1")
    J.run_item_counts(spark, src, f"{workdir}/counts", f"{workdir}/ck1", max_files_per_trigger=2)
    J.run_latest_per_pair(spark, src, f"{workdir}/latest", f"{workdir}/ck2", max_files_per_trigger=2)
    _same(J.read_item_counts(spark, f"{workdir}/counts"),
          R.item_rating_summary(spark, sf001).select("item_id", "n_ratings", "n_users"))
    _same(J.read_latest_per_pair(spark, f"{workdir}/latest"),
          R.latest_rating_per_pair(spark, sf001).drop("n_lines"))


def test_quote_upsert_and_specimen_drops_restart(spark, sf001, workdir):
    paths = _land(sf001, "drop_lines", "file_name", f"{workdir}/all", -1)
    src = f"{workdir}/src"
    _stage(paths, src, len(paths) // 2)
    J.run_quote_upsert(spark, src, f"{workdir}/log", f"{workdir}/ck1", max_files_per_trigger=3)
    J.run_specimen_drops(spark, src, f"{workdir}/spec", f"{workdir}/ck2", max_files_per_trigger=3)
    _stage(paths, src, len(paths))
    _replay_last_batch(f"{workdir}/ck1")
    J.run_quote_upsert(spark, src, f"{workdir}/log", f"{workdir}/ck1", max_files_per_trigger=3)
    J.run_specimen_drops(spark, src, f"{workdir}/spec", f"{workdir}/ck2", max_files_per_trigger=3)
    _same(J.read_quote_table(spark, current_bars(spark, sf001), f"{workdir}/log"), I.upsert_quote_drops(spark, sf001))
    _same(spark.read.parquet(f"{workdir}/spec"), I.ingest_specimen_drops(spark, sf001))


def test_text_rewrite_stream_totals(spark, sf001, workdir):
    paths = _land(sf001, "text_lines", "doc_name", f"{workdir}/all")
    src = f"{workdir}/src"
    _stage(paths, src, len(paths))
    rules = spark.read.parquet(f"{sf001}/replace_rules.parquet")
    J.run_text_rewrite(spark, src, rules, f"{workdir}/lines", f"{workdir}/totals", f"{workdir}/ck",
                       max_files_per_trigger=5)
    _same(J.read_batches(spark, f"{workdir}/lines", J.TEXT_SCHEMA).drop("batch_id"), T.rewrite_text_lines(spark, sf001))
    last = J.read_running_totals(spark, f"{workdir}/totals").orderBy("batch_id").collect()[-1]
    total = T.rewritten_char_total(spark, sf001).first()
    assert (last["total_lines"], last["total_chars"]) == (total["n_lines"], total["n_chars"])


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_closed_hours_never_change_and_late_ratings_are_counted_apart(spark, sf001, workdir, files_at_once):
    paths = _land(sf001, "rating_lines", "file_name", f"{workdir}/all")
    src = f"{workdir}/src"

    def run(n_files):
        _stage(paths, src, n_files)
        J.run_hourly_windows(spark, src, f"{workdir}/hours", f"{workdir}/ck", max_files_per_trigger=files_at_once)
        return {r.window_start: r for r in J.read_hourly_windows(spark, f"{workdir}/hours").collect()}

    before, after = run(len(paths) // 2), run(len(paths))
    closed = [hour for hour, r in before.items() if r.closed]
    assert closed and all(after[hour].closed and after[hour].n_ratings == before[hour].n_ratings for hour in closed)
    timed = R.parsed_ratings(spark, sf001).where("rated_at IS NOT NULL")
    expected = timed.groupBy(F.date_trunc("hour", "rated_at").alias("h")).agg(F.count("*").alias("n"))
    assert {hour: r.n_ratings + r.n_late for hour, r in after.items()} == {r.h: r.n for r in expected.collect()}
    newest = timed.agg(F.max("rated_at")).first()[0]
    assert all(r.closed == (hour + timedelta(hours=25) <= newest) for hour, r in after.items()) and any(r.n_late for r in after.values())


BATCH_JOBS = [(J.stream_parse_rating_lines, R.parse_rating_lines), (J.stream_specimen_drops, I.ingest_specimen_drops),
              (J.stream_item_counts, lambda s, d: R.item_rating_summary(s, d).select("item_id", "n_ratings", "n_users")),
              (J.stream_latest_rating_per_pair, lambda s, d: R.latest_rating_per_pair(s, d).drop("n_lines")),
              (J.stream_quote_upsert, I.upsert_quote_drops), (J.stream_text_rewrite, T.rewrite_text_lines)]


@pytest.mark.parametrize("as_folder", [False, True])
@pytest.mark.parametrize("stream, batch", BATCH_JOBS)
def test_streams_equal_batches_for_files_and_folders(spark, sf001, workdir, stream, batch, as_folder):
    base = sf001
    if as_folder:
        base = f"{workdir}/tables"
        for name in ("rating_lines", "drop_lines", "text_lines", "quotes", "replace_rules"):
            spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    assert batch(spark, base).count() > 0
    _same(stream(spark, base), batch(spark, base))


def test_compacted_log_reads_the_same_table(spark, sf001, workdir):
    from cobble.streaming.common import compact_table_log
    paths = _land(sf001, "rating_lines", "file_name", f"{workdir}/all")
    src = f"{workdir}/src"
    _stage(paths, src, 4)
    J.run_latest_per_pair(spark, src, f"{workdir}/latest", f"{workdir}/ck", max_files_per_trigger=2)
    upto = compact_table_log(spark, f"{workdir}/latest", J.LATEST_SCHEMA, ["user_id", "item_id"],
                             ["rating", "rated_at"])
    assert upto is not None
    _stage(paths, src, len(paths))
    J.run_latest_per_pair(spark, src, f"{workdir}/latest", f"{workdir}/ck", max_files_per_trigger=2)
    _same(J.read_latest_per_pair(spark, f"{workdir}/latest"),
          R.latest_rating_per_pair(spark, sf001).drop("n_lines"))


def test_rating_parse_keeps_no_batch_in_memory(spark, sf001, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch may be larger than the executors' memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    _same(J.stream_parse_rating_lines(spark, sf001), R.parse_rating_lines(spark, sf001))
