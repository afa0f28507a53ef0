import csv
import datetime as dt
import io
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cobble.plans import ingest as I
from cobble.sources import drops
from cobble.sources.sinks import append_new_files, read_appended, read_snapshot
from tests.oracle import assert_matches

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _num(s):
    if s is None:
        return None
    s = s.strip(" ")
    return float(s) if DECIMAL.match(s) else None


def _fields(value, n):
    row = next(csv.reader(io.StringIO(value)), [])
    row = [x if x != "" else None for x in row] + [None] * n
    return row[:n]


def _lines(spark, base):
    return spark.read.parquet(f"{base}/drop_lines.parquet").collect()


def test_specimen_drops_equal_python_csv(spark, odd):
    expected = sorted((r["file_name"], r["line_no"], *[_num(x) for x in _fields(r["value"], 5)[:4]],
                       _fields(r["value"], 5)[4])
                      for r in _lines(spark, odd)
                      if r["file_name"].startswith("landing/specimens/") and r["value"].strip(" ") != "")
    got = sorted(tuple(r) for r in I.ingest_specimen_drops(spark, odd).collect())
    assert got == expected


def test_untyped_scan_equals_python_csv(spark, odd):
    expected = sorted((r["file_name"], r["line_no"], *_fields(r["value"], 5)) for r in _lines(spark, odd)
                      if r["file_name"].startswith("landing/specimens/") and r["value"].strip(" ") != "")
    assert sorted(tuple(r) for r in I.untyped_csv_scan(spark, odd).collect()) == expected


def _quote(r):
    f = _fields(r["value"], 7)
    ticker, asof, seq = re.match(r"^([^-]*)-([0-9]{8})-([0-9]+)\.csv$", r["file_name"].rsplit("/", 1)[-1]).groups()
    d = f[0].strip() if f[0] else None
    try:
        day = dt.date.fromisoformat(d) if d and re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", d) else None
    except ValueError:
        day = None
    return (r["file_name"], r["line_no"], ticker, dt.datetime.strptime(asof, "%Y%m%d").date(), int(seq), day,
            *[_num(x) for x in f[1:]])


def test_quote_drops_equal_python_csv(spark, odd):
    expected = sorted(_quote(r) for r in _lines(spark, odd)
                      if r["file_name"].startswith("landing/quotes/") and r["line_no"] != 1
                      and r["value"].strip(" ") != "")
    assert sorted(tuple(r) for r in I.ingest_quote_drops(spark, odd).collect()) == expected


def test_census_csv_keeps_city_and_skips_header(spark, odd):
    got = I.ingest_district_csv(spark, odd).collect()
    raw = [r for r in _lines(spark, odd) if r["file_name"] == "landing/districts/census.csv"]
    assert len(got) == sum(1 for r in raw if r["line_no"] != 1 and r["value"].strip(" ") != "")
    assert all(r["city"] == _fields(next(x["value"] for x in raw if x["line_no"] == r["line_no"]), 5)[0] for r in got)


def test_csv_edge_cells(spark):
    # Made-up landed lines with bad numbers, a quoted comma and a short row.
    rows = [("landing/specimens/x/drop-1.csv", 1, 'n/a,,5..1,?,"lirio-alba, var"'),
            ("landing/specimens/x/drop-1.csv", 2, "1e,2,3"),
            ("landing/specimens/x/drop-1.csv", 3, "  "),
            ("landing/specimens/x/drop-1.csv", 4, "5.1,3.5,1.4,0.2,LIRIO-Alba,extra")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r["line_no"]: tuple(r)[2:] for r in drops.specimen_drops_of(df).collect()}
    assert got == {1: (None, None, None, None, "lirio-alba, var"), 2: (None, 2.0, 3.0, None, None),
                   4: (5.1, 3.5, 1.4, 0.2, "LIRIO-Alba")}


def test_drop_append_skips_loaded_files(spark, sf001, workdir):
    drops = I.ingest_specimen_drops(spark, sf001)
    table, ledger = f"{workdir}/specimens", f"{workdir}/ledger"
    first = I.append_specimen_drops(spark, drops, table, ledger)
    again = I.append_specimen_drops(spark, drops, table, ledger)
    assert first["rows"] == drops.count() and again == {"files": 0, "rows": 0}
    _same_rows(read_appended(spark, table, ledger, I.specimen_rows_from_drops(drops).schema), I.specimen_rows_from_drops(drops))


def _same_rows(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not b.isEmpty()


def test_upsert_prefers_latest_drop_file(spark, sf001, workdir):
    merged = I.upsert_quote_drops(spark, sf001)
    drops = I.ingest_quote_drops(spark, sf001).where(F.col("trade_date").isNotNull())
    best = {}
    for r in drops.collect():
        key = (r["ticker"], r["trade_date"])
        rank = (r["asof"], r["seq"], r["line_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["close"])
    rows = {(r["ticker"], r["trade_date"]): r for r in merged.collect()}
    for key, (_, close) in best.items():
        assert rows[key]["source"] == "drop"
        assert rows[key]["close"] == close or (close is None and rows[key]["close"] is None)
    published = I.write_upserted_quotes(spark, sf001, f"{workdir}/bars")
    assert read_snapshot(spark, f"{workdir}/bars").count() == merged.count()
    assert published["skipped"] == I.ingest_quote_drops(spark, sf001).where(F.col("trade_date").isNull()).count()


def test_readers_skip_an_unfinished_snapshot(spark, sf001, workdir):
    import os
    from cobble.sources.sinks import SNAPSHOT_PREFIX, latest_snapshot
    root = f"{workdir}/bars"
    done = I.write_upserted_quotes(spark, sf001, root)["path"]
    # A newer folder without a commit marker stands for a merge still being written.
    os.makedirs(f"{root}/{SNAPSHOT_PREFIX}999999999999999-unfinished")
    assert latest_snapshot(spark, root) == done


def test_append_after_a_load_that_stopped_halfway(spark, sf001, workdir):
    rows = I.specimen_rows_from_drops(I.ingest_specimen_drops(spark, sf001))
    table, ledger = f"{workdir}/specimens", f"{workdir}/ledger"
    first, second = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").take(2)]
    append_new_files(spark, rows.where(F.col("source_file") == first), table, ledger)
    # A later load left one row of the second file and no ledger entry.
    rows.where(F.col("source_file") == second).limit(1).write.parquet(f"{table}/load-stopped")
    assert append_new_files(spark, rows, table, ledger)["rows"] == rows.where(F.col("source_file") != first).count()
    _same_rows(read_appended(spark, table, ledger, rows.schema), rows)
    assert I.specimen_drop_append(spark, sf001).where("source_file IS NOT NULL").count() == rows.count()


def test_extreme_numbers_stop_no_load(spark):
    # Made-up landed lines whose every number is too large or too small for its column.
    high, low = "9" * 40, "-9223372036854775808"
    name = f"landing/quotes/x/ABCD-20240102-{high}.csv"
    rows = [(name, 1, "header"), (name, 2, ",".join(["9999-12-31", high, low, "1e999", "-1e999", "1e-999", high])),
            ("landing/specimens/x/drop-1.csv", 1, f"{high},{low},1e999,1e-999,a"),
            ("landing/districts/census.csv", 2, f"a,{high},{low},9223372036854775807,-{high}")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    bar = drops.quote_drops_of(df).first()
    assert (bar.ticker, bar.seq, bar.open, bar.high, bar.low) == ("ABCD", None, float(high), -2.0**63, float("inf"))
    assert drops.specimen_drops_of(df).first().m1 == float(high)
    assert tuple(drops.census_csv_of(df).first())[1:] == ("a", None, -2**63, 2**63 - 1, None)


def test_drift_matches_sql(spark, sf001):
    assert_matches(I.landed_measure_drift(spark, sf001), I.LANDED_MEASURE_DRIFT_SQL, sf001)


def test_drift_is_the_same_after_any_order_of_loads(spark, workdir):
    # Made-up files: large values that differ little, one without values, one with a single value.
    rng = random.Random(1)
    files = {"": [1e6 + rng.random() for _ in range(50)], "a": [None, float("nan")], "b": [1e6], "c": [1e6 + 3 + rng.random() for _ in range(9)], "d": [0.0]}
    rows = spark.createDataFrame([(f, x, 2.0, None, x) for f, xs in files.items() for x in xs], "file_name string, m1 double, m2 double, n1 double, n2 double")
    results = []
    for run, loads in enumerate([[["", "a", "b", "c", "d"]], [["d", "b"], ["c", "b"], ["", "a", "d"]]]):
        path = f"{workdir}/{run}"
        new = [I.keep_measure_moments(spark, rows.where(F.col("file_name").isin(names)), path) for names in loads]
        assert sum(new) == 5
        results.append(I.measure_drift(spark, path).toPandas().sort_values(["column_name", "file_name"]).reset_index(drop=True))
    pd.testing.assert_frame_equal(*results)
    seen = np.array([x for name in ("", "b") for x in files[name]])
    row = results[0].query("file_name == 'c' and column_name == 'm1'").iloc[0]
    assert np.allclose([row["n_before"], row["mean_before"], row["stddev_before"]], [len(seen), seen.mean(), seen.std()], rtol=1e-9)
    assert np.isclose(row["shift"], (np.mean(files["c"]) - seen.mean()) / seen.std())
    assert results[0].query("column_name in ('m2', 'n1') or file_name == 'a'")["shift"].isna().all()
