from pyspark.sql import functions as F

from cobble.plans import census as C, ingest as I, quotes as Q, specimens as S
from tests.oracle import assert_same_rows, spark_rows


def _same(a, b):
    n1, r1 = spark_rows(a)
    n2, r2 = spark_rows(b)
    assert_same_rows(n1, r1, n2, r2)


def test_overwrite_writes_replace_output(spark, sf001, odd, workdir):
    jobs = [(Q.write_current_bars, Q.current_bars), (Q.write_quote_spreads, Q.quote_spreads),
            (S.write_specimen_label_codes, S.specimen_label_codes),
            (S.write_specimen_norm_sigma_band, S.specimen_norm_sigma_band),
            (S.write_dedupe_specimens, S.dedupe_specimens), (C.write_census_change, C.census_change),
            (I.write_district_csv, I.ingest_district_csv)]
    for write, job in jobs:
        path = f"{workdir}/{job.__name__}"
        write(spark, odd, path)
        write(spark, sf001, path)
        _same(spark.read.parquet(path), job(spark, sf001))


def test_writes_report_observed_counts(spark, odd, workdir):
    null_cells = I.write_specimen_drops(spark, odd, f"{workdir}/drops")
    drops = I.ingest_specimen_drops(spark, odd)
    cond = F.lit(False)
    for c in ["m1", "m2", "n1", "n2", "shape"]:
        cond = cond | F.col(c).isNull()
    assert null_cells == drops.where(cond).count()
    bad_dates = I.write_quote_drops(spark, odd, f"{workdir}/quotes")
    assert bad_dates == I.ingest_quote_drops(spark, odd).where(F.col("trade_date").isNull()).count()
    skipped = S.write_feature_vectors(spark, odd, f"{workdir}/features")
    assert skipped == S.count_skipped_feature_rows(spark, odd)
    assert spark.read.parquet(f"{workdir}/features").count() == S.specimen_feature_vectors(spark, odd).count()


def test_quarantine_split_is_complete(spark, odd, workdir):
    Q.write_quote_quarantine(spark, odd, f"{workdir}/bad", f"{workdir}/good")
    total = spark.read.parquet(f"{odd}/quotes.parquet").count()
    bad = spark.read.parquet(f"{workdir}/bad")
    assert bad.count() + spark.read.parquet(f"{workdir}/good").count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_parsed_ratings_written_once(spark, odd, workdir):
    from cobble.plans.ratings import parse_rating_lines, quarantine_rating_lines, rating_lines
    from cobble.sources.ratings import write_parsed_ratings
    write_parsed_ratings(rating_lines(spark, odd), f"{workdir}/r", f"{workdir}/q")
    _same(spark.read.parquet(f"{workdir}/r"), parse_rating_lines(spark, odd))
    _same(spark.read.parquet(f"{workdir}/q"), quarantine_rating_lines(spark, odd))
