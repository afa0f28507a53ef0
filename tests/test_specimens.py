import math

import pytest

from cobble.plans import specimens as S
from tests.oracle import assert_matches

NAMES = ["specimen_sql_filter", "specimen_ratio_filter", "specimen_label_codes", "specimen_norm_sigma_band",
         "specimen_sigma_band_by_shape", "specimen_product_ranks", "specimen_rows_at_extreme",
         "specimen_scatter_grid", "describe_specimens", "describe_specimens_by_shape", "shape_counts",
         "shape_label_index", "dedupe_specimens", "specimen_feature_vectors", "specimen_holdout_split",
         "specimen_norm_stats"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_specimen_jobs_match_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_matches(getattr(S, name)(spark, base), getattr(S, name.upper() + "_SQL"), base)


def test_preview_rows_come_from_the_filter(spark, odd):
    full = [tuple(r) for r in S.specimen_sql_filter(spark, odd).drop("specimen_id").collect()]
    preview = [tuple(r) for r in S.specimen_sql_preview(spark, odd).collect()]
    assert len(preview) == min(5, len(full))
    for row in preview:
        assert preview.count(row) <= full.count(row)


def test_sql_filter_is_pushed_to_the_scan(spark, sf001):
    plan = S.specimen_sql_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(m1), IsNotNull(m2), LessThan(m1,5.0), GreaterThan(m2,3.0)]" in plan


def test_quartiles_within_rank_window(spark, odd):
    rows = S.specimens(spark, odd).collect()
    for r in S.approx_specimen_quartiles(spark, odd).collect():
        values = sorted(x[r["column_name"]] for x in rows
                        if x[r["column_name"]] is not None and not math.isnan(x[r["column_name"]]))
        n = len(values)
        assert r["n"] == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.005 * n


def test_split_does_not_depend_on_partitioning(spark, odd):
    df = S.specimens(spark, odd)
    one = S.holdout_split_of(df.coalesce(1)).select("specimen_id", "split").collect()
    many = S.holdout_split_of(df.repartition(7)).select("specimen_id", "split").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    share = sum(1 for r in one if r["split"] == "train") / len(one)
    assert 0.6 < share < 0.8


def test_label_codes_normalize_case_and_spaces(spark):
    from cobble.functions.columns import category_code
    df = spark.createDataFrame([(" LIRIO-RUBRA ",), ("lirio-lutea",), ("lirio-alba",), (None,), ("lirio rubra",)],
                               "shape string")
    assert [r[0] for r in df.select(category_code("shape")).collect()] == [1, 2, 0, 0, 0]


def test_feature_vectors_skip_unusable_rows(spark, odd):
    total = S.specimens(spark, odd).count()
    kept = S.specimen_feature_vectors(spark, odd).count()
    assert kept + S.count_skipped_feature_rows(spark, odd) == total


def test_float_inputs_give_double_product_and_ratio(spark):
    from cobble.functions.columns import product, ratio
    df = spark.createDataFrame([(1.1, 3.0), (2.5, 0.0)], "a float, b float")
    out = df.select(product("a", "b").alias("p"), ratio("a", "b").alias("r"))
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "double"]
    rows = out.collect()
    assert rows[1]["r"] is None and abs(rows[0]["r"] - float(df.first()["a"]) / 3.0) < 1e-12
