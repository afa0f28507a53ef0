import pytest

from cobble.plans import census as C
from cobble.plans.census import census_change_of
from tests.oracle import assert_matches

NAMES = ["census_change", "census_change_stats", "census_top_growth", "census_total_check"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_census_jobs_match_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_matches(getattr(C, name)(spark, base), getattr(C, name.upper() + "_SQL"), base)


def test_change_is_exact_for_large_counts(spark):
    df = spark.createDataFrame([("a", 16777216, 2 ** 40, 16777217, 2 ** 40 + 1), ("合計", 1, 1, 1, 1),
                                ("b", None, 1, 2, 0), ("c", -2 ** 63, 1, 2 ** 63 - 1, 1)],
                               "city string, house_100 bigint, people_100 bigint, house_107 bigint, people_107 bigint")
    got = {r["city"]: (r["house_change"], r["people_change"]) for r in census_change_of(df).collect()}
    assert got == {"a": (1, 1), "b": (None, -1), "c": (None, 0)}
