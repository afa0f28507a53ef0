import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cobble.models import classify, cluster, many_labels
from cobble.plans.quotes import current_bars
from cobble.plans.ratings import parsed_ratings


@pytest.fixture(scope="module")
def tree_run(spark, sf01):
    return classify.species_tree(spark, sf01)


@pytest.fixture(scope="module")
def logistic_run(spark, sf01):
    return classify.species_logistic(spark, sf01)


def test_species_tree_accuracy(tree_run):
    acc = tree_run.accuracy().first()
    assert acc["accuracy"] >= 0.90 and acc["n_total"] > 0
    assert tree_run.misclassified().count() == acc["n_errors"]


def test_species_logistic_accuracy_and_probabilities(logistic_run):
    acc = logistic_run.accuracy().first()
    assert acc["accuracy"] >= 0.90
    probs = logistic_run.scored.select(classify.vector_to_array("probability").alias("p")).collect()
    assert all(abs(sum(r["p"]) - 1.0) < 1e-9 for r in probs)
    labels = logistic_run.model.stages[0].labels
    assert labels[0] == "lirio-rubra" or labels[0] == "lirio-alba"


def test_direction_models(spark, sf01):
    for kind, floor in [("logistic", 0.80), ("tree", None)]:
        scored = classify.direction_models(spark, sf01, kind)
        acc = classify.direction_accuracy(scored).first()
        counts = [r["count"] for r in scored.groupBy("direction").count().collect()]
        majority = max(counts) / sum(counts)
        assert acc["accuracy"] > majority
        if floor:
            assert acc["accuracy"] >= floor
        assert classify.direction_misclassified(scored).count() == acc["n_errors"]


def test_empty_scored_table_has_null_accuracy(spark):
    from cobble.models.evaluate import accuracy_report
    empty = spark.createDataFrame([], "label string, predicted string")
    row = accuracy_report(empty).first()
    assert row["n_total"] == 0 and row["accuracy"] is None


def test_kmeans_laws(spark, sf01):
    assigned = cluster.specimen_kmeans_assign(spark, sf01)
    from cobble.plans.specimens import specimens, MEASURES
    rows = specimens(spark, sf01).join(assigned.select("specimen_id", "cluster").distinct(), "specimen_id")
    pts = [([r[c] for c in MEASURES], r["cluster"]) for r in rows.collect()]
    assert {c for _, c in pts} == {0, 1, 2}
    means = {}
    for k in range(3):
        members = [p for p, c in pts if c == k]
        means[k] = [sum(v[i] for v in members) / len(members) for i in range(4)]
    near = sum(1 for p, c in pts
               if min(range(3), key=lambda k: sum((a - b) ** 2 for a, b in zip(p, means[k]))) == c)
    assert near >= 0.99 * len(pts)


def test_cluster_accuracy_definitions(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("a", 1), ("b", 1), ("b", 0)], "label string, cluster int")
    got = {r["label"]: (r["expected_cluster"], r["n_rows"], r["errors"], r["accuracy"])
           for r in cluster.cluster_class_accuracy(df).collect()}
    assert got == {"a": (0, 3, 1, 1 - 1 / 3), "b": (0, 2, 1, 0.5)}
    fixed = {r["label"]: (r["expected_cluster"], r["errors"])
             for r in cluster.cluster_class_accuracy(df, mapping={"a": 1, "b": 1}).collect()}
    assert fixed == {"a": (1, 2), "b": (1, 1)}


def test_permuted_cluster_ids_give_the_same_accuracy(spark):
    rows = [("x", 0)] * 5 + [("y", 1)] * 5
    a = spark.createDataFrame(rows, "label string, cluster int")
    b = spark.createDataFrame([(l, 1 - c) for l, c in rows], "label string, cluster int")
    acc = lambda df: sorted((r["label"], r["accuracy"]) for r in cluster.cluster_class_accuracy(df).collect())
    assert acc(a) == acc(b) == [("x", 1.0), ("y", 1.0)]


def test_point_centers_are_means(spark, sf001):
    rows = cluster.point_kmeans_centers(spark, sf001).orderBy("cluster").collect()
    assert [r["cluster"] for r in rows] == [0, 1] and rows[0]["x"] <= rows[1]["x"]
    assert rows[0]["cost"] == rows[1]["cost"]
    from cobble.plans.points import parse_point_lines
    pts = [list(r["features"]) for r in parse_point_lines(spark, sf001).collect()]
    assert sum(r["n_points"] for r in rows) == len(pts)
    centers = [(r["x"], r["y"], r["z"]) for r in rows]
    members = {0: [], 1: []}
    for p in pts:
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers]
        members[min(range(2), key=lambda i: (d[i], i))].append(p)
    for k, c in enumerate(centers):
        mean = [sum(p[i] for p in members[k]) / len(members[k]) for i in range(3)]
        assert all(abs(m - v) <= 1e-6 * max(1.0, abs(v)) for m, v in zip(mean, c))
        assert rows[k]["n_points"] == len(members[k])


def test_cost_curve_decreases(spark, sf001):
    costs = [r["cost"] for r in cluster.kmeans_cost_curve(spark, sf001, ks=[1, 2, 3]).orderBy("k").collect()]
    assert costs[0] > costs[1] >= costs[2] * 0.999


class Factors:
    """Stands in for a fitted model: its two factor tables."""

    def __init__(self, spark, users, items):
        self.userFactors, self.itemFactors = (spark.createDataFrame(t, "id int, features array<float>") for t in (users, items))


def test_cost_curve_k1_is_exact(spark, sf001):
    import numpy as np
    from cobble.plans.points import parse_point_lines
    pts = np.array([list(r["features"]) for r in parse_point_lines(spark, sf001).collect()])
    expected = float(((pts - pts.mean(axis=0)) ** 2).sum())
    got = cluster.kmeans_cost_curve(spark, sf001, ks=[1]).first()["cost"]
    assert abs(got - expected) <= 1e-9 * expected


def test_kmeans_cost_close_to_best_of_ten_seeds(spark, sf01):
    from cobble.plans.specimens import MEASURES, specimens, usable_measures
    rows = specimens(spark, sf01).where(usable_measures())

    def own_cost(assigned):
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"mu_{c}") for c in MEASURES])
        dist = sum((F.col(c) - F.col(f"mu_{c}")) ** 2 for c in MEASURES)
        return assigned.join(means, "cluster").agg(F.sum(dist)).first()[0]

    ours = own_cost(cluster.kmeans_assign_of(rows, MEASURES, 3, 1))
    best = min(own_cost(cluster.kmeans_assign_of(rows, MEASURES, 3, seed)) for seed in range(2, 12))
    assert ours <= 1.2 * best


def test_landed_specimens_get_the_species_of_their_measures(spark, sf01):
    rows = classify.score_landed_specimens(spark, sf01).collect()
    known = {r.label for r in classify.labeled_specimens(spark, sf01).select("label").distinct().collect()}
    pairs = [(r["shape"].strip(" ").lower(), r.predicted) for r in rows if r["shape"] and r.predicted]
    pairs = [p for p in pairs if p[0] in known]
    assert {r.predicted for r in rows} <= {None, *known} and None in {r.predicted for r in rows}
    assert len(pairs) > 50 and sum(a == b for a, b in pairs) >= 0.9 * len(pairs)


def test_later_prices_never_change_a_forecast(spark, sf01):
    bars = current_bars(spark, sf01)
    known = {(r.ticker, r.trade_date): r for r in classify.forecast_next_day(bars).collect()}
    cut = sorted(day for _, day in known)[len(known) // 2]
    changed = bars
    for c in ("open", "high", "low", "close"):
        other = F.when(F.col("trade_date") > F.lit(cut), F.col(c) * (1 + F.rand(4))).otherwise(F.col(c))
        changed = changed.withColumn(c, other)
    again = [r for r in classify.forecast_next_day(changed).collect() if r.trade_date <= cut]
    assert again and all(known[r.ticker, r.trade_date].predicted == r.predicted for r in again)
    report = classify.forecast_report(classify.forecast_next_day(bars)).first()
    assert report.n_total == len(known) and 0.5 <= report.commoner_share <= 1
    assert report.n_errors == sum(r.predicted != r.next_direction for r in known.values())


def test_forecasts_of_short_histories(spark):
    rows = [("ONE", 1, 5.0), ("ONE", 2, 6.0), *[("SAME", day, 9.0) for day in range(1, 12)], ("LAST", 1, 5.0)]
    bars = spark.createDataFrame(rows, "ticker string, day int, close double").select(
        "ticker", F.date_add(F.lit("2024-01-01"), "day").alias("trade_date"), *[F.lit(5.0).alias(c) for c in ("open", "high", "low")], "close")
    got = [(r.ticker, r.trade_date.day, r.next_direction, r.predicted) for r in classify.forecast_next_day(bars).orderBy("ticker", "trade_date").collect()]
    assert got == [("ONE", 2, 1, None), ("SAME", 9, 1, 1), ("SAME", 10, 1, 1), ("SAME", 11, 1, 1)]


def test_better_species_classifier_is_chosen_and_saved(spark, sf01, workdir):
    rows = classify.choose_species_classifier(spark, sf01, f"{workdir}/model").toPandas()
    errors = rows.groupby("classifier")[["n_errors", "n_test"]].sum()
    assert (errors["n_errors"] <= 0.1 * errors["n_test"]).all() and (errors["n_test"] == classify.labeled_specimens(spark, sf01).count()).all()
    chosen, = rows[rows["chosen"]]["classifier"].unique()
    assert errors["n_errors"][chosen] == errors["n_errors"].min()
    assert (chosen == "tree") == ("Tree" in type(classify.PipelineModel.load(f"{workdir}/model").stages[-1]).__name__)


@pytest.fixture(scope="module")
def typed_labels(spark):
    """Made-up measures of four common labels, with 150 labels that occur once, one far outlier and a label without rows."""
    rng = np.random.default_rng(5)
    common = rng.integers(0, 4, 60_000)
    x = rng.normal(size=(4, 4))[common] * 2 + rng.normal(size=(60_000, 4)) * [1, 2, 0.5, 1] + [5, 0, 0, 1]
    x[7] = [90, 5, -40, 3]
    labels = common.astype(float)
    labels[-150:] = np.arange(5, 155)
    frame = spark.createDataFrame(pd.DataFrame(x, columns=list("abcd")).assign(label=labels)).repartition(3)
    return VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(frame).select("label", "features").persist()


def test_regression_with_many_rare_labels_equals_the_plain_one(typed_labels):
    settings = {"family": "multinomial", "maxIter": 100, "regParam": 0.001}
    plain, model = LogisticRegression(**settings).fit(typed_labels), many_labels.ManyLabelRegression(**settings).fit(typed_labels)
    assert model.numClasses == plain.numClasses == 155
    found = [m.transform(typed_labels).select("prediction", vector_to_array("probability").alias("p")).toPandas() for m in (plain, model)]
    assert (found[0]["prediction"] != found[1]["prediction"]).mean() < 1e-3
    p, q = (np.stack(f["p"]) for f in found)
    assert np.abs(p - q).max() < 0.01 and np.allclose(q.sum(axis=1), 1, atol=1e-9) and q[:, 4].max() < 1e-100
    assert np.allclose(q.sum(axis=0)[5:], 1, atol=0.05)  # each rare label keeps its own share


def test_rare_labels_cost_no_comparison_with_each_row(typed_labels):
    rng = np.random.default_rng(6)
    weights, constants = np.concatenate([rng.normal(size=(4, 4)), 1e-3 * rng.normal(size=(3000, 4))]), np.append(np.zeros(4), rng.normal(size=3000) - 9)
    degree, rare = many_labels.rare_labels(weights)
    assert rare.sum() == 3000 and 1 <= degree <= 4
    blocks = many_labels.packed(typed_labels, "features", np.array([5.0, 0, 0, 1]), np.eye(4) / 3)
    x = (np.stack([r.features.toArray() for r in typed_labels.select("features").collect()]) - [5, 0, 0, 1]) / 3
    total, share, pull = many_labels.totals_of(blocks, weights, constants)
    want = many_labels.row_sums(x.T, weights, constants)
    assert np.allclose(np.concatenate([[total], share, pull.ravel()]), want, rtol=1e-6, atol=1e-6)


def test_cross_validation_fits_many_rare_labels_without_comparing_each(spark, monkeypatch):
    """Made-up specimens: two common labels and 70 that occur once."""
    rng = np.random.default_rng(8)
    first = rng.integers(0, 2, 7000)
    rows = pd.DataFrame(rng.normal(size=(7000, 4)) + 6 * first[:, None], columns=classify.MEASURES)
    rows["label"] = [f"typed {i}" if i < 70 else f"kind {k}" for i, k in enumerate(first)]
    fits, weights = [], many_labels.ManyLabelRegression._weights
    monkeypatch.setattr(many_labels.ManyLabelRegression, "_weights", lambda self, data, n: fits.append(n) or weights(self, data, n))
    found = classify.cross_validated(spark.createDataFrame(rows.assign(specimen_id=range(7000)))).toPandas()
    assert fits == [72] * 5
    assert found.groupby("classifier")["n_test"].sum().tolist() == [7000, 7000]
    assert (found.groupby("classifier")["n_errors"].sum() <= 100).all() and found["chosen"].sum() == 5
