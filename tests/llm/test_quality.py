"""Quality and severity models: held-out accuracy and odd texts.  Sentences, insults and labels are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from cobble.llm.quality import document_quality, fit_quality, score_quality
from cobble.llm.toxicity import fit_severity, score_severity

ODD = [(1, None, 5), (2, "", 5), (3, "😀", None), (None, "some words", 5), (4, "long " * 100_000, 5), (4, "long " * 100_000, 5)]


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = document_quality(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_quality_of_odd_texts(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score int")
    got = score_quality(odd, fit_quality(docs, labels)).collect()
    assert [r.score for r in got[:2]] == [0, 0] and all(0 <= r.score <= 1 for r in got) and got[4] == got[5]
    assert all(0 <= r.score <= 1 for r in score_quality(odd, fit_quality(docs, labels.limit(0))).collect())


def graded(n, seed):
    """Texts with up to three of some invented insults, graded by their number."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = [f"word{rng.randrange(2000)}" for _ in range(rng.randint(5, 80))] + rng.sample(["blorp", "Snarg", "fimble", "DROOK"], grade)
        rows.append((i, " ".join(rng.sample(words, len(words))), grade))
    return rows


def test_severity_follows_the_grades(spark):
    train, test = (spark.createDataFrame(graded(n, n), "doc_id long, text string, grade int") for n in (3000, 600))
    model = fit_severity(train, train)
    assert (np.diff(model.thresholds) > 0).all()
    rows = score_severity(test.withColumnRenamed("grade", "truth"), model).collect()
    assert np.mean([r.grade == r.truth for r in rows]) >= 0.95 and np.mean([abs(r.severity - r.truth) for r in rows]) < 0.2


def test_severity_of_odd_texts(spark):
    train = spark.createDataFrame([*graded(500, 1), (None, "x", 1), (7, "x", None)], "doc_id long, text string, grade int")
    odd = spark.createDataFrame(ODD, "doc_id long, text string, severity string")
    got = score_severity(odd, fit_severity(train, train)).collect()
    assert len(got) == len(ODD) and all(0 <= r.severity <= 3 for r in got) and got[0].severity == got[1].severity
    assert score_severity(odd, fit_severity(train, train.where(F.lit(False)))).count() == len(ODD)
