"""Language identification: held-out accuracy and odd texts.  Sentences are made up from common words."""

import random

import numpy as np

from pyspark.sql import functions as F

from cobble.llm.language import LetterRuns, document_languages, fit_prototypes, identify_languages, in_known_language
from cobble.llm.sampling import held_out

WORDS = {"en": "the of and this with from that have were which their there would about water people",
         "de": "der die und nicht eine über für schön haben werden zwischen straße können möchte wasser leute",
         "ru": "что это как его для они была после вода люди время только можно человек"}


def rows(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(4, 60))), lang)
            for i, lang in enumerate(rng.choices(list(WORDS), [8, 1, 1], k=n))]


def test_held_out_accuracy(spark, sf01, tmp_path):
    spark.createDataFrame(rows(600, 1), "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    for folder, least in ((str(tmp_path), 0.99), (sf01, 0.97)):
        truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
        got = document_languages(spark, folder).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
        assert len(got) > 100 and np.mean([r.lang == r.lang_pred for r in got]) >= least


def test_odd_texts_and_columns(spark):
    runs = LetterRuns(1024)
    docs = spark.createDataFrame([*rows(300, 2), (None, "the people", None)], "doc_id long, text string, lang string")
    known = fit_prototypes(docs, runs)
    odd = [(1, None, "x", 5), (2, "", "x", 5), (3, "123 !? 😀", None, None), (None, "Wasser", "x", 5), (5, "вода", "x", 5),
           (6, "THE people " * 50_000, "x", 5), (6, "THE people " * 50_000, "x", 5)]
    got = identify_languages(spark.createDataFrame(odd, "doc_id long, text string, score2 string, language int"), known, runs).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "de", "ru", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got) and got[0].score == 0 and got[5].score > 0.2 and got[0].language == 5
    assert identify_languages(docs, fit_prototypes(docs.limit(0), runs), runs).where("lang_pred <> 'und'").count() == 0


def test_a_language_without_labels_is_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang IS NOT NULL AND length(text) >= 256").withColumn("truth", F.col("lang"))
    for left_out in ("de", "fr"):
        labelled = docs.withColumn("lang", F.when(F.col("truth") != left_out, F.col("truth")))
        kept = in_known_language(labelled).groupBy((F.col("truth") == left_out).alias("out")).count().collect()
        kept, every = {r["out"]: r["count"] for r in kept}, docs.where(docs.truth == left_out).count()
        assert kept.get(True, 0) <= 0.1 * every and kept[False] >= 0.99 * (docs.count() - every)


def test_bundle_is_the_sum_of_bound_letters():
    runs = LetterRuns(512)
    text = np.frombuffer("ab é".encode(), np.uint8)
    _, run, count = runs.counts(text, np.array([0, len(text)]))
    a, b, e, gap = (runs.vectors[runs.symbol[ord(c)]] for c in "abé ")
    bound = [np.roll(x, 2) * np.roll(y, 1) * z for x, y, z in ((gap, a, b), (a, b, gap), (gap, e, gap))]
    counts = np.bincount(run, count, 64**3)
    assert np.allclose(runs.bundle(counts), sum(bound))
    assert sorted(np.rint(runs.products(bound[0])[run])) == sorted(np.dot(bound[0], v) for v in bound)


def test_prototypes_count_every_labelled_text(spark):
    runs = LetterRuns(64)
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), F.lit("the people").alias("text"), F.lit("en").alias("lang"))
    learned = docs.where(~held_out(F.col("doc_id"))).count()
    one = fit_prototypes(docs.where("doc_id = 0"), runs)["en"]
    assert np.allclose(fit_prototypes(docs, runs)["en"], learned * one)
