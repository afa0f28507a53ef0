"""The pipeline on a small table and each stage on odd rows.  Texts are made up for the tests."""

import random

import pytest

import corpus_pipeline


def test_pipeline_keeps_clean_documents_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    assert len(rows) == len({r.doc_id for r in rows}) and 0.5 * docs.count() < len(rows) < docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in rows) and len({r.text for r in rows}) == len(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, sf001, name, stage):
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice("the people went down to water and came back with many things over there".split()) for _ in range(n))
    rows = [(i, some(40), "en", rng.choice(["web", None, "books"]), 1, "x", 2) for i in range(60)]
    rows += [(100, None, "en", "web", None, None, None), (101, "", None, None, 0, "x", 1), (None, some(40), None, "web", 9, "x", 1),
             (0, rows[0][1], "en", "web", 1, "x", 2), (102, some(30_000), "en", "web", 1, "x", 2), (None, None, None, None, None, None, None)]
    rows.append((0, some(40), "en", "web", 1, "x", 2))  # another text of the same id
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, slot int")
    found = stage(spark, docs, sf001)
    got = found.collect()
    last = name == corpus_pipeline.STAGES[-1][0]
    assert set(found.columns) == {*docs.columns, *(["shard"] if last else [])}
    assert {f"{r.doc_id}" for r in got} >= {str(i) for i in range(60)} and len(got) <= len(rows)
    assert len(got) == len(rows) - {"known_language": 3, "without_near_duplicates": 1}.get(name, 0)
    if last:
        places = [(r.shard, r.slot) for r in got]
        assert len(set(places)) == len(got)
    assert stage(spark, docs.limit(0), sf001).count() == 0
