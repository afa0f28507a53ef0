"""Benchmark search against a word-by-word comparison.  All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cobble.llm.contamination import benchmark_contamination, find_items, without_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for p in range(len(doc) - size + 1):
                if doc[p:p + size] == item[i:i + size]:
                    hit |= set(range(p, p + size))
                    found.add(str(item_id))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def tables(short_items=True):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["alpha", "Beta", "gämma", "42", "ΔX", "no", "to", "日本"]) for _ in range(n))
    items = [(i, some(rng.randint(12, 30))) for i in range(12)] + [(100, None), (101, ""), (102, "..."), (None, "alpha")]
    if short_items:
        items += [(200, "single"), (201, "three Short words"), (202, "three short words")]
    texts = [None, "", "!?", "a single word", "Three, short\nWORDS three short words", some(4000), "single"]
    for i in range(60):
        item = words(rng.choice(items[:12])[1])
        a = rng.randint(0, len(item) - 9)
        texts.append(some(rng.randint(0, 40)) + "--" + ", ".join(item[a:a + rng.randint(8, 20)]).upper() + "--" + some(rng.randint(0, 40)))
    return [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, items[0][1], 0)], items


def test_equals_plain_comparison(spark, tmp_path):
    for name, short in (("short", True), ("long", False)):
        docs, items = tables(short)
        spark.createDataFrame(docs, "doc_id long, text string, matches int").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        got = benchmark_contamination(spark, f"{tmp_path}/{name}").drop("matches").collect()
        known = [x for x in items if x[0] is not None]
        assert sorted(map(str, map(tuple, got))) == sorted(str((i, *plain(t, known))) for i, t, _ in docs)
        assert 0 < sum(r.contaminated for r in got) < len(got)


def test_blocks_of_items_and_removal(spark):
    docs, items = tables()
    docs = spark.createDataFrame(docs, "doc_id long, text string, row int")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = {(r.doc_id, frozenset(r.matches)) for r in find_items(docs, items).collect()}
    assert {(r.doc_id, frozenset(r.matches)) for r in find_items(docs, items, item_block=500).collect()} == whole
    clean = without_items(docs, items, item_block=500)
    assert clean.schema == docs.schema
    numbered = items.withColumn("item_id", F.monotonically_increasing_id())  # one item has no id, and counts all the same
    hit = {r.doc_id for r in find_items(docs, numbered).collect() if r.matches}
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r.doc_id) for r in docs.collect() if r.doc_id not in hit)


def test_empty_tables(spark):
    docs, items = tables()
    some, none = spark.createDataFrame(docs, "doc_id long, text string, x int"), spark.createDataFrame([], "item_id long, text string")
    assert without_items(some, none).count() == len(docs)
    assert find_items(some.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
