"""Sharding and distributed row numbers."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cobble.llm.ordering import numbered, running_total
from cobble.llm.sharding import assign_shards, document_shards, in_shards


def test_documents_are_spread_evenly_and_equal_texts_stay_together(spark, tmp_path):
    texts = ["hot copy é"] * 700 + [f"group {i % 60}" for i in range(600)] + [f"single {i}" for i in range(900)] + [None] * 5 + [""] * 3
    rows = [(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text_crc32, r.size) for r in got) == sorted(
        (str(i), zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for i, t, *_ in rows)
    counts, slots, places = Counter(r.shard for r in got), defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(places[zlib.crc32(f"group {i}".encode())]) == 1 for i in range(60)) >= 50
    assert len(places[zlib.crc32("hot copy é".encode())]) <= 10  # it needs 8 shards


def test_documents_that_share_any_line_stay_together(spark):
    rows = [(i, f"common\npassage {i % 100}\nthe longest line of document {i}, which no other has") for i in range(300)]
    rows += [(1000 + i, f"link {i}\nlink {i + 1}\nthe longest line of document {i} in the chain") for i in range(4)]
    places = defaultdict(set)
    for r in in_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect():
        places["chain" if r.doc_id >= 1000 else r.doc_id % 100].add(r.shard)
    assert sum(len(places[i]) == 1 for i in range(100)) >= 85 and len(places["chain"]) <= 2


def test_few_rows_and_none(spark):
    rows = spark.range(3).withColumn("t", F.lit("a"))
    assert sorted(Counter(r.shard for r in assign_shards(rows, F.col("t"), 5).collect()).values()) == [1, 1, 1]
    assert assign_shards(rows.limit(0), F.col("t")).count() == 0


def test_numbers_and_totals(spark):
    rows = spark.range(20_000).select(F.lit(7).alias("key"), ((F.col("id") * 7919) % 20_000).alias("id"), F.lit(None).cast("int").alias("x"))
    got = running_total(numbered(rows, "key", "id"), "id").orderBy("position").collect()
    assert [r.position for r in got] == [r.id for r in got] == list(range(20_000))
    assert all(r.before == r.id * (r.id - 1) // 2 for r in got)
