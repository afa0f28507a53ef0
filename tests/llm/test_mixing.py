"""Mixing: every prefix of the schedule holds each source's share to within one block."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cobble.llm.mixing import cycle_schedule, document_mix, mix_sources


def test_schedule_meets_all_deadlines(spark):
    for slots in ([1], [1, 1], [5, 3, 2, 1, 1], [997, 1, 1, 1], [333, 333, 334], [7, 11, 13, 17, 19, 23]):
        rows = cycle_schedule(spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(slots)], "source string, slots long")).collect()
        cycle = sum(slots)
        assert sorted(r["at"] for r in rows) == list(range(cycle)) and all(r.release <= r["at"] < r.deadline for r in rows)
        done = Counter()
        for t, r in enumerate(sorted(rows, key=lambda r: r["at"]), 1):
            done[r.source] += 1
            assert all(abs(done[f"s{i}"] - n * t / cycle) < 1 for i, n in enumerate(slots))


def test_weights_hold_until_a_source_runs_out(spark):
    sizes = {"web": 3000, "books": 1500, "code": 900}
    rows = [(i, s, 10) for s, n in sizes.items() for i in range(n)] + [(None, None, None), (1, "web", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("slot", F.lit("x"))
    got = mix_sources(docs, weights={"web": 0.5, "books": 0.3, "code": 0.2}, block=100, cycle=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(rows))) and sorted(map(str, ((r.doc_id, r.source) for r in got))) == sorted(str(r[:2]) for r in rows)
    blocks = defaultdict(set)
    for r in got:
        assert r.release <= r.slot < r.deadline
        blocks[r.slot].add(r.source)
    assert all(len(s) == 1 for s in blocks.values())
    done = Counter()
    for slot in range(440):  # 90 blocks of code last for 450 slots
        done.update(blocks[slot])
        assert all(abs(done[s] - w * (slot + 1) * 10 / 11) <= 1 for s, w in (("web", 0.5), ("books", 0.3), ("code", 0.2)))


def test_weights_hold_beside_thousands_of_small_sources(spark):
    small = 5000
    docs = spark.range(3 * small).select(F.when(F.col("id") < small, "web").otherwise(F.concat(F.lit("s"), F.col("id") % small)).alias("source"), F.lit(10).alias("size"))
    for weights in ({"web": 0.5} | {f"s{i}": 0.5 / small for i in range(small)}, {"web": 0.5, "s0": 0.5}):
        given = mix_sources(docs, weights=weights, block=10).where(F.col("slot") < 2 * small)
        assert given.where("slot < release OR slot >= deadline").isEmpty()
        done = Counter(r.source for r in given.where(F.col("slot") < small).collect())
        assert abs(done["web"] - small / 2) <= 0.002 * small and done["s1"] <= 1


def test_documents(spark, odd, sf001):
    for folder in (odd, sf001):
        got = document_mix(spark, folder)
        assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count() == got.select("position").distinct().count()
    assert mix_sources(spark.createDataFrame([], "source string, size long")).count() == 0
