"""Mixing document sources to target weights by Pfair scheduling.

Every source is cut into blocks of equal size.  With a share w of the mix, its
k-th block (from 0) may not run before slot floor(k / w), its release, and has to
run by slot ceil((k + 1) / w), its deadline.  Taking the released block with the
earliest deadline in every slot meets all deadlines, so after any number of slots
each source has had its share to within less than one block.

Sources of the same weight, to half a percent, take turns: m of them are scheduled
as one group with their joint share W, and the k-th block of the j-th member is the
group's block k m + j, whose release and deadline lie within the member's own.  So
however many sources there are, only as many groups as weights differ are scheduled.

The groups' shares are whole numbers of slots in a cycle, so the schedule repeats: it
is made once for one cycle, and a block's slot follows from its number.  Every
document is kept.  When a source has run out, its slots stay empty and the others go
on in their proportions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import saved
from ..tables import read_table
from .columns import with_row_number
from .ordering import numbered, running_total

BLOCK_BYTES = 1 << 20
#: Slots in a cycle, at least.
CYCLE = 1000
#: The cycle grows until the smallest group has so many slots, or until there are ``SLOTS_PER_GROUP`` for each group:
#: a group that is still too small for a slot gets one, which takes at most 1 % from the others altogether.
LEAST_SLOTS, SLOTS_PER_GROUP = 10, 100
#: Weights whose logarithms round to the same multiple of one in this count as equal.
WEIGHT_STEPS = 100
#: The group of all sources without a weight.
NO_WEIGHT = -(1 << 62)
#: Without given weights a source counts with its size to this power, which lifts small sources.
FLATTENING = 0.7


def cycle_schedule(sources: DataFrame) -> DataFrame:
    """(source, slots, cycle, turn, release, deadline, at) for every block of one cycle, from (source, slots).

    ``at`` is the slot given to a source's ``turn``-th block by earliest deadline
    first.  Every slot depends on the one before, so the driver goes through them
    with a heap; ``sources`` has one row per source or group of sources.
    """
    rows = sorted(((r["source"], r["slots"]) for r in sources.select("source", "slots").collect() if r["slots"] > 0), key=lambda r: (r[0] is not None, r[0]))
    cycle = sum(slots for _, slots in rows)
    released = defaultdict(list, {0: [(-(-cycle // slots), i, 0) for i, (_, slots) in enumerate(rows)]})
    ready: list[tuple[int, int, int]] = []
    made = []
    for at in range(cycle):
        for block in released.pop(at, ()):
            heapq.heappush(ready, block)
        deadline, i, turn = heapq.heappop(ready)
        slots = rows[i][1]
        made.append((i, turn, turn * cycle // slots, deadline, at))
        if turn + 1 < slots:
            released[max(at + 1, (turn + 1) * cycle // slots)].append((-(-(turn + 2) * cycle // slots), i, turn + 1))
    number, *columns = zip(*made, strict=True) if made else [()] * 5
    table = pa.table([pa.array(x, pa.int64()) for x in ([rows[i][1] for i in number], [cycle] * len(made), *columns)],
                     ["slots", "cycle", "turn", "release", "deadline", "at"])
    kind = pa.string() if sources.schema["source"].dataType.typeName() == "string" else pa.int64()
    return sources.sparkSession.createDataFrame(table.add_column(0, "source", pa.array([rows[i][0] for i in number], kind)))


def mix_sources(docs: DataFrame, source: str = "source", size: str = "size", weights: Mapping[str, float] | None = None,
                block: int = BLOCK_BYTES, cycle: int = CYCLE) -> DataFrame:
    """``docs`` with ``block``, ``release``, ``deadline``, ``slot`` and ``position``, the place in the mix from 0 without gaps.

    ``weights`` gives shares by source; sources not named there share one slot in
    every ``cycle`` others.  Null counts as a source of its own.  Within a source, documents come in a random but repeatable order.
    A document belongs to the block in which it starts.  The columns of ``docs``
    are sorted and joined here, so pass ids and sizes, not texts.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.to_json(F.struct(F.col(source).alias("s"))).alias("source"),
                       F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(1)).cast("long").alias("size"), F.monotonically_increasing_id().alias("row"))
    placed = saved(running_total(numbered(rows, "source", F.xxhash64("row"), "row"), "size"), "source-order")
    totals = placed.groupBy("source").agg(F.sum("size").alias("bytes"), F.min("before").alias("start"))
    if weights is None:
        weight = F.pow("bytes", F.lit(FLATTENING))
    else:
        given = F.from_json(F.lit("{}"), "map<string,double>") if not weights else F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
        weight = F.coalesce(F.element_at(given, F.get_json_object("source", "$.s")), F.lit(0.0))
    weight_class = F.when(F.col("weight") > 0, F.round(F.ln("weight") * WEIGHT_STEPS).cast("long"))
    alike = Window.partitionBy("group")
    members = saved(totals.withColumn("weight", weight).withColumn("group", F.coalesce(weight_class, F.lit(NO_WEIGHT)))
                    .withColumn("member", F.row_number().over(alike.orderBy("source")) - 1)
                    .withColumn("members", F.count("*").over(alike)), "source-weights")  # one row per source
    groups = members.groupBy("group").agg(F.sum("weight").alias("weight"))
    whole = groups.agg(F.sum("weight").alias("all"), F.count("*").alias("groups"))
    share = F.when(F.col("weight") > 0, F.col("weight") / F.col("all")).otherwise(1 / cycle)
    shares = groups.join(F.broadcast(whole)).select("group", "groups", share.alias("share"))
    grown = shares.agg(F.greatest(F.lit(cycle), F.least(F.ceil(LEAST_SLOTS / F.min("share")), F.max("groups") * SLOTS_PER_GROUP)).alias("length"))
    slots = F.greatest(F.lit(1), F.round(F.col("share") * F.col("length"))).cast("long")
    schedule = saved(cycle_schedule(shares.join(F.broadcast(grown)).select(F.col("group").alias("source"), slots.alias("slots")))
                     .withColumnRenamed("source", "group"), "schedule")
    sources = members.join(schedule.select("group", "slots", "cycle").distinct(), "group").select(
        "source", "start", "group", "member", "members", "slots", "cycle")

    # The tables sent to the tasks have a row per source and a row per slot of the cycle.
    blocks = (placed.join(F.broadcast(sources), "source").withColumn("block", F.expr(f"(before - start) div {block}"))
              .withColumn("_joint", F.expr("block * members + member")).withColumn("turn", F.expr("_joint % slots"))
              .join(F.broadcast(schedule.drop("slots", "cycle")), ["group", "turn"])
              .withColumn("_first", F.expr("_joint div slots") * F.col("cycle")))
    timed = blocks.select("doc", "row", "before", "block", *[(F.col("_first") + F.col(c)).alias(n) for c, n in
                                                             (("release", "release"), ("deadline", "deadline"), ("at", "slot"))])
    made = ["block", "release", "deadline", "slot", "position"]
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in made]
    return numbered(timed, "slot", "before", "row").select(*kept, *made)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order in which to read all documents so that sources keep their flattened shares throughout."""
    docs = read_table(spark, base_dir, "documents")
    return mix_sources(docs.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")))


def in_mixed_order(docs: DataFrame, text: str = "text", source: str = "source", weights: Mapping[str, float] | None = None) -> DataFrame:
    """All documents, sorted so that files written from them and read in order give the mix."""
    rows = with_row_number(docs)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")
    order = mix_sources(rows.select("_row", F.col(source).alias("source"), size), weights=weights).select("_row", F.col("position").alias("_position"))
    return rows.join(order, "_row").repartitionByRange("_position").sortWithinPartitions("_position").select(docs.columns)
