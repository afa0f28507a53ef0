"""Even shards that keep linked documents together, by balanced label propagation.

Documents start where the rarest of their link keys hashes to, so that most linked
ones are together from the beginning; groups too large for a shard start spread
evenly.  In every round each link key votes for the shard
that holds most of its documents, with the share of them that are there, and each
linked document wishes to be in the shard with the most votes of its keys.  A shard takes wishing documents up
to its quota, those of larger groups first; the others fill the places left free,
group by group, so that a group too large for one shard is cut into few parts.
Documents without neighbours go where there is room at the end.
After every round the shards' document counts differ by at most one.

Links are given as groups: all documents with the same key are neighbours, and a
document may have many keys.  Only counts per group and shard are made, never pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..storage import saved
from ..tables import read_table
from .columns import with_row_number
from .ordering import numbered

SHARDS, ROUNDS = 24, 3


def propagate(placed: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """One round over (row, shard) with links (row, group): the same rows with new shards of even size."""
    counts = links.join(placed, "row").groupBy("group", "shard").agg(F.count("*").alias("n"))
    most = F.max_by("shard", F.col("n") * shards + F.col("shard"))
    # Written first, so that the join below can split a group that holds many rows.
    majority = saved(counts.groupBy("group").agg(F.sum("n").alias("members"), most.alias("wish"), F.expr("max(n) * 1000000 div sum(n)").alias("vote")), "shard-votes")
    votes = links.join(majority, "group").groupBy("row", "wish").agg(F.sum("vote").alias("votes"), F.max(F.struct("vote", "members", "group")).alias("link"))
    best = votes.groupBy("row").agg(F.max(F.struct("votes", "wish", "link")).alias("best"))
    wishes = placed.join(best, "row", "left").select(
        "row", "shard", F.coalesce("best.wish", F.lit(shards)).alias("wish"), F.coalesce("best.link.members", F.lit(1)).alias("members"),
        F.coalesce("best.link.group", F.xxhash64("row")).alias("group"))
    ranked = saved(numbered(wishes, "wish", F.desc("members"), "group", "row"), "shard-wishes")

    # One row with the plan for all shards: what each may keep, and where its overflow goes.
    # The entry after the last shard is for rows without a wish.
    wanted = F.array_sort(F.collect_list(F.struct("wish", "n")))
    total = ranked.groupBy("wish").agg(F.count("*").alias("n")).agg(F.map_from_entries(wanted).alias("wanted"), F.sum("n").alias("rows"))
    every = F.sequence(F.lit(0), F.lit(shards))
    plan = total.select("rows", F.transform(every, lambda s: F.coalesce(F.element_at("wanted", s), F.lit(0))).alias("wanted"),
                        F.transform(every, lambda s: F.when(s < shards, F.expr(f"rows div {shards}") + (s < F.col("rows") % shards).cast("long"))
                                    .otherwise(0)).alias("quota"))

    def added_up(values: Column) -> Column:
        """For each entry, the sum of all earlier ones."""
        return F.transform(every, lambda s: F.aggregate(F.slice(values, 1, s), F.lit(0).cast("long"), lambda a, x: a + x))

    plan = plan.select("quota", added_up(F.col("wanted")).alias("first"),
                       added_up(F.zip_with("wanted", "quota", lambda w, q: F.greatest(w - q, F.lit(0)))).alias("over"),
                       added_up(F.zip_with("wanted", "quota", lambda w, q: F.greatest(q - w, F.lit(0)))).alias("free"))
    place = F.col("position") - F.get("first", F.col("wish"))
    spare = place - F.get("quota", F.col("wish")) + F.get("over", F.col("wish"))
    moved = F.size(F.filter("free", lambda upto: upto <= spare)) - 1
    return ranked.join(F.broadcast(plan)).select(
        "row", F.col("shard").alias("was"), F.when(place < F.get("quota", F.col("wish")), F.col("wish")).otherwise(moved).alias("shard"))


def assign_shards(docs: DataFrame, group: Column, shards: int = SHARDS, rounds: int = ROUNDS, order: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, its place within the shard from 0 without gaps.

    ``group`` gives the link key, or an array of them; a null one links with nothing.  Slots follow
    ``order``, by default that in which the rows are read.  The columns of
    ``docs`` are sorted and joined here, so pass ids and sizes, not texts.
    """
    base = saved(docs.select(F.struct("*").alias("doc"), group.alias("group"), F.monotonically_increasing_id().alias("row"),
                             (F.lit(0) if order is None else order).alias("order")), "documents-to-shard")
    keys = F.col("group") if isinstance(base.schema["group"].dataType, ArrayType) else F.array("group")
    every = base.select("row", F.explode(F.array_distinct(keys)).alias("group")).where("group IS NOT NULL").select("row", F.xxhash64("group").alias("group"))
    shared = saved(every.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    links = saved(every.join(shared, "group").select("row", "group", "n"), "links")
    base = base.drop("group")
    rarest = links.groupBy("row").agg(F.min(F.struct("n", "group")).alias("rarest"))
    fits = F.col("rarest.n") * shards <= base.count()
    # Small groups lean towards the higher shards, which leaves room in the lower ones for groups that need several.
    first, second = (F.pmod(F.xxhash64(F.lit(i), "rarest.group"), F.lit(shards)) for i in (1, 2))
    start = F.when(fits, F.greatest(first, second)).otherwise(F.pmod(F.xxhash64("row"), F.lit(shards))).cast("int")
    placed = base.select("row").join(rarest, "row", "left").select("row", start.alias("shard"))
    links = links.drop("n")
    for _ in range(rounds):
        placed = saved(propagate(placed, links, shards), "shards")
        if placed.where("shard <> was").isEmpty():
            break
        placed = placed.drop("was")
    whole = numbered(base.join(placed.select("row", "shard"), "row"), "shard", "order", "row")
    first = whole.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return whole.join(F.broadcast(first), "shard").select("doc.*", "shard", (F.col("position") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    return assign_shards(docs, F.col("text_key")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def lines(text: Column) -> Column:
    """Hashes of all lines that are not empty: texts that hold the same passage share some."""
    return F.transform(F.filter(F.split(text, r"\n"), lambda line: F.length(line) > 0), lambda line: F.xxhash64(line))


def in_shards(docs: DataFrame, text: str = "text", shards: int = SHARDS) -> DataFrame:
    """All documents with ``shard`` and ``slot``, those that share lines together where they fit.

    Slots keep the order of the files that the documents are read from.  Columns of those names are replaced.
    """
    rows = with_row_number(docs.drop("shard", "slot"))
    placed = assign_shards(rows.select("_row", lines(F.col(text)).alias("_lines")), F.col("_lines"), shards, order=F.col("_row"))
    return rows.join(placed.select("_row", "shard", "slot"), "_row").drop("_row")
