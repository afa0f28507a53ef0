"""Prefix trie of conversations: what many of them begin with, and what sharing it would save.

A node stands for a beginning that one or more conversations have in common.  The
trie is peeled from its deepest level up: nodes of one depth lose their last turn,
meet the conversations that end there, and those that are now equal become one
node.  Counts are added up on the way, so each level is read once.

Only beginnings that different conversations share need this.  Deeper than those,
a conversation's nodes are its own, and are listed directly from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import saved
from .digests import joined_digests, short_digest

#: Ids that are hashed as one piece: those with the same quotient.
IDS_PER_PIECE = 1024


def paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Per conversation ``path``: for each of its beginnings a key and the number of words up to there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = short_digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), own.alias("own"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    rows = rows.union(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))

    def follow(path: Column, turn: Column) -> Column:
        last = F.element_at(path, -1)
        return F.array_append(path, F.struct(short_digest(F.concat(last["key"], turn["own"])).alias("key"),
                                             (last["upto"] + turn["words"]).alias("upto")))

    root = F.expr("array(struct(cast('' AS binary) AS key, 0L AS upto))")
    return rows.groupBy("conv_id").agg(F.aggregate(F.array_sort(F.collect_list("turn")), root, follow).alias("path"))


def ends_digests(members: DataFrame) -> DataFrame:
    """Per ``key`` the SHA-256 of its ids in order, comma-joined.

    The ids of a much copied conversation are joined in pieces first; one task
    then reads those pieces in order and keeps nothing but the digest.
    """
    pieces = members.where("conv_id IS NOT NULL").groupBy("key", F.expr(f"conv_id div {IDS_PER_PIECE}").alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return joined_digests(pieces.repartition("key").sortWithinPartitions("key", "piece"), "key", "ids", ",")


def shared_depth(ended: DataFrame) -> int:
    """A depth below which no two different conversations have a beginning in common.

    Only depths of 1, 2, 4, ... turns are compared, so the result may be almost twice the deepest shared one.
    """
    depths = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda d: d <= F.col("depth"))
    held = ended.where("depth > 0").select("path", F.explode(depths).alias("at")).groupBy("at", F.expr("path[at].key")).agg(F.count("*").alias("held"))
    deepest = held.where("held > 1").agg(F.max("at")).first()[0]
    return 2 * deepest - 1 if deepest else 0


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    conv_id (the smallest of the conversations that begin so), depth, parent_conv_id
    (that of the node one turn shorter; null for the root), n_convs, n_children,
    n_leaves (childless nodes from here down), saved_tokens (words that needn't be
    repeated if each node's last text is kept once, from here down) and ends_sha256
    (digest of the conversations that end here).

    Turns are taken in order of ``turn``, null first; equal ones by role, then by a
    checksum of the text.  A null role or text is an empty one.  Rows without a
    conv_id are one conversation, which is counted but has no id to list.
    ``members`` may name more conversations, which have no turns.  No conversations,
    no nodes.  One short job runs per level that different conversations share; a
    task holds about 50 bytes for each turn of a conversation.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    members = (turns if members is None else members).select(F.col("conv_id").cast("long")).distinct()
    whole = saved(paths(turns, members).withColumn("key", F.element_at("path", -1)["key"]), "conversation-paths")
    merged = whole.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"))
    ended = saved(merged.join(ends_digests(whole).withColumnRenamed("digest", "ends"), "key", "left").withColumn("depth", F.size("path") - 1).sortWithinPartitions("depth"), "distinct-paths")
    shared = shared_depth(ended)

    again = F.col("n_convs") - 1
    beyond = ended.where(F.col("depth") > shared).withColumn("words", F.element_at("path", -1)["upto"])
    own = beyond.select("*", F.posexplode("path").alias("at", "node")).where(F.col("at") > shared).select(
        "conv_id", F.col("at").alias("depth"), F.expr("path[at - 1].key").alias("parent"), "n_convs", (F.col("at") < F.col("depth")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), (again * (F.col("words") - F.expr("path[at - 1].upto"))).alias("saved_tokens"),
        F.when(F.col("at") == F.col("depth"), F.col("ends")).alias("ends"))

    one, none = (F.lit(n).cast("long") for n in (1, 0))
    longer = beyond.select("conv_id", "n_convs", F.slice("path", 1, shared + 1).alias("path"), one.alias("n_children"), one.alias("n_leaves"),
                           (again * (F.col("words") - F.expr(f"path[{shared}].upto"))).alias("saved_tokens"), F.lit(None).cast("string").alias("ends"))
    levels = []
    for depth in range(shared, -1, -1):
        ending = ended.where(F.col("depth") == depth).select("conv_id", "n_convs", "path", none.alias("n_children"), none.alias("n_leaves"),
                                                             none.alias("saved_tokens"), "ends")
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = longer.union(ending).groupBy(F.element_at("path", -1)["key"].alias("key")).agg(
            F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"), F.first("path").alias("path"))
        words = F.element_at("path", -1)["upto"] - F.expr(f"path[{depth - 1}].upto") if depth else none
        nodes = saved(nodes.withColumn("n_leaves", F.greatest("n_leaves", one))
                      .withColumn("saved_tokens", F.col("saved_tokens") + again * words), "trie-level")
        levels.append(nodes.select("key", "conv_id", F.lit(depth).alias("depth"), F.expr(f"path[{depth - 1}].key" if depth else "cast(NULL AS binary)").alias("parent"),
                                   "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"))
        longer = nodes.select("conv_id", "n_convs", F.slice("path", 1, depth).alias("path"), one.alias("n_children"), "n_leaves", "saved_tokens",
                              F.lit(None).cast("string").alias("ends")) if depth else None

    inner = reduce(DataFrame.union, levels)
    parents = inner.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = inner.drop("key").union(own.where(F.col("depth") == shared + 1)).join(parents, "parent", "left")
    deeper = own.where(F.col("depth") > shared + 1).withColumn("parent_conv_id", F.col("conv_id"))
    return joined.unionByName(deeper).select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
