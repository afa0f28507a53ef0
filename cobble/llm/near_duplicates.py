"""Near-duplicate documents: all pairs whose shingle sets are similar enough, joined on their rarest shingles.

A document's set holds its distinct runs of ``shingle`` words.  Sets are sorted
rarest first; two sets that are similar enough must then share a shingle among
their first ones (the prefix), and where it stands bounds how much they can
share in all.  Work goes in these steps:

1. Equal sets become one class.  The same pass counts shingles in a table of
   fixed size, which gives the order (any order is right; rare ones first is fast).
2. Prefix shingles of the classes are joined.  Every document is compared with
   one leader per shared shingle, the one that holds it earliest.  That links
   most of a large group of copies with as many comparisons as it has documents.
3. Components of these links are built, and all pairs that share a prefix shingle
   but not a component are compared too.  No link between components is missed;
   pairs within one are never listed.

A candidate pair whose counts of shingles per range of hashes differ too much is
dropped; any other is verified once on its whole texts.  Words are compared by
64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import small_enough
from ..storage import saved
from ..tables import read_table
from .columns import with_row_number
from .components import components
from .words import WordHasher, shingles, utf8_slices

#: Counters of the shingle counts: 2**24, in blocks of 2**16.
COUNTER_BITS, COUNTER_BLOCK = 24, 1 << 16
#: Shingle hashes are counted in so many ranges per document.
RANGES = 64
#: Ids are hashed to so many values to leave most texts that no pair needs out of the verification's shuffle.
ID_HASHES = 1 << 20


def shingle_sets(texts: pa.Array, size: int, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, shingle hashes, each text's range in them (repeats included)."""
    for first, _, data, offsets in utf8_slices(texts):
        yield first, *shingles(*hasher.words(data, offsets), size)


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_profiles(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (id, n, a digest of its set, its counts by range) and, with null id and n, each task's shingle counts by block."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher.between_spaces(), np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["id", "n", "digest", "ranges", "block"]
        for batch in batches:
            n, digests, spread = np.zeros(batch.num_rows, np.int64), [], []
            for first, hashes, ranges in shingle_sets(batch.column("text"), size, hasher):
                for i in range(len(ranges) - 1):
                    own = np.unique(hashes[ranges[i]:ranges[i + 1]])
                    n[first + i] = len(own)
                    digests.append(hashlib.blake2b(own.data, digest_size=16).digest())
                    spread.append(np.minimum(np.bincount((own >> np.uint64(58)).astype(int), minlength=RANGES), 65535).astype(np.uint16).tobytes())
                    np.add.at(counts, counter(own), 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(digests, pa.binary()), pa.array(spread, pa.binary()),
                                              pa.nulls(len(n), pa.int32())], names)
        for block, part in enumerate(counts.reshape(-1, COUNTER_BLOCK)):
            if part.any():
                packed = zstandard.compress(part.tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([packed], pa.binary()),
                                                  pa.nulls(1, pa.binary()), pa.array([block], pa.int32())], names)

    return docs.select("id", "text").mapInArrow(profile, "id bigint, n bigint, digest binary, ranges binary, block int")


def rarity(profiles: DataFrame) -> np.ndarray:
    """A level from 0 for every counter, four to a doubling of the count; 16 MB whatever the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("digest").to_pylist(), strict=True):
                totals.setdefault(block, np.zeros(COUNTER_BLOCK, np.int64))[:] += np.frombuffer(zstandard.decompress(packed), np.uint32)
        levels = [np.floor(4 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])

    found = np.zeros((1 << COUNTER_BITS) // COUNTER_BLOCK * COUNTER_BLOCK, np.uint8).reshape(-1, COUNTER_BLOCK)
    parts = profiles.where("block IS NOT NULL").select("block", "digest").repartition("block")
    for row in parts.mapInArrow(add, "block int, levels binary").collect():
        found[row.block] = np.frombuffer(row.levels, np.uint8)
    return found.ravel()


def prefixes(docs: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document with words: id, n and the rarest shingles, of which any similar set holds at least one."""
    sent = docs.sparkSession.sparkContext.broadcast(levels)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, levels = WordHasher.between_spaces(), sent.value
        for batch in batches:
            for first, hashes, ranges in shingle_sets(batch.column("text"), size, hasher):
                order = (levels[counter(hashes)].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
                found, n = [], np.zeros(len(ranges) - 1, np.int64)
                for i in range(len(n)):
                    own = np.unique(order[ranges[i]:ranges[i + 1]])
                    n[i] = len(own)
                    found.append(own[:len(own) - -(-percent * len(own) // 100) + 1])
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(found).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(n)), pa.array(n), tokens], ["id", "n", "tokens"])

    return docs.select("id", "text").mapInArrow(cut, "id bigint, n bigint, tokens array<bigint>").where("n > 0")


def reach(n: Column, at: Column, percent: int) -> Column:
    """Length and positional filter: with its first shared shingle at place ``at``, a set of n can only match
    one of m shingles if this is at least m * percent; and so for the other set."""
    return (n - at) * (100 + percent) - n * percent


def possible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs (a, b) but those whose sets differ too much in some ranges of hashes to be similar."""
    counts = members.select("id", "ranges")
    both = (pairs.join(counts.select(F.col("id").alias("a"), F.col("ranges").alias("ranges_a")), "a")
            .join(counts.select(F.col("id").alias("b"), F.col("ranges").alias("ranges_b")), "b").select("a", "b", "ranges_a", "ranges_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).astype(np.int64).reshape(-1, RANGES)
                          for c in ("ranges_a", "ranges_b"))
            total, apart = (own + other).sum(axis=1), np.abs(own - other).sum(axis=1)
            # Where a range holds too many to count, the sets may be larger and as alike as any.
            full = (np.maximum(own, other) == 65535).any(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(full | ((total - apart) * (100 + percent) >= 2 * percent * total)))

    return both.mapInArrow(compare, "a bigint, b bigint")


def verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are at least ``percent`` % similar; texts are joined to the possible pairs by id."""
    pairs = saved(possible(pairs, members, percent), "possible-pairs")
    hashed = F.pmod(F.xxhash64("id"), F.lit(ID_HASHES)).cast("int").alias("hashed")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(hashed).distinct()
    texts = docs.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text", hashed).join(F.broadcast(needed), "hashed", "left_semi")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher.between_spaces()
        last, other = None, None

        def shingle_set(texts: pa.Array, row: int) -> np.ndarray:
            return next(np.unique(hashes) for _, hashes, _ in shingle_sets(texts.slice(row, 1), size, hasher))

        for batch in batches:
            ids, similar = batch.column("b").to_pylist(), np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                own = shingle_set(batch.column("text_a"), row)
                if last != ids[row]:  # rows of one b come together
                    last, other = ids[row], shingle_set(batch.column("text_b"), row)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                similar[row] = 100 * shared >= percent * (len(own) + len(other) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.mapInArrow(check, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two documents are linked when the sets of their ``size``-word shingles are
    at least ``percent`` % similar (shared shingles over all).  A text of fewer
    words counts as one shingle; one without words, or null, is linked with none.
    Rows that share an id are one document.  A row without an id gets the
    component of its equal texts, or null.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = saved(shingle_profiles(docs, size), "shingle-profiles")
    members = profiles.where("block IS NULL").select("id", "n", "digest", "ranges")
    classes = saved(members.where("n > 0").groupBy("digest").agg(F.min("id").alias("first")), "shingle-classes")

    # Copies are far fewer than classes, so leaving them out rarely takes a shuffle.
    firsts = classes.select(F.col("first").alias("id"))
    copies = saved(members.where("n > 0 AND id IS NOT NULL").select("id").distinct().join(firsts, "id", "left_anti"), "copies")
    tokens = prefixes(docs.where("id IS NOT NULL"), rarity(profiles), size, percent).join(small_enough(copies), "id", "left_anti")
    postings = saved(tokens.select("id", "n", F.posexplode("tokens").alias("at", "token")), "shingle-postings")
    several = saved(postings.groupBy("token").agg(F.count("*").alias("held")).where("held > 1").select("token"), "shared-tokens")
    shared = saved(postings.join(small_enough(several), "token", "left_semi").withColumn("reach", reach(F.col("n"), F.col("at"), percent)).drop("at"),
                   "shared-shingles")

    earliest = F.col("reach") / F.col("n")
    leaders = shared.groupBy("token").agg(*[F.max_by(c, earliest).alias(f"leader_{c}") for c in ("id", "n", "reach")])
    stars = (shared.join(leaders, "token").where(F.col("id") != F.col("leader_id"))
             .where((F.col("reach") >= F.col("leader_n") * percent) & (F.col("leader_reach") >= F.col("n") * percent))
             .select(F.col("id").alias("a"), F.col("leader_id").alias("b")).distinct())
    links = saved(verified(stars, members, docs, size, percent), "star-links")
    found = components(links)

    more = saved(verified(pairs_across(shared, found, percent), members, docs, size, percent), "cross-links")
    if not more.isEmpty():
        found = components(links.union(more))
    known = members.join(classes, "digest", "left").join(found.withColumnRenamed("node", "first"), "first", "left")
    return known.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def pairs_across(shared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a prefix shingle and may match, but are in different components.

    Components are paired first, by the shortest set and the greatest reach that
    they have for the shingle; only sets of components that may match are listed.
    """
    rows = shared.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = saved(rows.join(several.select("token"), "token", "left_semi"), "split-shingles")
    groups = rows.groupBy("token", "component").agg(F.min("n").alias("n"), F.max("reach").alias("reach"))

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("token", *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "token"])

    def match(x: str, y: str) -> Column:
        return (F.col(f"reach_{x}") >= F.col(f"n_{y}") * percent) & (F.col(f"reach_{y}") >= F.col(f"n_{x}") * percent)

    two = side(groups, "a").join(side(groups, "b"), "token").where((F.col("component_a") < F.col("component_b")) & match("a", "b"))
    first = two.drop("n_a", "reach_a").join(side(rows, "a"), ["token", "component_a"]).where(match("a", "b"))
    return (first.drop("n_b", "reach_b").join(side(rows, "b"), ["token", "component_b"]).where(match("a", "b"))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())


def one_of_each_group(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, without those that are linked to an earlier row, whatever their ids."""
    rows = with_row_number(docs)
    found = near_duplicates(rows, "_row", text, size, percent)
    extra = found.where("component_id < _row").select("_row")
    return rows.join(extra, "_row", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at least 85 % similar."""
    return near_duplicates(read_table(spark, base_dir, "documents"), size=4, percent=85)
