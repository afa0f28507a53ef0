"""Benchmark texts inside training documents, found with suffix arrays over the documents.

Each task cuts its documents into shards, sorts the suffixes of a shard by their
next words and looks every suffix of every benchmark item up in them by binary
search.  An item occurs where ``window`` consecutive words of it occur (the whole
item, if it is shorter); matches that touch are joined to the longest verbatim
stretch.  Suffixes that cannot start such a match, because some pair of adjacent
words in it is in no item, are left out before sorting.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
in lower case, and are compared by 64-bit hashes.  A null or empty text has no
words and no matches; an item without words never occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .words import WordHasher, shingles, utf8_slices

WINDOW = 10
#: Bytes of benchmark text sent to the executors at once; a larger benchmark takes several passes.
ITEM_BLOCK = 4_000_000
MATCHES = "array<struct<item: bigint, start: bigint, end: bigint>>"


class SuffixSearch:
    """Looks the suffixes of benchmark items up in the suffix arrays of document shards."""

    def __init__(self, texts: pa.Array, window: int):
        self.window, self.hasher = window, WordHasher.letters_and_digits()
        keys, owners, lengths = [], [], []
        self.pair_seen = np.zeros(1 << 22, bool)
        for first, _, data, offsets in utf8_slices(texts):
            words, ranges = self.hasher.words(data, offsets)
            size = np.diff(ranges)
            length = np.minimum(size, window)
            starts = np.where(size > 0, size - length + 1, 0)
            item = np.repeat(np.arange(len(size)), starts)
            at = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts) + ranges[item]
            keys.append(self.suffixes(words, at, at + length[item]))
            owners.append(item + first)
            lengths.append(length[item])
            self.pair_seen[self.pairs(words, ranges)] = True
        lengths, owners = np.concatenate(lengths or [[]]).astype(int), np.concatenate(owners or [[]]).astype(int)
        self.shortest = int(lengths.min(initial=window))
        self.low = np.concatenate(keys) if keys else np.zeros(0, f"S{8 * window}")
        order = np.lexsort((owners, self.low))
        self.low, self.item, self.length = self.low[order], owners[order], lengths[order]
        again = np.zeros(len(order), bool)
        again[1:] = (self.low[1:] == self.low[:-1]) & (self.item[1:] == self.item[:-1])
        self.low, self.item, self.length = self.low[~again], self.item[~again], self.length[~again]
        high = self.low.view(np.uint8).reshape(-1, 8 * window).copy()
        high[np.arange(8 * window) >= 8 * self.length[:, None]] = 255
        self.high = high.view(f"S{8 * window}").ravel()

    def pairs(self, words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        return (shingles(words, ranges, 2, short=False)[0] >> np.uint64(42)).astype(np.int64)

    def suffixes(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The next ``window`` words from each start, as sortable byte strings; nothing from the end on."""
        at = starts[:, None] + np.arange(self.window)
        inside = at < ends[:, None]
        table = np.where(inside, words[np.where(inside, at, 0)] if len(words) else 0, 0).astype(">u8")
        return np.ascontiguousarray(table).view(f"S{8 * self.window}").ravel()

    def starts(self, words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Words from which an item may start: the pairs of adjacent words there are all in some item."""
        need = self.shortest - 1
        if not need:
            return np.arange(len(words))
        known = np.zeros(len(words) + need, np.int32)
        follows = np.ones(len(words), bool)
        follows[ranges[1:][np.diff(ranges) > 0] - 1] = False  # the last word of a text has no pair
        known[:len(words)][follows] = self.pair_seen[self.pairs(words, ranges)]
        total = np.concatenate([[0], np.cumsum(known)])
        return np.flatnonzero(total[need:need + len(words)] - total[:len(words)] == need)

    def search(self, words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest stretches covered by one item: text, item, first word and end within the text."""
        at = self.starts(words, ranges)
        text = np.searchsorted(ranges, at, "right") - 1
        suffix = self.suffixes(words, at, ranges[text + 1])
        order = np.argsort(suffix, kind="stable")
        suffix, at, text = suffix[order], at[order], text[order]
        low, high = np.searchsorted(suffix, self.low, "left"), np.searchsorted(suffix, self.high, "right")
        found = np.maximum(high - low, 0)
        key = np.repeat(np.arange(len(found)), found)
        hit = np.arange(len(key)) - np.repeat(np.cumsum(found) - found, found) + low[key]
        start, item, text, length = at[hit], self.item[key], text[hit], self.length[key]
        order = np.lexsort((start, item, text))
        start, item, text, length = start[order], item[order], text[order], length[order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + length[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(order))[:len(first)] - 1
        shift = ranges[text[first]]
        return text[first], item[first], start[first] - shift, start[last] + length[last] - shift

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        """Per shard of ``texts``: the number of words of each text, and the stretches found."""
        for _, _, data, offsets in utf8_slices(texts):
            words, ranges = self.hasher.words(data, offsets)
            yield np.diff(ranges), self.search(words, ranges)


def item_blocks(items: DataFrame, text: str, limit: int = ITEM_BLOCK) -> Iterator[pa.Table]:
    """The benchmark's (item, text) in blocks of about ``limit`` bytes, each small enough to broadcast."""
    rows = items.select("item", F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / limit))
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, item_block: int = ITEM_BLOCK) -> DataFrame:
    """One row per document: doc_id, n_words and ``matches`` (item, first word, end) with the longest stretches; items without an id are left out."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    passes = []
    known = items.withColumn("item", F.col(item_id).cast("long")).where("item IS NOT NULL")
    for block in item_blocks(known, item_text, item_block):
        sent = docs.sparkSession.sparkContext.broadcast((block["item"].to_numpy(), block["text"].combine_chunks()))

        def report(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, texts = sent.value
            search = SuffixSearch(texts, window)
            for batch in batches:
                done = 0
                for n_words, (at, item, start, end) in search.of(batch.column("text")):
                    bounds = np.searchsorted(at, np.arange(len(n_words) + 1)).astype(np.int32)
                    matches = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                        [pa.array(x, pa.int64()) for x in (ids[item] if len(item) else item, start, end)], ["item", "start", "end"]))
                    part = batch.slice(done, len(n_words))
                    yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.array(n_words, pa.int64()), matches],
                                                     ["row", "doc_id", "n_words", "matches"])
                    done += len(n_words)

        id_type = rows.schema["doc_id"].dataType.simpleString()
        passes.append(rows.mapInArrow(report, f"row bigint, doc_id {id_type}, n_words bigint, matches {MATCHES}"))
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                         F.flatten(F.collect_list("matches")).alias("matches"))
    return found.drop("row")


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", window: int = WINDOW,
                  item_block: int = ITEM_BLOCK) -> DataFrame:
    """The documents, all columns as they are, in which no benchmark item occurs, whatever the items' ids."""
    for block in item_blocks(items.withColumn("item", F.lit(None)), item_text, item_block):
        sent = docs.sparkSession.sparkContext.broadcast(block["text"].combine_chunks())

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            search = SuffixSearch(sent.value, window)
            for batch in batches:
                clean, done = np.ones(batch.num_rows, bool), 0
                for n_words, (at, *_) in search.of(batch.column(text)):
                    clean[done + at] = False
                    done += len(n_words)
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def covered_words(matches: Column) -> Column:
    """Number of words inside any of the matches, which may overlap."""
    def add(state: Column, m: Column) -> Column:
        return F.struct((state["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], state["upto"]))).alias("n"),
                        F.greatest(state["upto"], m["end"]).alias("upto"))

    by_start = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(by_start, F.struct(zero.alias("n"), zero.alias("upto")), add, lambda s: s["n"])


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie inside benchmark windows, and which items those are from."""
    found = find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches")
