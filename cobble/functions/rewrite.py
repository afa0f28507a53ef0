"""Dictionary-driven literal text replacement.

Rules are applied one after another in ascending position; a later rule sees
the output of earlier ones, so ``x -> y`` followed by ``y -> z`` turns ``xy``
into ``zz`` (unlike ``translate``, which maps characters in one step).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

# Rules that travel together in one broadcast; a larger dictionary is applied in several such blocks.
RULES_PER_BLOCK = 100_000
# How often which rules changed a text.
HITS = ArrayType(StructType().add("pos", IntegerType()).add("n", LongType()))


def rule_dictionary(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Effective dictionary and the dropped rule rows.

    Rows with a NULL or empty search string are dropped (an empty search would
    match between every character).  When the same search string appears more
    than once, only the row with the greatest position is kept, so a repeated
    key keeps its last value.  Returns ``(dictionary, dropped)``; ``dropped``
    carries a ``reason`` column.
    """
    usable = rules.where(F.col("old").isNotNull() & (F.col("old") != ""))
    last = usable.groupBy("old").agg(F.max(F.struct("pos", "new")).alias("_b"))
    dictionary = last.select(F.col("_b.pos").alias("pos"), "old", F.col("_b.new").alias("new"))
    dropped = (rules.join(dictionary.select("pos"), "pos", "left_anti")
               .withColumn("reason", F.when(F.col("old").isNull(), "null_old")
                           .when(F.col("old") == "", "empty_old")
                           .otherwise("superseded")))
    return dictionary, dropped


def rules_row(dictionary: DataFrame) -> DataFrame:
    """A block of the dictionary as one row holding an array of (pos, old, new) sorted by pos."""
    return dictionary.agg(F.sort_array(F.collect_list(F.struct("pos", "old", "new"))).alias("rules"))


# Dictionaries up to this size are inlined as a chain of literal replacements.
MAX_INLINE_RULES = 200


def chained_rules(text: Column, rules: list) -> Column:
    """Literal replacements applied one after another, as generated code (no per-row interpretation)."""
    for r in rules:
        text = F.replace(text, F.lit(r["old"]), F.lit(r["new"] if r["new"] is not None else ""))
    return text


def rewrite_lines(lines: DataFrame, dictionary: DataFrame, column: str = "value", rules_per_block: int = RULES_PER_BLOCK,
                  max_inline_rules: int = MAX_INLINE_RULES) -> DataFrame:
    """Rewrite ``column`` of every row with the dictionary, keeping all other columns.

    The text is never shuffled.  A dictionary of at most ``max_inline_rules``
    rules (read with a bounded limit) becomes a chain of literal
    replacements inside the generated code.  Of a larger one, each line only
    meets the rules whose search string it holds, see :func:`found_rules`.
    """
    head = dictionary.orderBy("pos").limit(max_inline_rules + 1).collect()
    if len(head) <= max_inline_rules:
        return lines.withColumn(column, chained_rules(F.col(column), head))
    for block in rule_blocks(dictionary, rules_per_block):
        lines = with_found_rules(lines, block, column).drop("_hits")
    return lines


def rule_blocks(dictionary: DataFrame, rules_per_block: int = RULES_PER_BLOCK) -> Iterator[list[tuple]]:
    """The dictionary in order, as lists of at most ``rules_per_block`` rules."""
    last = None
    while block := (dictionary if last is None else dictionary.where(F.col("pos") > last)).orderBy("pos").limit(rules_per_block).collect():
        yield [(r["pos"], r["old"], r["new"] or "") for r in block]
        last = block[-1]["pos"]


def found_rules(text: str, rules: list[tuple], finder: ahocorasick.Automaton, longest: int) -> tuple[str, list[tuple]]:
    """The text after all rules in order, and (pos, hits) of those that changed it.

    ``finder`` gives the rules that a text holds in one pass over it.  Where a
    rule has put in new text, only that and its surroundings are searched again,
    for later rules; the others can't have come to match.
    """
    waiting = list({i for _, i in finder.iter(text)})
    heapq.heapify(waiting)
    hits, last = [], -1
    while waiting:
        i = heapq.heappop(waiting)
        pos, old, new = rules[i]
        if i == last or old not in text:
            continue
        last, parts = i, text.split(old)
        text, at = new.join(parts), 0
        hits.append((pos, len(parts) - 1))
        for part in parts[:-1]:
            at += len(part)
            for _, j in finder.iter(text[max(0, at - longest + 1):at + len(new) + longest - 1]):
                if j > i:
                    heapq.heappush(waiting, j)
            at += len(new)
    return text, hits


def with_found_rules(lines: DataFrame, rules: list[tuple], column: str) -> DataFrame:
    """``lines`` with ``column`` rewritten by one block of rules, and ``_hits`` of the rules that changed it."""
    sent = lines.sparkSession.sparkContext.broadcast(rules)
    schema = StructType([*lines.schema.fields]).add("_hits", HITS)
    at = lines.columns.index(column)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for i, (_, old, _) in enumerate(sent.value):
            finder.add_word(old, i)
        finder.make_automaton()
        longest = max(len(old) for _, old, _ in sent.value)
        for batch in batches:
            found = [(None, []) if text is None else found_rules(text, sent.value, finder, longest) for text in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([[{"pos": pos, "n": n} for pos, n in hits] for _, hits in found],
                                                pa.list_(pa.struct([("pos", pa.int32()), ("n", pa.int64())])))]
            columns[at] = pa.array([text for text, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return lines.mapInArrow(rewrite, schema)


def with_folded_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """The same for a small dictionary and the column ``text``, with built-in functions."""
    def step(state: Column, rule: Column) -> Column:
        without = F.length(state["text"]) - F.length(F.replace(state["text"], rule["old"], F.lit("")))
        hit = F.struct(rule["pos"].cast("int").alias("pos"), F.floor(without / F.length(rule["old"])).alias("n"))
        return F.struct(F.replace(state["text"], rule["old"], F.coalesce(rule["new"], F.lit(""))).alias("text"),
                        F.when(without > 0, F.array_append(state["hits"], hit)).otherwise(state["hits"]).alias("hits"))

    start = F.struct("text", F.array().cast(HITS).alias("hits"))
    return texts.crossJoin(F.broadcast(rules_row(rules))).select(F.aggregate("rules", start, step).alias("_s")).select("_s.text", F.col("_s.hits").alias("_hits"))


def rule_hits(lines: DataFrame, dictionary: DataFrame, column: str = "value", rules_per_block: int = RULES_PER_BLOCK,
              max_inline_rules: int = MAX_INLINE_RULES) -> DataFrame:
    """(pos, n_hits, n_lines) per rule that ever matches: what it replaced in the text that earlier rules left."""
    texts = lines.select(F.coalesce(column, F.lit("")).alias("text"))
    if dictionary.limit(max_inline_rules + 1).count() <= max_inline_rules:
        found = [with_folded_rules(texts, dictionary)]
    else:
        found = []
        for block in rule_blocks(dictionary, rules_per_block):
            texts = with_found_rules(texts.select("text"), block, "text")
            found.append(texts)
    hits = reduce(DataFrame.union, [part.select(F.inline("_hits")) for part in found])
    return hits.groupBy("pos").agg(F.sum("n").alias("n_hits"), F.count("*").alias("n_lines"))
