"""From raw documents to training shards.

Each stage takes the documents that its predecessor kept, as written Parquet, and
decides on all of them: reject texts in no known language, keep one of each group
of near-duplicates, remove documents with benchmark passages, order the rest so
that sources keep their shares, and deal them out to even shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobble.llm.contamination import without_items
from cobble.llm.language import in_known_language
from cobble.llm.mixing import in_mixed_order
from cobble.llm.near_duplicates import one_of_each_group
from cobble.llm.sharding import in_shards
from cobble.storage import saved
from cobble.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return in_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % similar."""
    return one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return without_items(docs, read_table(spark, base_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in an order in which every source keeps its share."""
    return in_mixed_order(docs)


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their shard and their place in it, in mixed order."""
    return in_shards(docs)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("mixed", mixed),
    ("sharded", sharded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again as the next stage's input."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
