"""Dictionary rewrite of text lines, the character total, and per-document text.

The effective dictionary is broadcast to every task, so the
text itself is never shuffled for the rewrite; only assembling whole
documents groups lines by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.rewrite import rewrite_lines, rule_dictionary as build_dictionary, rule_hits
from ..operators.totals import totals_before
from ..session import scratch_path
from ..storage import saved
from ..tables import read_table


def rule_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replacement rules every rewrite task applies, in position order."""
    dictionary, _ = build_dictionary(read_table(spark, base_dir, "replace_rules"))
    return dictionary


def dropped_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule rows left out of the dictionary, with the reason."""
    _, dropped = build_dictionary(read_table(spark, base_dir, "replace_rules"))
    return dropped


RULE_DICTIONARY_SQL = """
SELECT pos, old, new FROM (
  SELECT *, row_number() OVER (PARTITION BY old ORDER BY pos DESC) AS rn
  FROM replace_rules WHERE old IS NOT NULL AND old <> '') t
WHERE rn = 1
"""


def rewrite_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line rewritten by the ordered literal replacement rules."""
    lines = read_table(spark, base_dir, "text_lines")
    return rewrite_lines(lines.select("doc_name", "line_no", "value"), rule_dictionary(spark, base_dir))


def rule_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, how often it replaced something while all lines were rewritten, and in how many lines; zeros included."""
    rules = rule_dictionary(spark, base_dir)
    hits = rule_hits(read_table(spark, base_dir, "text_lines"), rules)
    return rules.join(hits, "pos", "left").select("pos", "old", "new", F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
                                                  F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def write_rewritten_lines(spark: SparkSession, base_dir: str, out_path: str) -> dict:
    """Write the rewritten lines and return the line and character totals of that same write.

    The totals come from an observation attached to the written plan, so the
    input is read once.
    """
    obs = Observation("rewrite_totals")
    rewritten = rewrite_text_lines(spark, base_dir).observe(
        obs, F.count(F.lit(1)).alias("n_lines"), F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("n_chars"))
    rewritten.write.mode("overwrite").parquet(out_path)
    totals = obs.get
    return {"n_lines": int(totals["n_lines"]), "n_chars": int(totals["n_chars"] or 0)}


def rewritten_char_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rewritten lines and their total length in code points."""
    return rewrite_text_lines(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.coalesce(F.length("value"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_chars"))


def assemble_documents(lines: DataFrame) -> DataFrame:
    """Each document's lines joined in line order with no separator (NULL lines add nothing).

    Lines are gathered per document (partial lists are combined on the map
    side) and sorted by line number inside the group, so the result does not
    depend on file splits or read order.
    """
    grouped = lines.groupBy("doc_name").agg(F.collect_list(F.struct("line_no", "value")).alias("_lines"))
    text = F.array_join(F.transform(F.array_sort("_lines"), lambda x: x["value"]), "")
    return grouped.select("doc_name", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def concat_doc_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's rewritten lines joined in line order with no separator, with its length."""
    return assemble_documents(rewrite_text_lines(spark, base_dir))


#: Code points in a piece of a document.
PIECE_CHARS = 10_000


def document_pieces(lines: DataFrame, size: int = PIECE_CHARS) -> DataFrame:
    """Each document's joined lines, cut into pieces of ``size`` code points: doc_name, piece_no and first_char (both from 1), text.

    Only the last piece may be shorter; an empty document is one empty piece.
    Lines are cut where the pieces meet and go to their piece, so that no task
    ever holds more of a document than a piece, however long it is.
    """
    rows = saved(lines.select("doc_name", "line_no", F.coalesce("value", F.lit("")).alias("value"), F.monotonically_increasing_id().alias("_id")), "rewritten-lines")
    lengths = rows.select("doc_name", F.struct("line_no", "_id").alias("_place"), F.length("value").cast("bigint").alias("_n"))
    starts = totals_before(lengths, "doc_name", "_place", "_n", "_start").where("_n > 0").select("_place._id", "_start", "_n")
    pieces = F.explode(F.expr(f"sequence(_start div {size}, (_start + _n - 1) div {size})")).alias("_piece")
    cut = rows.drop("line_no").join(starts, "_id").select("doc_name", "value", "_start", pieces)
    first = F.greatest(F.col("_piece") * size - F.col("_start"), F.lit(0))
    last = (F.col("_piece") + 1) * size - F.col("_start")
    parts = cut.select("doc_name", "_piece", (F.col("_start") + first).alias("at"), F.substring("value", (first + 1).cast("int"), (last - first).cast("int")).alias("part"))
    empty = rows.select("doc_name").distinct().select("doc_name", F.lit(0).cast("bigint"), F.lit(-1).cast("bigint"), F.lit(""))
    whole = parts.union(empty).groupBy("doc_name", "_piece").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    return whole.select("doc_name", (F.col("_piece") + 1).alias("piece_no"), (F.col("_piece") * size + 1).alias("first_char"),
                        F.array_join("parts.part", "").alias("text"))


def write_document_pieces(spark: SparkSession, base_dir: str, out_path: str, size: int = PIECE_CHARS) -> None:
    """Write every rewritten document as numbered pieces; an existing table is an error."""
    document_pieces(rewrite_text_lines(spark, base_dir), size).write.parquet(out_path)


def export_document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written pieces of all rewritten documents."""
    path = scratch_path(spark, "document-pieces")
    write_document_pieces(spark, base_dir, path)
    return spark.read.parquet(path)
