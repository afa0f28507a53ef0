"""Bounded samples of labelled documents for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, per_label: int) -> DataFrame:
    """``label``, ``text`` and ``key`` of about ``per_label`` documents of each label, or all where there are fewer.

    A row of ``labels`` is drawn when a hash of its key falls below its label's
    share, so the sample is the same in every run and no label's rows meet in one
    task.  Only the drawn keys, whose number is bounded by ``per_label`` and the
    number of labels, are sent to the texts.  Null labels are left out.
    """
    labels = labels.select(label, key).where(F.col(label).isNotNull())
    shares = labels.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    draw = F.xxhash64(F.lit("sample"), F.col(key)).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    drawn = labels.join(F.broadcast(shares), label).where(draw < F.col("_share")).select(label, key)
    return docs.select(key, text).join(F.broadcast(drawn), key)
