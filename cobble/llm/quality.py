"""Text quality by compression: does a text compress better next to good or next to bad texts?

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts.  Every text is compressed with both, piece by piece so that the
dictionary counts as much at the end of a long text as at its start.  The
difference of the two sizes per byte of text, together with the size under the
good dictionary, becomes a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import saved
from ..tables import read_table
from .columns import text_last
from .sampling import held_out, labelled_sample
from .words import utf8_slices

PIECE = 1024
LEVEL = 3
DICTIONARY_BYTES = 1 << 18
#: Labelled documents per label that the dictionaries, and then the calibration, are fitted on.
SAMPLE_PER_LABEL = 4000
#: Pieces that one document may give to a dictionary, spread evenly over its text.
PIECES_PER_DOCUMENT = 12


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, float, float]  # of the size difference, of the size under the good dictionary, constant


def pieces(text: np.ndarray, size: int = PIECE) -> list[bytes]:
    data = text.tobytes()
    return [data[i:i + size] for i in range(0, len(data), size)]


def training_pieces(sample: DataFrame, label: str, text: str) -> dict[int, list[bytes]]:
    """Pieces of the sample's texts by label, a bounded number from each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, out = batch.column("label").to_pylist(), ([], [])
            for first, end, data, offsets in utf8_slices(batch.column("text")):
                for i in range(end - first):
                    own = pieces(data[offsets[i]:offsets[i + 1]])
                    step = max(1, -(-len(own) // PIECES_PER_DOCUMENT))
                    out[0].extend([labels[first + i]] * len(own[::step]))
                    out[1].extend(own[::step])
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), pa.array(out[1], pa.binary())], ["label", "piece"])

    rows = sample.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text")).mapInArrow(cut, "label int, piece binary")
    found: dict[int, list[bytes]] = {0: [], 1: []}
    for row in rows.orderBy(F.xxhash64("piece")).collect():
        found[row.label].append(bytes(row.piece))
    return found


def dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 4), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def with_sizes(docs: DataFrame, good: bytes, bad: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``good_size`` and ``bad_size``, compressed bytes per byte, in place of the text (null if it is empty)."""
    sent = docs.sparkSession.sparkContext.broadcast((good, bad))
    kept, rest = text_last(docs, text, "good_size", "bad_size")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for raw in sent.value:
            words = zstandard.ZstdCompressionDict(raw) if raw else None
            if words:
                words.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_dict_id=False, write_content_size=False))
        for batch in batches:
            sizes = np.full((2, batch.num_rows), np.nan)
            for first, end, data, offsets in utf8_slices(batch.column(text)):
                for i in np.flatnonzero(np.diff(offsets)):
                    own = data[offsets[i]:offsets[i + 1]]
                    cut = pieces(own)
                    for k, compressor in enumerate(compressors):
                        sizes[k, first + i] = sum(len(compressor.compress(piece)) for piece in cut) / len(own)
            columns = [pa.array(s, from_pandas=True) for s in sizes]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], *columns], [*rest, "good_size", "bad_size"])

    return kept.mapInArrow(measure, kept.drop(text).schema.add("good_size", "double").add("bad_size", "double"))


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights and constant of a logistic regression by damped Newton steps."""
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    middle, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x, w = np.c_[(features - middle) / scale, np.ones(len(features))], np.zeros(features.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w)), slope).clip(-2, 2)
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * middle / scale).sum())


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
                per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Dictionaries from one half of a bounded sample of labelled texts, the calibration from the other half."""
    sample = saved(labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), label, key, text, 2 * per_label), "quality-sample")
    half = F.pmod(F.xxhash64(F.lit("half"), F.col(key)), F.lit(2)) == 0
    parts = training_pieces(sample.where(half), label, text)
    good, bad = dictionary(parts[1]), dictionary(parts[0])
    rows = with_sizes(sample.where(~half).select(F.col(label).alias("label"), text), good, bad, text).dropna().collect()
    sizes = np.array([(r.bad_size - r.good_size, r.good_size) for r in rows]).reshape(-1, 2)
    return QualityModel(good, bad, tuple(map(float, logistic(sizes, np.array([r.label for r in rows], float)))))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) in place of the text; null and empty texts get 0."""
    difference, size, constant = model.weights

    def probability(good: Column, bad: Column) -> Column:
        return 1 / (1 + F.exp(-((bad - good) * difference + good * size + constant)))

    return (with_sizes(docs, model.good, model.bad, text)
            .withColumn("score", F.coalesce(probability(F.col("good_size"), F.col("bad_size")), F.lit(0.0)))
            .drop("good_size", "bad_size"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
