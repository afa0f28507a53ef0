"""Language of texts by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, each rotated by its place (bound), and a text
is the sum of its runs (bundled).  A language's prototype is the sum over its
labelled texts; a text gets the language whose prototype has the largest cosine.

Because the cosine is linear in the runs, the products of every possible run
with every prototype are computed once and texts only add them up.  The length
of a text's vector is taken from its run counts, as vectors of different runs
are close to orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import text_last
from .sampling import held_out
from .words import utf8_slices

DIMENSIONS = 4096
#: Letter vectors; 0 is what separates words, a to z have their own, other letters share the rest by a hash.
SYMBOLS = 64
#: Bytes of text whose letter runs are sorted at once.
SLICE = 1 << 20
#: A limit is this part of what all but 0.5 % of labelled texts score, and is taken from so many texts at least.
MARGIN, LEAST_TEXTS = 0.75, 20
#: Texts with no letter.
UNKNOWN = "und"


class LetterRuns:
    """Counts of three-letter runs per text, and their hyperdimensional vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))
        self.symbol = np.zeros(0x110000, np.uint8)
        letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
        lower = np.array([ord(chr(c).lower()[0]) for c in letters])
        plain = (lower >= 97) & (lower < 123)
        self.symbol[letters] = np.where(plain, lower - 96, 27 + lower * 40503 % 65537 % (SYMBOLS - 27))

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, run, count) of every distinct run in each text; a text without letters has none."""
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        symbols = self.symbol[points]
        kept = symbols > 0
        kept[1:] |= symbols[:-1] > 0  # one separator between words
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        symbols = np.insert(symbols[kept], np.repeat(offsets, 2)[1:-1], 0).astype(np.int64)  # and one at both ends of a text
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 2)
        runs = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        whole = (text[:-2] == text[2:]) & (symbols[1:-1] > 0)
        keys = np.sort(text[:-2][whole] * SYMBOLS**3 + runs[whole])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first] // SYMBOLS**3, keys[first] % SYMBOLS**3, np.diff(np.append(first, len(keys)))

    def bundle(self, counts: np.ndarray) -> np.ndarray:
        """The sum of the run vectors, each times its count."""
        total = np.zeros(self.dimensions)
        second = np.roll(self.vectors, 1, axis=1)
        for a, table in enumerate(counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)):
            if table.any():
                total += np.roll(self.vectors[a], 2) * ((table.astype(np.float32) @ self.vectors) * second).sum(axis=0)
        return total

    def products(self, vector: np.ndarray) -> np.ndarray:
        """The product of ``vector`` with every run's vector."""
        second = np.roll(self.vectors, 1, axis=1)
        return np.concatenate([(second * (vector * np.roll(self.vectors[a], 2)).astype(np.float32)) @ self.vectors.T
                               for a in range(SYMBOLS)]).ravel()


def prototypes(texts: DataFrame, language: str, text: str, runs: LetterRuns) -> dict[str, np.ndarray]:
    """One vector per language, bundled from all given texts; only the counts of letter runs leave the tasks."""
    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("language").to_pylist(), object)
            for first, _, data, offsets in utf8_slices(batch.column("text"), SLICE):
                at, run, count = runs.counts(data, offsets)
                of = languages[first + at]
                for name in set(of):
                    total = totals.setdefault(name, np.zeros(SYMBOLS**3, np.int64))
                    total += np.bincount(run[of == name], count[of == name], SYMBOLS**3).astype(np.int64)
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["language", "run", "n"])

    parts = texts.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    counts = parts.mapInArrow(count_runs, "language string, run bigint, n bigint").groupBy("language", "run").agg(F.sum("n").alias("n")).toArrow()
    names, run, n = np.array(counts["language"].to_pylist(), object), counts["run"].to_numpy(), counts["n"].to_numpy()
    found = {name: runs.bundle(np.bincount(run[names == name], n[names == name], SYMBOLS**3)) for name in sorted(set(names))}
    return {name: vector for name, vector in found.items() if vector.any()}


def identify_languages(docs: DataFrame, known: dict[str, np.ndarray], runs: LetterRuns, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (cosine, 0 to 1) in place of the text.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if no language is known.  Of equal cosines the first language by name wins.
    """
    names = [*known, UNKNOWN]
    table = np.stack([runs.products(v / np.linalg.norm(v)) for v in known.values()] or [np.zeros(SYMBOLS**3)], axis=1)
    sent = docs.sparkSession.sparkContext.broadcast(table / np.sqrt(runs.dimensions))
    kept, rest = text_last(docs, text, "lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for first, _, data, offsets in utf8_slices(batch.column(text), SLICE):
                at, run, count = runs.counts(data, offsets)
                if len(at) and len(names) > 1:
                    start = np.flatnonzero(np.diff(at, prepend=-1))
                    sums = np.add.reduceat(table[run] * count[:, None], start)
                    cosine = sums / np.sqrt(np.add.reduceat(count.astype(float)**2, start))[:, None]
                    best[first + at[start]] = cosine.argmax(axis=1)
                    score[first + at[start]] = cosine.max(axis=1).clip(0, 1)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(names).take(pa.array(best)), pa.array(score)],
                                             [*rest, "lang_pred", "score"])

    schema = kept.drop(text).schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(predict, schema)


def fit_prototypes(docs: DataFrame, runs: LetterRuns, language: str = "lang", text: str = "text", doc_id: str = "doc_id") -> dict[str, np.ndarray]:
    """Prototypes from all documents that are not held out and whose language is known."""
    return prototypes(docs.where(~held_out(F.col(doc_id)) & F.col(language).isNotNull()), language, text, runs)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a known language."""
    docs, runs = read_table(spark, base_dir, "documents"), LetterRuns()
    known = fit_prototypes(docs, runs)
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), known, runs)


def length_class(text: Column) -> Column:
    """Texts of 2^n to 2^(n + 1) characters have class n."""
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def least_scores(docs: DataFrame, known: dict[str, np.ndarray], runs: LetterRuns, language: str, text: str, doc_id: str, least: float) -> list[float]:
    """By length class, the score from which a text counts as being in a known language.

    Measured on all labelled texts that the prototypes were not built from: the limit lies
    well below what nearly all of them score.  It is low for short texts, whose scores
    say little, and rises with the length.
    """
    labelled = docs.where(held_out(F.col(doc_id)) & F.col(language).isNotNull() & F.col(text).isNotNull())
    scores = identify_languages(labelled.select(length_class(F.col(text)).alias("size"), F.col(text).alias("text")), known, runs).where(F.col("lang_pred") != UNKNOWN)
    low = scores.groupBy("size").agg(F.percentile_approx("score", 0.005, 10_000).alias("low"), F.count("*").alias("n"))
    found = {r["size"]: MARGIN * r["low"] for r in low.where(F.col("n") >= LEAST_TEXTS).collect()}
    limits = [least]
    for size in range(32):  # a length with too few labelled texts has the limit of the next shorter one
        limits.append(max(least, found.get(size, limits[-1])))
    return limits[1:]


def in_known_language(docs: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id", least: float = 0.05) -> DataFrame:
    """The documents, all columns as they are, that are in one of the languages learned from the labelled ones.

    Rejected are texts without letters and those whose cosine with every prototype is below
    what labelled texts of their length show, or below ``least``.
    """
    runs = LetterRuns()
    known = fit_prototypes(docs, runs, language, text, doc_id)
    rows = identify_languages(docs.select(F.struct("*").alias("doc"), text), known, runs, text)
    limits = F.array(*[F.lit(x) for x in least_scores(docs, known, runs, language, text, doc_id, least)])
    enough = F.col("score") >= F.get(limits, length_class(F.col(f"doc.`{text}`")))
    return rows.where((F.col("lang_pred") != UNKNOWN) & enough).select("doc.*")
