"""SentencePiece ids of texts and texts of ids, segmenting each distinct word of a corpus once.

With most models no piece goes on after a word's end, so a text's ids are those of
its marked words (each with the spaces before it) one after another.  Texts are cut
a slice at a time into the slice's distinct words and, per place, the number of the
word there.  Distinct words meet in buckets by their hash, where each is segmented
once for all slices that hold it; a slice gets the ids back and puts them in by place.
Only words, ids and numbers move, packed and compressed, never the texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from ..storage import saved
from ..tables import read_table
from .columns import text_last
from .words import utf8_slices

#: Bytes of text in a slice.
SLICE = 1 << 24
#: Texts that are decoded before they are handed on.
DECODED_ROWS = 500
#: The character that stands for a space in pieces.
MARK = "▁"


def read_model(path: str) -> bytes:
    """A model file's content; an error if the model can't be applied word by word."""
    with open(path, "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())):
        raise ValueError(f"{path}: pieces go on after a word's end")
    sample = " a  ﬁ Å\t　b "
    if processor.decode(processor.encode(sample)) != sample:
        raise ValueError(f"{path}: the model changes texts before it cuts them")
    return model


def marked_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Per slice of texts: first row, number of words per text, and the words, each led by its spaces.

    A text that isn't empty gets one more space in front, as the model itself adds.
    """
    for first, end, *_ in utf8_slices(texts, SLICE):
        own = pc.replace_substring(texts.slice(first, end - first).fill_null(""), MARK, " ")
        own = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise(" ", own, ""))
        _, _, data, offsets = next(utf8_slices(own, own.nbytes))
        space = data == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        yield first, np.diff(np.searchsorted(starts, offsets)), words


def packed(values: pa.Array) -> bytes:
    batch, sink = pa.record_batch([values], ["v"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write(batch)
    return zstandard.compress(sink.getvalue(), 6)


def unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch().column(0)


def sliced(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array, np.ndarray, bytes]]:
    """Per slice: first row, words per row, each place's word number, distinct words by bucket, the buckets' bounds, a digest of the words."""
    for first, counts, words in marked_words(texts):
        coded = words.dictionary_encode()
        own = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) % buckets
        order = np.argsort(own, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        distinct = coded.dictionary.take(pa.array(order)).cast(pa.string())
        key = hashlib.blake2b(digest_size=16)
        for part in distinct.buffers()[1:]:
            key.update(part or b"")
        yield first, counts, number[coded.indices.to_numpy()], distinct, np.searchsorted(own[order], np.arange(buckets + 1)), key.digest()


def wanted_words(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """The distinct words of every slice, one packed row per bucket."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, words, bounds, key in sliced(batch.column(0), buckets):
                held = np.flatnonzero(np.diff(bounds))
                parts = [packed(words.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in held]
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(held), pa.binary()), pa.array(held, pa.int32()), pa.array(parts, pa.binary())],
                                                 ["slice", "bucket", "words"])

    return docs.select(text).mapInArrow(ask, "slice binary, bucket int, words binary")


def segmented(wanted: DataFrame, model: bytes) -> DataFrame:
    """The ids of all wanted words, packed alike; a task remembers the words of one bucket."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, known, last = SentencePieceProcessor(model_proto=model), {}, (None, None)
        kind = pa.list_(pa.uint16() if processor.get_piece_size() <= 1 << 16 else pa.int32())
        for batch in batches:
            done = []
            for key, bucket, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last == (bucket, key):
                    continue  # slices with the same words
                if bucket != last[0]:
                    known = {}
                last = bucket, key
                words = unpacked(data).to_pylist()
                new = [word for word in words if word not in known]
                # The model puts the first space in front by itself, but not before an empty text.
                for word, ids in zip(new, processor.encode([word[1:] for word in new], num_threads=1), strict=True):
                    known[word] = ids or [processor.piece_to_id(MARK)]
                done.append((key, bucket, packed(pa.array([known[word] for word in words], kind))))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.binary()))],
                                             ["slice", "bucket", "ids"])

    return wanted.repartition("bucket").sortWithinPartitions("bucket", "slice").mapInArrow(encode, "slice binary, bucket int, ids binary")


def encoded(docs: DataFrame, model: bytes, text: str = "text", name: str = "ids", from_files: bool = False) -> DataFrame:
    """``docs`` with the ids of each whole text, as an array column ``name``, in place of the text.

    Equal to the model's own encoding without begin and end ids.  A null or empty
    text has an empty array; every row is kept, whatever its id, and a column that
    is already called ``name`` gives way.  A slice holds about 16 MB of text, a longer
    text is a slice of its own.  The texts are read twice in the same order, so they are
    written first unless ``docs`` comes straight ``from_files``.
    """
    docs, _ = text_last(docs.drop(name), text)
    docs = docs if from_files else saved(docs, "texts")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = StructType(docs.schema.fields[:-1])
    numbers = (StructType().add("slice", BinaryType()).add("rows", ArrayType(row)).add("counts", ArrayType(IntegerType())).add("places", BinaryType()))
    schema = StructType([*row.fields]).add(name, ArrayType(IntegerType()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.StructArray.from_arrays(batch.columns[:-1], fields=list(batch.schema)[:-1])
            for first, counts, places, *_, key in sliced(batch.columns[-1], buckets):
                planes = np.ascontiguousarray(places.view(np.uint8).reshape(-1, 4).T)  # like bytes together compress best
                own = pa.concat_arrays([rows.slice(first, len(counts))])
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.ListArray.from_arrays([0, len(own)], own), pa.array([counts], pa.list_(pa.int32())),
                                                  pa.array([packed(pa.array(planes.ravel()))])], numbers.names)

    def put_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, counts, places, found = (batch.column(c)[i] for c in ("rows", "counts", "places", "found"))
                ends = np.concatenate([[0], np.cumsum(counts.values.to_numpy())])
                ids, bounds = pa.array([], pa.int32()), np.zeros(1, np.int32)
                if ends[-1]:
                    if not found.is_valid:
                        raise ValueError("the texts came in another order when read again: they are not straight from files")
                    table = pa.concat_arrays([unpacked(part["ids"]) for part in sorted(found.as_py(), key=lambda p: p["bucket"])])
                    planes = unpacked(places.as_py()).to_numpy().reshape(4, -1)
                    taken = table.take(pa.array(np.ascontiguousarray(planes.T).view(np.int32).ravel()))
                    ids, bounds = taken.flatten().cast(pa.int32()), np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.ListArray.from_arrays(pa.array(bounds[ends], pa.int32()), ids)], schema.names)

    found = segmented(wanted_words(docs, text, buckets), model).groupBy("slice").agg(F.collect_list(F.struct("bucket", "ids")).alias("found"))
    return docs.mapInArrow(number, numbers).join(found, "slice", "left").drop("slice").mapInArrow(put_in, schema)


def decoded(docs: DataFrame, model: bytes, ids: str = "ids", name: str = "text") -> DataFrame:
    """``docs`` with the text that the model makes of ``ids``, as the column ``name``; null ids are none, their text is empty."""
    docs = docs.drop(name)
    at, schema = docs.columns.index(ids), StructType([*docs.schema.fields]).add(name, StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for first in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [processor.decode(ids) if ids else "" for ids in (value.as_py() for value in batch.column(at))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return docs.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its number of ids, and digests of the ids (comma-joined) and of the text decoded from them.

    The model file is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless a path is given.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decoded(encoded(docs, model, from_files=True), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
