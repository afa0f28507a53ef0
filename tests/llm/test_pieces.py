"""SentencePiece ids against the sentencepiece library itself.  Texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cobble.llm.pieces import decoded, encoded, read_model


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_equals_the_library_and_back(spark, model):
    rng = random.Random(4)
    parts = ["the", "water", "Ünï", "日本語の", "▁", " ", "  ", "\t", "\r\n", "\x00", "😀", "ﬁ", "<s>", "<0x0A>", "12345", "é", "​", "x" * 300]
    texts = [None, "", " ", "   ", "▁", " a", "a ", "a  b", "word " * 40_000, "日" * 5_000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows = [(rng.choice([None, i]), text, "own", [i], i) for i, text in enumerate([*texts, *texts[:20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, ids array<int>, slice int").repartition(3)
    found = encoded(docs, model)
    assert found.columns == ["doc_id", "words", "slice", "ids"]
    processor = SentencePieceProcessor(model_proto=model)
    expected = {i: processor.encode(text or "") for i, (_, text, *_) in enumerate(rows)}
    got = decoded(found, model).collect()
    assert len(got) == len(rows) and {r.slice: r.ids for r in got} == expected
    assert {r.slice: r.text for r in got} == {i: processor.decode(ids) for i, ids in expected.items()}
    assert encoded(docs.limit(0), model).isEmpty()


def test_null_ids_have_an_empty_text(spark, model):
    assert decoded(spark.createDataFrame([(1, None), (2, [])], "n int, ids array<int>"), model).select("text").distinct().collect() == [("",)]


def test_a_model_with_pieces_over_word_ends_is_refused(model, workdir):
    changed = ModelProto.FromString(model)
    changed.pieces[500].piece = "of▁the"
    with open(f"{workdir}/changed.model", "wb") as file:
        file.write(changed.SerializeToString())
    with pytest.raises(ValueError, match="word's end"):
        read_model(f"{workdir}/changed.model")
