"""Piece ids and decoded texts against the SentencePiece library itself."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm.piece_encoding import PieceTable, decode_pieces, encode_pieces, piece_digests

# Made-up texts: runs of spaces, the space mark itself, control characters, characters without a piece, very long words.
TEXTS = ["", None, " ", "  ", "a ", " a  b ", "▁", "▁▁x ▁", "é\n\n b", "​ \x00", "x 🎉🎉 ퟿", "b" * 3000, " \t \n", "　　a b",
         "<s> </s>x<unk> <0x0A>", "one two one", "one two one", "word " * 20_000]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i if i != 3 else None, t, "ids") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs.repartition(3), model)
    want = {i if i != 3 else None: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    decoded = decode_pieces(encoded, model)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: library.decode(ids) for i, ids in want.items()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in piece_digests(decoded).collect()} == {
        (i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, ids in want.items()}


def test_a_small_table_starts_anew(model):
    library = SentencePieceProcessor(model_file=model)
    table = PieceTable(model, table_words=3)
    for text in ("one two three", "four five", "one six seven", None):
        assert [ids.tolist() for ids, _ in table.encode(pa.array([text], pa.string()))] == [library.encode(text or "")]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_digests(decode_pieces(encode_pieces(docs, model), model)).collect() == []
