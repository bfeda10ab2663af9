"""SentencePiece ids of whole texts from a table of distinct words.

SentencePiece marks every space with U+2581 and puts one mark before a text. In most vocabularies no piece has a mark
after another character, so no piece reaches from one marked word into the next, and a text's ids are those of its
marked words end to end. Each task therefore segments a distinct marked word once, keeps its ids in a table, and joins
them back by position. A vocabulary without that property, or whose normaliser rewrites texts, has its texts segmented
whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_encoder import gather
from tessera.llm.wordhash import text_blocks

MARK = "▁"
# A task's table starts anew beyond this many words, which bounds its memory.
TABLE_WORDS = 200_000
# Words given to the library at once; their ids are Python objects until they are in the table.
_WORDS_A_CALL = 20_000


def words_stand_alone(model: bytes) -> bool:
    """Whether a serialized model leaves texts as they are and has no piece that reaches past a marked word."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    plain = (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
             and not rules.precompiled_charsmap and not proto.trainer_spec.treat_whitespace_as_suffix)
    return plain and not any(MARK in piece.piece.lstrip(MARK) for piece in proto.pieces)


class PieceTable:
    """Encodes and decodes blocks of texts, remembering the ids of every marked word it has met."""

    def __init__(self, model_file: str, table_words: int = TABLE_WORDS) -> None:
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_file=model_file)
        self._alone = words_stand_alone(self._pieces.serialized_model_proto())
        self._limit = table_words
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._flat, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _segment(self, words: list[str]) -> list[list[int]]:
        """The ids of marked words, each given with a space for its first mark."""
        found = self._pieces.encode([word[1:] for word in words], num_threads=1)
        for i, word in enumerate(words):
            if word == " ":  # a mark alone, which ends a text; the library gives none to an empty one
                found[i] = self._pieces.encode("a ")[len(self._pieces.encode("a")):]
        return found

    def _codes(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word in the table, after adding those that are new."""
        names = words.to_pylist()
        if len(self._place) + len(names) > self._limit:
            self._forget()
        new = [word for word in names if word not in self._place]
        counts, flat = [self._counts], [self._flat]
        for at in range(0, len(new), _WORDS_A_CALL):
            ids = self._segment(new[at:at + _WORDS_A_CALL])
            counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.int32))
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        self._counts, self._flat = np.concatenate(counts), np.concatenate(flat)
        return np.fromiter(map(self._place.__getitem__, names), np.int64, len(names))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts in order: (ids end to end, number of ids of each text). Null texts are empty."""
        if not self._alone:
            for text in texts.to_pylist():
                ids = np.array(self._pieces.encode(text or "", num_threads=1), np.int32)
                yield ids, np.array([len(ids)])
            return
        for _, data, offsets in text_blocks(pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")):
            sizes = np.diff(offsets)
            data = np.insert(data, offsets[:-1][sizes > 0], np.uint8(32))
            offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
            begins = data == 32
            begins[1:] &= data[:-1] != 32
            begins[offsets[:-1][sizes > 0]] = True
            starts = np.flatnonzero(begins)
            if not len(starts):
                yield np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
                continue
            marked = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
            codes = self._codes(marked.dictionary)[marked.indices.to_numpy()]
            upto = np.concatenate([[0], np.cumsum(self._counts[codes])])[np.searchsorted(starts, offsets)]
            yield gather(self._flat, self._counts, codes), np.diff(upto)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs(doc_id, text, ...)``, without begin or end ids.

    Null and empty texts have no ids. Rows that repeat, also with a null doc_id, each get a row. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model_file)
        for batch in batches:
            at = 0
            for ids, counts in table.encode(batch.column("text")):
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(counts)), pa.ListArray.from_arrays(ends, ids)],
                                                 ["doc_id", "ids"])
                at += len(counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text) for ``encoded(doc_id, ids, ...)``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                texts = pieces.decode([ids or [] for ids in some.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_digests(decoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of ``decoded(doc_id, ids, text)``.

    ids_sha256 is that of the decimal ids joined by commas.
    """
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' ids and of the texts decoded from them, with the tokenizer folder's piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(decode_pieces(encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model), model))
