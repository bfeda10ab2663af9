"""Token ids of documents in grammar-compressed shard files.

Documents are written in ascending doc_id order. Each file holds one shard, whose ids
are compressed by rounds of pair replacement: the most frequent neighbouring ids become
a new symbol (a rule), which later rounds may pair again. Rules and the number of ids
each symbol stands for are stored with the shard, so a document is decoded from its own
symbols alone. No rule crosses the end of a document. Rounds go on until no pair is
frequent; rarer ones would need so many rules that longer symbols cost more than they save.

File layout, little-endian: the magic bytes, six uint32 (documents, rules, base ids,
symbol width in bytes, end id, unused), uint64 symbols; then per document int64 doc_id,
uint64 first symbol and uint64 first id within the shard; per rule two uint32 (left,
right) and one uint32 length; then the symbols.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import attempt_file, dealt_files, open_file, saved, write_file
from tessera.llm.word_encoder import WordEncoder, gather, split_words
from tessera.session import scratch_path

MAGIC = b"TGRAM01\n"
RULES_PER_ROUND = 4_000
# A pair is frequent if it occurs this often, and once in so many ids of its shard.
LEAST_COUNT = 4
IDS_PER_PAIR = 150_000
SHARD_CHARS = 16_000_000
PARTITION_BYTES = 64_000_000
_BINS = 1 << 20


def _bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A bin below ``_BINS`` for each pair of symbols."""
    return (((left * np.uint32(0x9E3779B1) ^ right) * np.uint32(0x85EBCA77)) >> np.uint32(12)).astype(np.int32)


class Grammar:
    """Rules that replace frequent neighbouring symbols; symbol base + r stands for rules[r], lengths[r] ids long."""

    def __init__(self, base: int, barred: tuple[int, ...], n_ids: int) -> None:
        self.base, self._barred, self._least = base, list(barred), max(LEAST_COUNT, n_ids // IDS_PER_PAIR)
        self.rules, self.lengths = np.zeros((0, 2), np.uint32), np.ones(base, np.uint32)

    def _frequent_pairs(self, symbols: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The most frequent pairs (n, 2) without barred symbols, and the bin of the pair that starts at each symbol.

        A symbol is on one side of all its pairs, or has one pair, with itself. No two pairs share a bin.
        """
        bins = _bins(symbols[:-1], symbols[1:])
        for barred in self._barred:
            at = np.flatnonzero(symbols == barred)
            bins[at[at < len(bins)]] = bins[at[at > 0] - 1] = _BINS
        weights = None if weights is None else weights[:-1]
        full = np.bincount(bins, weights, minlength=_BINS + 1)[:_BINS]
        large = np.sort(full[full >= self._least])[-2 * RULES_PER_ROUND:]
        if not len(large):
            return np.zeros((0, 2), np.uint32), bins
        hot = np.append(full >= large[0], False)
        at = np.flatnonzero(hot[bins])
        keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        if weights is None:
            pairs, counts = np.unique(keys, return_counts=True)
        else:
            pairs, where = np.unique(keys, return_inverse=True)
            counts = np.bincount(where, weights[at], minlength=len(pairs))
        pairs = pairs[np.argsort(-counts, kind="stable")][:np.count_nonzero(counts >= self._least)]
        lefts, rights = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        side: dict[int, str] = {}
        used: set[int] = set()
        chosen = []
        for left, right, place in zip(lefts.tolist(), rights.tolist(), _bins(lefts, rights).tolist()):
            sides = ("left", "right") if left != right else ("both", "both")
            if place not in used and side.get(left, sides[0]) == sides[0] and side.get(right, sides[1]) == sides[1]:
                side[left], side[right] = sides
                used.add(place)
                chosen.append((left, right))
                if len(chosen) == RULES_PER_ROUND:
                    break
        return np.array(chosen, dtype=np.uint32).reshape(-1, 2), bins

    def compress(self, symbols: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """``symbols`` after rounds of replacement, until no pair is frequent; ``weights`` says how often each of them really occurs."""
        symbols = symbols.astype(np.uint32)
        while len(symbols) > 1:
            found, bins = self._frequent_pairs(symbols, weights)
            if not len(found):
                break
            rule_of = np.full(_BINS + 1, -1, np.int32)
            rule_of[_bins(found[:, 0], found[:, 1])] = np.arange(len(found))
            rule = rule_of[bins]
            at = np.flatnonzero(rule >= 0)
            rule = rule[at]
            same = (found[rule, 0] == symbols[at]) & (found[rule, 1] == symbols[at + 1])
            at, rule = at[same], rule[same]
            # In a run of equal symbols every second pair is replaced.
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            second = (np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0
            at, rule = at[second], rule[second]
            symbols[at] = self.base + len(self.rules) + rule
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
            weights = None if weights is None else weights[keep]
            self.rules = np.concatenate([self.rules, found])
            self.lengths = np.concatenate([self.lengths, self.lengths[found[:, 0]] + self.lengths[found[:, 1]]])
        return symbols


def return_freed_memory() -> None:
    """Hand memory that is no longer used back to the system, as a worker lives on and shares its machine with others."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def shard_bytes(doc_ids: np.ndarray, texts: list[str], encoder: WordEncoder, end_id: int) -> tuple[list[bytes], int]:
    """The file of one shard in parts, and the number of ids it holds.

    Pairs inside words are counted and replaced in the shard's distinct words, weighted by their occurrences;
    further rounds over the whole shard join symbols of neighbouring words.
    """
    words, codes, ends = split_words(pa.array(texts, pa.large_string()))
    word_ids, counts = encoder.encode_words(words)
    gap = encoder.size  # stands between words and is never written
    flat = np.insert(word_ids, np.cumsum(counts), np.uint32(gap))
    grammar = Grammar(encoder.size + 1, (gap, end_id), int(counts[codes].sum()))
    flat = grammar.compress(flat, np.repeat(np.bincount(codes, minlength=len(counts)), counts + 1))
    gaps = np.flatnonzero(flat == gap)
    spans = np.diff(gaps, prepend=-1) - 1
    upto = lambda per_word: np.concatenate([[0], np.cumsum(per_word[codes])])[ends]
    symbols = np.insert(gather(flat[flat != gap], spans, codes), upto(spans), np.uint32(end_id))
    n_ids = np.diff(upto(counts), prepend=0) + 1
    first_id = np.cumsum(n_ids) - n_ids
    symbols = grammar.compress(symbols)
    lengths = grammar.lengths[symbols]
    first_symbol = np.searchsorted(np.cumsum(lengths, dtype=np.int64), first_id, side="right")
    width = next(w for w in (2, 3, 4) if grammar.base + len(grammar.rules) <= 1 << 8 * w)
    head = np.array([len(doc_ids), len(grammar.rules), grammar.base, width, end_id, 0], "<u4").tobytes()
    return [MAGIC, head, np.uint64(len(symbols)).tobytes(), doc_ids.astype("<i8").tobytes(), first_symbol.astype("<i8").tobytes(),
            first_id.astype("<i8").tobytes(), grammar.rules.astype("<u4").tobytes(),
            grammar.lengths[grammar.base:].astype("<u4").tobytes(), symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()], int(n_ids.sum())


class ShardReader:
    """Reads single documents or whole runs of them from a shard file."""

    def __init__(self, uri: str) -> None:
        self._file = open_file(uri)
        if self._file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        docs, n_rules, base, self._width, self.end_id, _ = np.frombuffer(self._file.read(24), "<u4").tolist()
        self._symbols = int(np.frombuffer(self._file.read(8), "<u8")[0])
        self.doc_ids, self._first_symbol, self.first_id = (np.frombuffer(self._file.read(8 * docs), t) for t in ("<i8", "<i8", "<i8"))
        rules = np.frombuffer(self._file.read(8 * n_rules), "<u4").reshape(-1, 2)
        lengths = np.frombuffer(self._file.read(4 * n_rules), "<u4").tolist()
        self._start = self._file.tell()
        # Every symbol's ids end to end; a rule's parts are older than the rule.
        flat = [np.arange(base, dtype=np.uint32)]
        parts: list[np.ndarray] = []
        for left, right in rules.tolist():
            parts.append(np.concatenate([parts[x - base] if x >= base else np.array([x], np.uint32) for x in (left, right)]))
        self._flat = np.concatenate(flat + parts)
        self._length = np.concatenate([np.ones(base, np.int64), np.array(lengths, np.int64)])
        self._head = np.cumsum(self._length) - self._length

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` - 1 of the shard, end to end."""
        a = int(self._first_symbol[first]) if first < len(self.doc_ids) else self._symbols
        b = int(self._first_symbol[last]) if last < len(self.doc_ids) else self._symbols
        self._file.seek(self._start + a * self._width)
        symbols = np.zeros((b - a, 4), np.uint8)
        symbols[:, :self._width] = np.frombuffer(self._file.read((b - a) * self._width), np.uint8).reshape(-1, self._width)
        symbols = symbols.view("<u4").ravel()
        lengths = self._length[symbols]
        heads = np.cumsum(lengths) - lengths
        return self._flat[np.arange(int(lengths.sum())) + np.repeat(self._head[symbols] - heads, lengths)]

    def close(self) -> None:
        self._file.close()


def write_token_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                       shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Encode ``docs(doc_id, text, ...)`` into shard files under ``folder``; returns the list of files.

    Rows are ordered by doc_id, nulls first and written as -1, and each text's ids end with ``end_id``; null texts
    are empty. A shard closes with the document that fills ``shard_chars`` characters. The list has part, shard,
    file, n_docs, n_ids; only files in it count, since a repeated task writes new ones. An empty table gives an
    empty list. Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, shard = TaskContext.get().partitionId(), 0
        encoder = WordEncoder(tokenizer_file)
        names: list[int] = []
        texts: list[str] = []

        def flush() -> pd.DataFrame:
            data, n_ids = shard_bytes(np.array(names, np.int64), texts, encoder, end_id)
            file = attempt_file(folder, f"part-{part:05d}-{shard:05d}", ".ids")
            write_file(file, data)
            listed = pd.DataFrame({"part": [part], "shard": [shard], "file": [file], "n_docs": [len(names)], "n_ids": [n_ids]})
            names.clear()
            texts.clear()
            del data
            return_freed_memory()
            return listed

        chars = 0
        for frame in batches:
            for name, text in zip(frame["doc_id"].fillna(-1), frame["text"].fillna("")):
                names.append(int(name))
                texts.append(text)
                chars += len(text)
                if chars >= shard_chars:
                    yield flush()
                    shard, chars = shard + 1, 0
        if names:
            yield flush()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Few, large ranges: a task encodes each of its distinct words once.
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_BYTES + 1
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInPandas(run, "part int, shard int, file string, n_docs long, n_ids long"), "shards")


def read_token_shards(shards: DataFrame, docs_per_read: int = 2_000) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files, in file order.

    start counts the ids of all documents before it in all files; ids_crc32 is that of the ids as little-endian
    unsigned 32-bit integers, with the end id.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    files = shards.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for file, before in zip(frame["file"], frame["before"]):
                reader = ShardReader(file)
                for a in range(0, len(reader.doc_ids), docs_per_read):
                    b = min(a + docs_per_read, len(reader.doc_ids))
                    ids = reader.read(a, b).astype("<u4")
                    starts = reader.first_id[a:b]
                    bounds = [*(starts - starts[0]).tolist(), len(ids)]
                    yield pd.DataFrame({
                        "doc_id": reader.doc_ids[a:b], "start": starts + before, "n_tokens": np.diff(bounds),
                        "ids_crc32": [zlib.crc32(ids[x:y]) for x, y in zip(bounds, bounds[1:])]})
                reader.close()

    return dealt_files(files).mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, written to shard files and read back."""
    return tokenize_to_shards(spark.read.parquet(f"{folder}/documents.parquet"))


def tokenize_to_shards(docs: DataFrame) -> DataFrame:
    """Write ``docs`` with the tokenizer folder's word vocabulary and end id 2, then describe what the files hold."""
    where = scratch_path(docs.sparkSession, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_shards(write_token_shards(docs, where, tokenizer, end_id=2))
