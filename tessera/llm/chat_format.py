"""Conversations as single training texts, assembled column-wise from bytes.

A turn is written as ``[INST]role[/INST]text</s>``. Where a role or text holds one of
these control strings itself, a backslash goes in after its first character, and into
every string that already looks so escaped, so reading back is exact. All segment
lengths of a batch are known before any text is copied: their running sums give each
segment's place in one preallocated buffer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
_ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"
_BLOCK_BYTES = 64 << 20


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string stands any more."""
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2\3")


def unescape(texts: pa.Array) -> pa.Array:
    """The texts that ``escape`` was given."""
    return pc.replace_substring_regex(texts, _ESCAPED, r"\1\2\3")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A large_string column's data and offsets."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def assemble(roles: pa.Array, texts: pa.Array, n_turns: np.ndarray, learn: str) -> tuple[pa.Array, pa.Array]:
    """Texts of conversations with ``n_turns`` turns each, and the byte spans in them under the loss mask.

    ``roles`` and ``texts`` hold the turns of all conversations end to end; the spans cover the texts whose role
    is ``learn``.
    """
    counts = len(texts)
    parts = pa.concat_arrays([pa.array([OPEN, CLOSE, END], pa.large_string()), escape(roles), escape(texts)])
    data, offsets = _bytes_of(parts)
    # Five segments a turn: opening, role, closing, text, end.
    turn = np.arange(counts)
    order = np.stack([np.zeros_like(turn), 3 + turn, np.ones_like(turn), 3 + counts + turn, np.full_like(turn, 2)], 1).ravel()
    lengths = np.diff(offsets)[order]
    heads = np.cumsum(lengths) - lengths
    size = int(lengths.sum())
    out = np.empty(size, np.uint8)
    for a in range(0, len(order), 100_000):
        some = lengths[a:a + 100_000]
        start = int(heads[a])
        at = np.arange(int(some.sum()))
        out[start:start + len(at)] = data[at + np.repeat(offsets[:-1][order[a:a + 100_000]] - (heads[a:a + 100_000] - start), some)]
    ends = np.cumsum(n_turns)
    bounds = np.concatenate([heads, [size]])[np.concatenate([[0], ends]) * 5]
    formatted = pa.LargeStringArray.from_buffers(len(n_turns), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    learned = np.flatnonzero(pc.equal(roles, learn).to_numpy(zero_copy_only=False))
    of = np.searchsorted(ends, learned, side="right")
    starts = heads[learned * 5 + 3] - bounds[of]
    spans = np.stack([starts, starts + lengths[learned * 5 + 3]], 1).ravel()
    limits = np.searchsorted(of, np.arange(len(n_turns) + 1)) * 2
    return formatted, pa.ListArray.from_arrays(limits.astype(np.int32), pa.array(spans, pa.int64()))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation of ``turns(conv_id, turn, role, text, ...)``.

    Turns follow their number, nulls first, and ties their role and text. Null roles and texts are empty; repeated
    rows are repeated turns; rows with a null conv_id form one conversation. loss_spans lists byte offsets, start
    and end in turn, of the ``learn`` texts. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def build(table: pa.Table) -> pa.RecordBatch:
            ids = table["conv_id"].combine_chunks()
            known, names = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (known[1:] != known[:-1])]))
            column = lambda c: table[c].combine_chunks().cast(pa.large_string()).fill_null("")
            formatted, spans = assemble(column("role"), column("text"), np.diff(first, append=len(ids)), learn)
            return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted.cast(pa.string()), spans],
                                              ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(pa.Table.from_batches([batch]))
            if sum(t.nbytes for t in held) < _BLOCK_BYTES:
                continue
            table = pa.concat_tables(held)
            last = table["conv_id"][-1]
            cut = pc.index(pc.equal(table["conv_id"], last) if last.is_valid else pc.is_null(table["conv_id"]), True).as_py()
            if cut:
                yield build(table.slice(0, cut))
            held = [table.slice(cut)]
        if held:
            yield build(pa.concat_tables(held))

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, formatted string, loss_spans array<long>")


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of one formatted conversation."""
    turns = [t[len(OPEN):].split(CLOSE, 1) for t in formatted.split(END)[:-1]]
    flat = unescape(pa.array([x for turn in turns for x in turn], pa.large_string())).to_pylist()
    return list(zip(flat[::2], flat[1::2]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their texts and loss spans.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and loss_sha256 (all
    text under the loss mask, unescaped), formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = read_conversation(text)
                raw = text.encode()
                parts = pa.array([raw[a:b].decode() for a, b in zip(spans[::2], spans[1::2])], pa.large_string())
                learned = "".join(unescape(parts).to_pylist())
                rows.append((conv_id, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                     "formatted_chars long")
