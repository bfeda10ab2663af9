"""Token counts that follow edits without encoding whole documents again.

A document is cut at white space into leaves of some hundred characters. The leaves'
token counts form a segment tree; its root is the document's count. An edit encodes only
the leaves it touches, with a neighbour where it may join two words, and updates the sums
above them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import saved
from tessera.llm.word_encoder import WordEncoder, split_words

LEAF_CHARS = 512
CHUNK_CHARS = 16_000_000
_SPACE = re.compile(r"[\x20\x09-\x0D]")


def leaf_ends(text: str) -> list[int]:
    """Where the leaves of a text end: each but the last just before white space."""
    ends, at = [], LEAF_CHARS
    while at < len(text) and (found := _SPACE.search(text, at)):
        ends.append(found.start())
        at = found.start() + LEAF_CHARS
    return [*ends, len(text)]


def count_tokens(texts: list[str], encoder: WordEncoder) -> np.ndarray:
    """The number of ids of each text."""
    words, codes, ends = split_words(pa.array(texts, pa.large_string()))
    _, counts = encoder.encode_words(words)
    return np.diff(np.concatenate([[0], np.cumsum(counts[codes])])[ends], prepend=0)


def grow_tree(leaves: np.ndarray) -> np.ndarray:
    """A segment tree as an array: the root at 1, the children of i at 2i and 2i + 1, the leaves last."""
    width = 1 << max(0, int(len(leaves) - 1).bit_length())
    tree = np.zeros(2 * width, np.int64)
    tree[width:width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width:2 * width] = tree[2 * width:4 * width:2] + tree[2 * width + 1:4 * width:2]
    return tree


def set_leaf(tree: np.ndarray, leaf: int, count: int) -> None:
    """Change one leaf and the sums above it."""
    at = len(tree) // 2 + leaf
    change = count - tree[at]
    while change and at:
        tree[at] += change
        at //= 2


def touched_regions(text: str, ends: list[int], edits: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(first leaf, last leaf, new text) of the regions that must be encoded again.

    ``edits`` are (start, end, replacement) in characters of the old text. They apply in order of position; one
    that begins before the end of an earlier one is ignored, and positions outside the text are moved to its ends.
    """
    regions: list[list] = []
    done = 0
    for start, end, replacement in sorted(edits):
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        if start < done:
            continue
        # The characters beside the edit belong to its context.
        first, last = (int(np.searchsorted(ends, x, side="right")) for x in (max(start - 1, 0), end))
        first, last = min(first, len(ends) - 1), min(last, len(ends) - 1)
        if not regions or regions[-1][1] < first:
            regions.append([first, last, [], ends[first - 1] if first else 0])
        region = regions[-1]
        region[1] = max(region[1], last)
        region[2] += [text[region[3]:start], replacement]
        region[3] = done = end
    return [(first, last, "".join(parts) + text[at:ends[last]]) for first, last, parts, at in regions]


def plant_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, version, ends, tree) for every row of ``docs(doc_id, text, ...)``, written to the shared folder.

    version is a hash of the text, so a tree is only used with the text it counts. Null texts are empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for frame in batches:
            texts, low = frame["text"].tolist(), 0
            while low < len(texts):
                high, chars, ends, leaves = low, 0, [], []
                while high < len(texts) and chars < CHUNK_CHARS:
                    text = texts[high]
                    ends.append(leaf_ends(text))
                    leaves += [text[a:b] for a, b in zip([0, *ends[-1]], ends[-1])]
                    chars, high = chars + len(text), high + 1
                counts = np.split(count_tokens(leaves, encoder), np.cumsum([len(e) for e in ends])[:-1])
                yield frame.iloc[low:high][["doc_id", "version"]].assign(ends=ends, tree=[grow_tree(c) for c in counts])
                low = high

    rows = _versions(docs)
    return saved(rows.mapInPandas(run, "doc_id long, version long, ends array<int>, tree array<long>"), "token-trees")


def _versions(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))


def count_after_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, n_edits, chars_encoded) for every tree.

    ``edits(doc_id, start, end, replacement)`` refer to the characters of ``docs(doc_id, text, ...)``. Edits with a null
    doc_id or position are ignored, a null replacement deletes. Documents without edits keep their count and
    nothing of them is read or encoded. Rows that repeat a doc_id are all edited.
    """
    wanted = (edits.where("doc_id is not null and start is not null and end is not null")
              .select(F.col("doc_id").cast("long"), F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
                                                             F.coalesce("replacement", F.lit("")).alias("replacement")).alias("edit"))
              .groupBy("doc_id").agg(F.collect_list("edit").alias("edits")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for frame in batches:
            regions, owners = [], []
            for i, (text, ends, changes) in enumerate(zip(frame["text"], frame["ends"], frame["edits"])):
                found = touched_regions(text, list(ends), [(e["start"], e["end"], e["replacement"]) for e in changes])
                regions += found
                owners += [i] * len(found)
            trees = [np.array(t) for t in frame["tree"]]
            encoded = np.zeros(len(frame), np.int64)
            for i, (first, last, text), count in zip(owners, regions, count_tokens([r[2] for r in regions], encoder).tolist()):
                encoded[i] += len(text)
                for leaf in range(first, last + 1):
                    set_leaf(trees[i], leaf, count if leaf == first else 0)
            yield frame[["doc_id", "version"]].assign(tokens_after=[int(t[1]) if len(t) > 1 else 0 for t in trees],
                                                      n_edits=frame["edits"].map(len), chars_encoded=encoded)

    edited = (_versions(docs).join(wanted, "doc_id").dropDuplicates(["doc_id", "version"])
              .join(trees.dropDuplicates(["doc_id", "version"]), ["doc_id", "version"])
              .select("doc_id", "version", "text", "ends", "tree", "edits")
              .mapInPandas(run, "doc_id long, version long, tokens_after long, n_edits long, chars_encoded long"))
    before = F.get("tree", F.lit(1)).alias("tokens_before")
    return (trees.select("doc_id", "version", before).join(edited, ["doc_id", "version"], "left")
            .select("doc_id", "tokens_before", F.coalesce("tokens_after", "tokens_before").alias("tokens_after"),
                    F.coalesce("n_edits", F.lit(0)).alias("n_edits"), F.coalesce("chars_encoded", F.lit(0)).alias("chars_encoded")))


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
