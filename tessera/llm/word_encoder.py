"""Token ids of many words at once, from a tokenizer that never joins across white space."""

from __future__ import annotations

import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Marks that often end a word; the tokenizer splits them from its letters.
END_MARKS = '.,!?;:)"%&$#*'


class WordEncoder:
    """Encodes words with a tokenizer that lower-cases and never joins across white space."""

    def __init__(self, tokenizer_file: str, kept_words: int = 2_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self._tokenizer.get_vocab_size()
        self._limit = kept_words
        self._forget()
        # Lower-case letters need neither normalising nor splitting, so many such words go through as one text;
        # the last id of each is one that ends a word.
        self._letters = Tokenizer.from_file(tokenizer_file)
        self._letters.normalizer = normalizers.Sequence([])
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._closes = np.zeros(self.size, bool)
        self._closes[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._flat, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        counts = np.diff(np.flatnonzero(self._closes[ids]), prepend=-1)
        return (ids, counts) if len(counts) == len(words) and counts.sum() == len(ids) else self._each(words)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words end to end, and each word's count.

        Words are remembered from call to call, up to a number that bounds the memory.
        """
        words = words.cast(pa.large_string())
        if len(self._known) + len(words) > self._limit:
            self._forget()
        place = pc.index_in(words, value_set=self._known)
        new = words.filter(place.is_null())
        flat, counts = self._encode_new(new)
        codes = place.fill_null(0).to_numpy().astype(np.int64)
        codes[place.is_null().to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._flat, self._counts = np.concatenate([self._flat, flat]), np.concatenate([self._counts, counts])
        return gather(self._flat, self._counts, codes), self._counts[codes]

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stems = pc.utf8_rtrim(words, characters=END_MARKS)
        # The lower case of one letter ends in a mark that joins the marks after it; its words are left to the tokenizer.
        alone = pc.and_(pc.utf8_is_alpha(stems), pc.invert(pc.match_substring(stems, "\u0130")))
        stems = pc.if_else(alone, pc.utf8_lower(stems), words)
        tails = pc.if_else(alone, pc.replace_substring_regex(words, rf"^.*?([{END_MARKS}]*)$", r"\1"), "")
        pieces = pa.concat_arrays([stems, tails]).dictionary_encode()
        names, codes = pieces.dictionary, pieces.indices.to_numpy()
        lower = pc.and_(pc.utf8_is_alpha(names), pc.equal(names, pc.utf8_lower(names))).to_numpy(zero_copy_only=False).copy()
        other = np.flatnonzero(lower & ~pc.string_is_ascii(names).to_numpy(zero_copy_only=False))
        lower[other] = [unicodedata.is_normalized("NFC", name) for name in names.take(pa.array(other)).to_pylist()]
        found, order = [], []
        for encode, chosen in ((self._together, lower), (self._each, ~lower)):
            at = np.flatnonzero(chosen)
            for i in range(0, len(at), 20_000):
                order.append(at[i:i + 20_000])
                found.append(encode(names.take(pa.array(order[-1])).to_pylist()))
        if not found:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        flat, counts = (np.concatenate(x) for x in zip(*found))
        place = np.empty(len(names), np.int64)
        place[np.concatenate(order)] = np.arange(len(names))
        codes = place[codes].reshape(2, -1).T.ravel()
        return gather(flat, counts, codes), counts[codes].reshape(-1, 2).sum(1)


def gather(flat: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` (of ``counts`` elements each) named by ``codes``, end to end."""
    lengths = counts[codes]
    shift = (np.cumsum(counts) - counts)[codes] - (np.cumsum(lengths) - lengths)
    place = np.repeat(shift, lengths)
    place += np.arange(len(place))
    return flat[place]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, code of every word in order, words up to the end of each text)."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
