"""Tokenizers. Each is a pure Column expression, so it runs inside whole-stage
code generation on the executors and works the same on batch and stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words (the common 127-word list) removed from post tokens and
# plot-corpus TF-IDF terms unless the caller passes another list.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these",
    "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own",
    "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
]

# A URL: the scheme plus the longest run of ASCII letters, digits, '!' and the
# characters '$' through '_' (so it stops at white space, '#' or '~').
URL_PATTERN = r"https?://[a-z!$-_]+"


def _drop_words(tokens: Column, stop_words: list[str]) -> Column:
    # One constant, as a stream builds this expression for every batch.
    stop = F.from_json(F.lit(json.dumps(stop_words)), "array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def post_tokens(text: Column, stop_words: list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Clean word tokens of a post, in order, repeats kept.

    Steps: delete non-ASCII characters; delete URLs; turn ASCII punctuation
    into spaces; lowercase; split on white space; drop one-character tokens
    and stop words. A null text gives an empty array.
    """
    s = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x00-\x7F]", "")
    s = F.regexp_replace(s, URL_PATTERN, "")
    s = F.regexp_replace(s, r"\p{Punct}", " ")
    words = F.split(F.lower(s), r"\s+")
    return _drop_words(F.filter(words, lambda w: F.length(w) > 1), stop_words)


def index_terms(text: Column) -> Column:
    """Inverted-index terms: split at comma, space, apostrophe and hyphen, keep only
    ASCII letters of each piece, lowercase, drop empties. Null gives an empty array."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"[, '\-]")
    return F.filter(F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, "[^A-Za-z]", ""))), lambda t: t != "")


def tfidf_tokens(text: Column, stop_words: list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Maximal runs of two or more letters, digits (any script) or underscores,
    lowercased, minus stop words."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
    return _drop_words(F.transform(runs, F.lower), stop_words)


def words(text: Column) -> Column:
    """Maximal runs of letters or digits in any script, lowercased."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def ascii_words(text: Column) -> Column:
    """Maximal runs of ASCII letters, lowercased."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z]+"), 0)
    return F.when(F.size(found) > 0, F.split(F.lower(F.array_join(found, " ")), " ")).otherwise(found)


def strip_non_ascii(text: Column) -> Column:
    """The text with every non-ASCII character deleted."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")
