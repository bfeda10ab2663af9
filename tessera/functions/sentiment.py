"""Lexicon sentiment scoring.

A text's words are its runs of ASCII letters, lowercased. A lexicon term of
n words matches every run of n consecutive equal words; the score is the sum
of the valences of all matches, and the label is the score's sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ascii_words


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """``(term_words, valence)``: trimmed, lowercased, non-empty terms as word lists; equal terms averaged."""
    term = F.split(F.lower(F.regexp_replace("term", r"^\s+|\s+$", "")), r"\s+")
    clean = lexicon.select(term.alias("term_words"), "valence").where(F.array_join("term_words", "") != "")
    return clean.groupBy("term_words").agg(F.avg("valence").alias("valence"))


def text_scores(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``(key, score)`` of the texts with at least one match.

    Each word, with as many following words as the longest term has, is joined
    to the terms that start with it. The work per text therefore does not grow
    with the lexicon, and Spark picks the join by the lexicon's size.
    """
    terms = normalized_lexicon(lexicon).withColumn("_word", F.get("term_words", F.lit(0)))
    longest = terms.agg(F.max(F.size("term_words"))).scalar()
    texts = df.select(key, ascii_words(F.col(text_col)).alias("_words"), F.coalesce(longest, F.lit(1)).alias("_longest"))
    runs = F.transform("_words", lambda _, i: F.slice("_words", i + 1, F.col("_longest")))
    starts = texts.select(key, F.explode(runs).alias("_run")).withColumn("_word", F.get("_run", F.lit(0)))
    matches = starts.join(terms, "_word").where(F.slice("_run", 1, F.size("term_words")) == F.col("term_words"))
    return matches.groupBy(key).agg(F.sum("valence").alias("score"))


def label(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
