"""Plot-corpus operators: index terms, TF-IDF, clustering and the 2-D map."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tessera.functions.text import index_terms, tfidf_tokens
from tessera.operators.relational import ordered_tuples

MOVIES = "movie_id bigint, title string, overview string, genres string, release_year int"


def test_index_terms_split_rule(spark):
    df = spark.createDataFrame([("O'Neil-Smith x2y 42, été",), (None,)], "t string")
    got = [r.x for r in df.select(index_terms(F.col("t")).alias("x")).collect()]
    assert got == [["o", "neil", "smith", "xy", "t"], []]


def brute_tfidf(texts: dict[int, str], stop: list[str]):
    tokens = {}
    for i, t in texts.items():
        if t is None:
            continue
        tokens[i] = [w for w in regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower()) if w not in stop]
    n = len(tokens)
    df = Counter(w for ws in tokens.values() for w in set(ws))
    out = {}
    for i, ws in tokens.items():
        tf = Counter(ws)
        raw = {w: c * (math.log((1 + n) / (1 + df[w])) + 1) for w, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out.update({(i, w): v / norm for w, v in raw.items()})
    return out


def test_stop_word_parameter(spark):
    df = spark.createDataFrame([("Über alles and the 42 a",)], "t string")
    assert df.select(tfidf_tokens(F.col("t"), ["and"]).alias("x")).first().x == ["über", "alles", "the", "42"]
