"""Word rules on letters whose lower case has another length, and delivery to a search index."""

from __future__ import annotations

import io
import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tfidf_tokens, words
from tessera.operators.posts import keyword_posts, phrase_words
from tessera.streaming import sinks


def test_words_are_cut_before_they_are_lowercased(spark):
    row = spark.range(1).select(words(F.lit("İstanbul Nights")).alias("w"), tfidf_tokens(F.lit("İstanbul Nights")).alias("t")).first()
    assert row["w"] == row["t"] == ["i̇stanbul", "nights"]
    post = spark.createDataFrame([(1, "en", "İstanbul Nights")], "feed_offset bigint, lang string, text string")

    def mentions(*phrases: str) -> bool:
        tracked = phrase_words(spark.createDataFrame([(p,) for p in phrases], "phrase string"))
        return keyword_posts(post, tracked).count() == 1

    assert not mentions("stanbul")
    assert mentions("stanbul", "nights")


def test_refused_documents_are_sent_again(monkeypatch):
    sent = []

    def reply(request, timeout):
        lines = request.data.decode().splitlines()
        sent.append(lines)
        refused = len(sent) == 1
        items = [{"index": {"error": "busy"} if refused and i == 1 else {"status": 201}} for i in range(len(lines) // 2)]
        return io.BytesIO(json.dumps({"errors": refused, "items": items}).encode())

    monkeypatch.setattr(sinks.urllib.request, "urlopen", reply)
    sinks._post("http://index", ["a1", "d1", "a2", "d2"])
    assert sent == [["a1", "d1", "a2", "d2"], ["a2", "d2"]]
    monkeypatch.setattr(sinks.urllib.request, "urlopen", lambda request, timeout: io.BytesIO(b'{"items": [{"index": {"error": "full"}}]}'))
    with pytest.raises(RuntimeError):
        sinks._post("http://index", ["a1", "d1"])
