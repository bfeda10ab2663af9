"""Post-feed parsing, location, tokens, topics, sentiment, vectors and filters."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import post_tokens
from tessera.operators import posts as O
from tessera.sources.posts import created_time, split_feed

FEED = "feed_offset bigint, received_at timestamp, payload string"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def msg(i, text="hello", lang="en", point=None, ring=None, created="Sun Mar 01 00:03:36 +0000 2026", **extra):
    # A made-up feed message in the shape the feed delivers.
    m = {"id": i, "id_str": str(i), "text": text, "lang": lang, "user": {"id": 7, "screen_name": "someone"},
         "coordinates": None if point is None else {"type": "Point", "coordinates": point},
         "place": None if ring is None else {"full_name": "X", "bounding_box": {"type": "Polygon", "coordinates": [ring]}}}
    if created is not None:
        m["created_at"] = created
    m.update(extra)
    return json.dumps(m)


def feed(spark, rows):
    return spark.createDataFrame([(o, T0 + dt.timedelta(seconds=s), p) for o, s, p in rows], FEED)


def test_parse_tolerates_bad_payloads_and_replays(spark):
    rows = [
        (1, 5, msg(1, "first")), (1, 1, msg(1, "first")),  # a replay, delivered earlier than the copy above
        (2, 2, '{"id": 2, "text": "cut of'),  # cut-off JSON
        (3, 3, "[1]"), (4, 4, "null"), (5, 5, ""), (6, 6, "{bad"),
        (7, 7, json.dumps({"delete": {"status": {"id": 1}}})),  # a delete notice parses with null fields
    ]
    posts, bad = split_feed(feed(spark, rows))
    got = {r.feed_offset: r for r in posts.collect()}
    assert set(got) == {1, 7}
    assert got[1].text == "first" and got[1].received_at == T0 + dt.timedelta(seconds=1)
    assert got[7].text is None and got[7].created_at is None
    assert sorted(r.feed_offset for r in bad.collect()) == [2, 3, 4, 5, 6]


def test_coordinates_point_box_or_zero(spark):
    ring = [[-10.0, 40.0], [-10.0, 42.0], [-8.0, 42.0], [-8.0, 40.0]]
    rows = [(1, 1, msg(1, point=[1.5, 2.5], ring=ring)), (2, 2, msg(2, ring=ring)), (3, 3, msg(3)),
            (4, 4, msg(4, ring=ring[:3]))]
    posts, _ = split_feed(feed(spark, rows))
    got = {r.feed_offset: (r.lon, r.lat) for r in O.with_location(posts).collect()}
    assert got[1] == (1.5, 2.5)
    assert got[2] == (-9.0, 41.0)
    assert got[3] == (0.0, 0.0)
    assert got[4] == pytest.approx((-28.0 / 4, 124.0 / 4))  # the divisor stays 4


def test_valid_geo_posts_rules(spark):
    rows = [(1, 1, msg(1, point=[1.0, 1.0])), (2, 2, msg(2, point=[0.0, 1.0])), (3, 3, msg(3, "", point=[1.0, 1.0])),
            (4, 4, msg(4, point=[1.0, 1.0], created=None)), (5, 5, msg(5))]
    posts, _ = split_feed(feed(spark, rows))
    assert [r.feed_offset for r in O.valid_geo_posts(posts).collect()] == [1]


@pytest.mark.parametrize("text, want", [
    ("Hello WORLD, it's https://t.co/ab#tag here", ["hello", "world", "tag"]),
    ("été a b cd", ["cd"]),
    ("see http://x.io/a~bb now", ["bb"]),
    ("repeat repeat", ["repeat", "repeat"]),
    (None, []),
])
def test_post_tokens(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(post_tokens(F.col("t"), ["it", "here", "see", "now"]).alias("x")).first().x == want


def test_created_time_reads_utc(spark):
    df = spark.createDataFrame([("Sun Mar 01 00:03:36 +0000 2026",), ("Sun Mar 01 01:00:00 +0100 2026",), ("junk",), (None,)],
                               "c string")
    got = [r.t for r in df.select(created_time(F.col("c")).alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 0, 3, 36)
    assert got[1] == dt.datetime(2026, 3, 1, 0, 0, 0)
    assert got[2] is None and got[3] is None


def test_topic_rules_first_match_wins(spark):
    rules = [("river fest", "#river_fest"), ("river festival", "#river_festival"), ("marathon", "#marathon")]
    df = spark.createDataFrame([(1, "The RIVER FESTIVAL and a Marathon"), (2, "marathon"), (3, "nothing"), (4, None)],
                               "feed_offset bigint, text string")
    got = {r.feed_offset: r.tag for r in O.with_topic(df, rules).collect()}
    assert got == {1: "#river_fest", 2: "#marathon", 3: "#corona", 4: "#corona"}


def test_sentiment_multiword_terms_and_duplicates(spark):
    # A made-up lexicon: a two-word term, an empty term and a capitalised duplicate.
    lex = spark.createDataFrame([("good", 2.0), ("Good ", 1.0), ("not good", -3.0), ("", 9.0), ("bad", -1.0)],
                                "term string, valence double")
    df = spark.createDataFrame([(1, "Not good, not GOOD at all"), (2, "good good"), (3, "bad"), (4, None), (5, "okay")],
                               "feed_offset bigint, text string")
    got = {r.feed_offset: (r.score, r.sentiment) for r in O.with_sentiment(df, lex).collect()}
    assert got[1] == (pytest.approx(2 * 1.5 - 6.0), "negative")
    assert got[2] == (3.0, "positive")
    assert got[3] == (-1.0, "negative")
    assert got[4] == (0.0, "neutral")
    assert got[5] == (0.0, "neutral")


def test_long_rule_phrase_and_term_lists(spark):
    n = 20_000
    posts = spark.createDataFrame([(1, "en", "xterm19999y not seen"), (2, "en", "seen 7 here, term7 not"), (3, "en", "none"), (4, "en", None)],
                                  "feed_offset bigint, lang string, text string")
    tags = O.with_topic(posts, [(f"term{i:05d}", f"#{i}") for i in range(n)])
    assert {r.feed_offset: r.tag for r in tags.collect()} == {1: "#19999", 2: "#corona", 3: "#corona", 4: "#corona"}
    phrases = spark.range(n).select(F.concat(F.lit("here term"), F.col("id").cast("string")).alias("phrase"))
    assert [r.feed_offset for r in O.keyword_posts(posts, O.phrase_words(phrases)).collect()] == [2]
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    lexicon = spark.range(n).select(F.concat(F.lit("z"), letters).alias("term"), F.lit(1.0).alias("valence")).union(
        spark.createDataFrame([("not seen", -2.0), ("seen", 0.5)], "term string, valence double"))
    scores = {r.feed_offset: r.score for r in O.with_sentiment(posts, lexicon).collect()}
    assert scores == {1: -1.5, 2: 0.5, 3: 0.0, 4: 0.0}


def test_topic_rule_without_characters_matches_every_text(spark):
    df = spark.createDataFrame([(1, "river"), (2, "sea"), (3, None)], "feed_offset bigint, text string")
    for rules in ([("river", "#r"), ("", "#any")], [("", "#any")]):
        got = {r.feed_offset: r.tag for r in O.with_topic(df, rules).collect()}
        assert got == {1: rules[0][1], 2: "#any", 3: "#corona"}


# Payloads made up for the test: each with whether it is one JSON object, and its text.
PAYLOADS = [
    ('{"id":"5","text":"a"}', True, "a"), ('{"id":12.0,"text":"b"}', True, "b"), ('{"user":"bob","text":"c"}', True, "c"),
    ('{"coordinates":[],"text":"d"}', True, "d"), (' {"text":"e"}\n', True, "e"), ("{}", True, None),
    ('{"id":6} trailing', False, None), ('{"id":7}{"id":8}', False, None), ('{"id":7},{"id":8}', False, None),
    ("{'id':9}", False, None), ('{"x":NaN}', False, None), ('{"id":1}]', False, None), ('{"id":3}, 5], [', False, None),
    ('{"id":1', False, None), ('[{"id":1}]', False, None), ("null", False, None), ("5", False, None), ("", False, None),
    (None, False, None),
]


def test_payload_is_exactly_one_object_and_mistyped_fields_read_as_null(spark):
    posts, quarantined = split_feed(feed(spark, [(i, i, p) for i, (p, _, _) in enumerate(PAYLOADS)]))
    assert {r.feed_offset: r.text for r in posts.collect()} == {i: t for i, (_, ok, t) in enumerate(PAYLOADS) if ok}
    assert {r.feed_offset for r in quarantined.collect()} == {i for i, (_, ok, _) in enumerate(PAYLOADS) if not ok}
    assert {r.post_id for r in posts.where("feed_offset < 4").collect()} == {None}


def test_text_vectors_mean_of_known_tokens(spark):
    vecs = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0]), ("A", [9.0, 9.0]), ("c", [1.0])],
                                 "word string, vector array<float>")
    posts = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["c", "zz"]), (3, [])], "feed_offset bigint, tokens array<string>")
    got = {r.feed_offset: (r.n_known, r.vector) for r in O.text_vectors(posts, vecs, width=2).collect()}
    assert got[1][0] == 3 and got[1][1] == pytest.approx([5.0 / 3, 8.0 / 3])
    assert got[2] == (0, [0.0, 0.0])
    assert got[3] == (0, [0.0, 0.0])


def test_keyword_and_box_filters(spark):
    rows = [(1, 1, msg(1, "Big River-Fest today", point=[10.0, 10.0])), (2, 2, msg(2, "river only", point=[10.0, 10.0])),
            (3, 3, msg(3, "fest river", lang="fr", point=[10.0, 10.0])), (4, 4, msg(4, "fest river", point=[101.0, 10.0])),
            (5, 5, msg(5, "fest river"))]
    posts, _ = split_feed(feed(spark, rows))
    kept = sorted(r.feed_offset for r in O.keyword_posts(posts, spark.createDataFrame([(["river", "fest"],)], "wanted array<string>")).collect())
    assert kept == [1, 4, 5]
    boxed = sorted(r.feed_offset for r in O.posts_in_box(posts).collect())
    assert boxed == [1, 2]


def test_nearest_centre_ties_to_smaller_number(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0])], "feed_offset bigint, features array<double>")
    got = {r.feed_offset: (r.cluster, r.distance) for r in O.assign_clusters(pts, [[0.0, 0.0], [2.0, 0.0]]).collect()}
    assert got == {1: (0, 0.0), 2: (1, 0.0), 3: (0, 1.0)}
    assert math.isclose(got[3][1], 1.0)


def test_geo_text_features_location_weight(spark):
    posts = spark.createDataFrame([(1, -97.5, 30.25), (2, 0.5, None)], "feed_offset bigint, lon double, lat double")
    vecs = spark.createDataFrame([(1, [0.5, -1.0]), (2, [2.0, 3.0])], "feed_offset bigint, vector array<double>")
    plain = {r.feed_offset: r.features for r in O.geo_text_features(posts, vecs).collect()}
    assert plain == {1: [-97.5, 30.25, 0.5, -1.0], 2: [0.5, None, 2.0, 3.0]}
    scaled = {r.feed_offset: r.features for r in O.geo_text_features(posts, vecs, location_weight=0.1).collect()}
    assert scaled[1][:2] == pytest.approx([-9.75, 3.025]) and scaled[1][2:] == [0.5, -1.0]
    assert scaled[2][1] is None
