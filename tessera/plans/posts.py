"""Post-feed batch queries over a folder of tables, and SQL cross-checks.

All queries start from the raw feed table: replays are removed by offset,
payloads are parsed with the declared message schema, and unparsable
payloads are left out (the streaming ingest job quarantines them).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ENGLISH_STOP_WORDS
from tessera.functions.topics import DEFAULT_TAG, load_rules
from tessera.operators import posts as O
from tessera.operators.text import group_medians
from tessera.session import scratch_path
from tessera.sources.posts import parse_posts
from tessera.sources.tables import read_table
from tessera.sources.vectors import split_word_vectors
from tessera.streaming.pipelines import fit_text_model

VALID_COLUMNS = ["feed_offset", "post_id", "created_at", "lon", "lat", "text"]


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_posts(read_table(spark, folder, "posts"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return O.valid_geo_posts(_parsed(spark, folder))


def _rules(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    return load_rules(read_table(spark, folder, "topic_rules"))


def post_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed post records of the parsable payloads, one per feed offset."""
    return _parsed(spark, folder).select(
        "feed_offset", "post_id", "created_at", "text", "lang", "author_id", "point", "ring")


def post_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """One point per parsed post: exact location, else place-box centre, else zero."""
    return O.with_location(_parsed(spark, folder)).select("feed_offset", "lon", "lat")


def valid_geo_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts usable on a map."""
    return _valid(spark, folder).select(*VALID_COLUMNS)


def post_tokens(spark: SparkSession, folder: str, stop_words: list[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Clean word tokens of each valid post."""
    return O.with_tokens(_valid(spark, folder), stop_words).select("feed_offset", "tokens")


def post_topics(spark: SparkSession, folder: str, default: str = DEFAULT_TAG) -> DataFrame:
    """Topic hashtag of each parsed post by ordered phrase rules."""
    return O.with_topic(_parsed(spark, folder), _rules(spark, folder), default).select("feed_offset", "tag")


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score and sign label of each parsed post."""
    scored = O.with_sentiment(_parsed(spark, folder), read_table(spark, folder, "valence_terms"))
    return scored.select("feed_offset", "score", "sentiment")


def post_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the text model of the prediction stream; returns its labels of held-out posts."""
    return write_sentiment_model(read_table(spark, folder, "posts"), read_table(spark, folder, "valence_terms"),
                                 scratch_path(spark, "sentiment-model"))


def write_sentiment_model(posts: DataFrame, lexicon: DataFrame, output_path: str, hold_out: int = 5) -> DataFrame:
    """Job: fit a model that gives posts their sentiment from the text alone, and save it under ``<output>/model``.

    Posts whose offset is divisible by ``hold_out`` are kept from the fit. Their ``(feed_offset, label, prediction)``,
    predicted by the model as saved, go to ``<output>/predictions`` and are returned; ``<output>/held_out`` has the
    number of these posts and the share of correct labels.
    """
    spark = posts.sparkSession
    texts = parse_posts(posts).select("feed_offset", "text").where("text <> ''")
    O.with_sentiment(texts, lexicon).select("feed_offset", "text", F.col("sentiment").alias("label")) \
        .write.mode("overwrite").parquet(f"{output_path}/labelled")
    labelled = spark.read.parquet(f"{output_path}/labelled")
    held_out = F.col("feed_offset") % hold_out == 0
    fit_text_model(labelled.where(~held_out), label_col="label").write().overwrite().save(f"{output_path}/model")
    predicted = PipelineModel.load(f"{output_path}/model").transform(labelled.where(held_out))
    predicted.select("feed_offset", "label", "prediction").write.mode("overwrite").parquet(f"{output_path}/predictions")
    shown = spark.read.parquet(f"{output_path}/predictions")
    correct = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    shown.agg(F.count("*").alias("n"), correct.alias("accuracy")).write.mode("overwrite").parquet(f"{output_path}/held_out")
    return shown


def post_vectors(spark: SparkSession, folder: str, width: int = O.VECTOR_WIDTH) -> DataFrame:
    """Mean pretrained vector of each valid post's known tokens."""
    tokens = O.with_tokens(_valid(spark, folder))
    return O.text_vectors(tokens, read_table(spark, folder, "word_vectors"), width)


def geo_features(spark: SparkSession, folder: str, width: int = O.VECTOR_WIDTH,
                 location_weight: float = 1.0) -> DataFrame:
    """Valid posts with ``lon, lat, tokens`` and their clustering ``features``."""
    valid = O.with_tokens(_valid(spark, folder))
    vecs = O.text_vectors(valid, read_table(spark, folder, "word_vectors"), width)
    feats = O.geo_text_features(valid, vecs, location_weight=location_weight)
    return valid.select("feed_offset", "lon", "lat", "tokens").join(feats, "feed_offset")


def geo_text_features(spark: SparkSession, folder: str, width: int = O.VECTOR_WIDTH,
                      location_weight: float = 1.0) -> DataFrame:
    """``[lon, lat]`` (times ``location_weight``) followed by the text vector, per valid post."""
    return geo_features(spark, folder, width, location_weight).select("feed_offset", "features")


def keyword_posts(spark: SparkSession, folder: str, phrases: list[str] | None = None, langs=("en",)) -> DataFrame:
    """Posts in ``langs`` mentioning any tracked phrase (default: the topic-rule phrases)."""
    if phrases is None:
        tracked = O.phrase_words(read_table(spark, folder, "topic_rules"))
    else:
        tracked = O.phrase_words(spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    return O.keyword_posts(_parsed(spark, folder), tracked, langs).select("feed_offset", "post_id", "text")


def posts_in_box(spark: SparkSession, folder: str, box=(-130.0, -20.0, 100.0, 50.0), langs=("en",)) -> DataFrame:
    """Located posts in ``langs`` inside a longitude-latitude box."""
    return O.posts_in_box(_parsed(spark, folder), box, langs).select("feed_offset", "lon", "lat")


def _tagged_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts with their topic tag standing in for a cluster label."""
    return O.with_topic(_valid(spark, folder), _rules(spark, folder), out="cluster")


def cluster_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median longitude and latitude of the posts of each cluster (here: topic tag)."""
    return group_medians(_tagged_valid(spark, folder), "cluster", ["lon", "lat"]).select("cluster", "n", "lon", "lat")


def cluster_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences per cluster (here: topic tag)."""
    return O.cluster_token_counts(O.with_tokens(_tagged_valid(spark, folder)))


def cluster_top_terms(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent tokens of each cluster (here: topic tag)."""
    return O.cluster_top_terms(cluster_token_counts(spark, folder), k)


# ---------------------------------------------------------------- SQL cross-checks

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS) + "]"

# Parsed posts: first delivery per offset, payload a JSON object.
PARSED_SQL = """
SELECT feed_offset, payload FROM (
  SELECT feed_offset, min_by(payload, received_at) AS payload FROM posts GROUP BY feed_offset)
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

_FIELDS_SQL = f"""
SELECT feed_offset,
       TRY_CAST(payload->>'$.id' AS BIGINT) AS post_id,
       payload->>'$.created_at' AS created_at,
       payload->>'$.text' AS text,
       payload->>'$.lang' AS lang,
       TRY_CAST(payload->>'$.user.id' AS BIGINT) AS author_id,
       coalesce(json_type(payload, '$.coordinates'), 'NULL') <> 'NULL' AS has_point,
       coalesce(json_type(payload, '$.place.bounding_box.coordinates'), 'NULL') <> 'NULL' AS has_box,
       CAST(payload->'$.coordinates.coordinates' AS DOUBLE[]) AS point,
       CAST(payload->'$.place.bounding_box.coordinates[0]' AS DOUBLE[][]) AS ring
FROM ({PARSED_SQL})
"""

POST_PARSE_SQL = f"""
SELECT feed_offset, post_id, created_at, text, lang, author_id, point, ring FROM ({_FIELDS_SQL})
"""

_LOCATED_SQL = f"""
SELECT *,
  CASE WHEN has_point THEN point[1] WHEN has_box THEN list_sum(list_transform(ring, lambda p: p[1])) / 4 ELSE 0.0 END AS lon,
  CASE WHEN has_point THEN point[2] WHEN has_box THEN list_sum(list_transform(ring, lambda p: p[2])) / 4 ELSE 0.0 END AS lat
FROM ({_FIELDS_SQL})
"""

POST_COORDINATES_SQL = f"SELECT feed_offset, lon, lat FROM ({_LOCATED_SQL})"

VALID_GEO_POSTS_SQL = f"""
SELECT feed_offset, post_id, created_at, lon, lat, text FROM ({_LOCATED_SQL})
WHERE created_at IS NOT NULL AND text IS NOT NULL AND text <> '' AND lon <> 0
"""

_TOKENS_EXPR = rf"""list_filter(
  regexp_split_to_array(lower(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''),
      '[^\x00-\x7F]', '', 'g'), 'https?://[a-z!$-_]+', '', 'g'), '[!-/:-@\[-`{{-~]', ' ', 'g')), '[\t\n\x0B\f\r ]+'),
  lambda w: length(w) > 1 AND NOT list_contains({_STOP_LIST}, w))"""

POST_TOKENS_SQL = f"SELECT feed_offset, {_TOKENS_EXPR} AS tokens FROM ({VALID_GEO_POSTS_SQL})"

POST_TOPICS_SQL = f"""
SELECT p.feed_offset,
       coalesce((SELECT r.tag FROM topic_rules r WHERE contains(lower(p.text), lower(r.phrase))
                 ORDER BY r.priority LIMIT 1), '{DEFAULT_TAG}') AS tag
FROM ({_FIELDS_SQL}) p
"""

POST_SENTIMENT_SQL = rf"""
WITH p AS ({_FIELDS_SQL}),
w AS (SELECT feed_offset, list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]+'), lambda x: lower(x)) AS ws FROM p),
lex AS (SELECT array_to_string(regexp_split_to_array(lower(regexp_replace(term, '^\s+|\s+$', '', 'g')), '\s+'), ' ') AS term,
               avg(valence) AS valence
        FROM valence_terms GROUP BY 1),
lexn AS (SELECT term, valence, len(string_split(term, ' ')) AS n FROM lex WHERE term <> ''),
ns AS (SELECT DISTINCT n FROM lexn),
g AS (SELECT w.feed_offset, ns.n, array_to_string(w.ws[i:i + ns.n - 1], ' ') AS gram
      FROM w CROSS JOIN ns CROSS JOIN LATERAL (SELECT unnest(range(1, len(w.ws) - ns.n + 2)) AS i)),
s AS (SELECT g.feed_offset, sum(l.valence) AS score FROM g JOIN lexn l ON l.term = g.gram AND l.n = g.n GROUP BY 1)
SELECT p.feed_offset, coalesce(s.score, 0.0) AS score,
       CASE WHEN coalesce(s.score, 0.0) > 0 THEN 'positive' WHEN coalesce(s.score, 0.0) < 0 THEN 'negative' ELSE 'neutral' END
         AS sentiment
FROM p LEFT JOIN s ON s.feed_offset = p.feed_offset
"""

POST_VECTORS_SQL = f"""
WITH t AS ({POST_TOKENS_SQL}),
tok AS (SELECT feed_offset, unnest(tokens) AS word FROM t),
v AS (SELECT word, vector FROM word_vectors WHERE len(vector) = 50),
hits AS (SELECT tok.feed_offset, v.vector FROM tok JOIN v ON v.word = tok.word),
n AS (SELECT feed_offset, count(*) AS n_known FROM hits GROUP BY 1),
el AS (SELECT feed_offset, unnest(vector) AS x, unnest(range(1, 51)) AS i FROM hits),
m AS (SELECT feed_offset, i, sum(x) AS s FROM el GROUP BY 1, 2),
vec AS (SELECT m.feed_offset, list(m.s / n.n_known ORDER BY m.i) AS vector FROM m JOIN n USING (feed_offset) GROUP BY 1)
SELECT t.feed_offset, CAST(coalesce(n.n_known, 0) AS INTEGER) AS n_known,
       coalesce(vec.vector, list_transform(range(50), lambda i: 0.0)) AS vector
FROM t LEFT JOIN n ON n.feed_offset = t.feed_offset LEFT JOIN vec ON vec.feed_offset = t.feed_offset
"""

GEO_TEXT_FEATURES_SQL = f"""
SELECT g.feed_offset, list_concat([g.lon, g.lat], v.vector) AS features
FROM ({VALID_GEO_POSTS_SQL}) g JOIN ({POST_VECTORS_SQL}) v ON v.feed_offset = g.feed_offset
"""

KEYWORD_POSTS_SQL = rf"""
SELECT p.feed_offset, p.post_id, p.text FROM ({_FIELDS_SQL}) p
WHERE p.lang IN ('en') AND EXISTS (
  SELECT 1 FROM topic_rules r
  WHERE list_has_all(regexp_extract_all(lower(p.text), '[\pL\pN]+'), regexp_extract_all(lower(r.phrase), '[\pL\pN]+')))
"""

POSTS_IN_BOX_SQL = f"""
SELECT feed_offset, lon, lat FROM ({_LOCATED_SQL})
WHERE (has_point OR has_box) AND lang IN ('en') AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
"""

_TAGGED_VALID_SQL = f"""
SELECT v.feed_offset, v.lon, v.lat, v.text,
       coalesce((SELECT r.tag FROM topic_rules r WHERE contains(lower(v.text), lower(r.phrase))
                 ORDER BY r.priority LIMIT 1), '{DEFAULT_TAG}') AS cluster
FROM ({VALID_GEO_POSTS_SQL}) v
"""

CLUSTER_TOKEN_COUNTS_SQL = f"""
SELECT cluster, term, count(*) AS n FROM (
  SELECT cluster, unnest({_TOKENS_EXPR}) AS term FROM ({_TAGGED_VALID_SQL}))
GROUP BY 1, 2
"""

CLUSTER_TOP_TERMS_SQL = f"""
SELECT cluster, rank, term, n FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
  FROM ({CLUSTER_TOKEN_COUNTS_SQL}))
WHERE rank <= 5
"""


def word_vector_load(spark: SparkSession, folder: str, width: int = O.VECTOR_WIDTH) -> DataFrame:
    """Pretrained word vectors with exactly ``width`` finite elements."""
    good, _ = split_word_vectors(read_table(spark, folder, "word_vectors"), width)
    return good


WORD_VECTOR_LOAD_SQL = """
SELECT word, vector FROM word_vectors
WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""
