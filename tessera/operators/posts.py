"""Post-feed operators: location, validity, tokens, topics, sentiment, text
vectors, clustering features, keyword and box filters, and per-cluster summaries.

All per-post logic is Column expressions, so the same functions run on a
batch DataFrame and on a streaming one. Only the operators that regroup rows
(text vectors, cluster summaries) need a batch, or a ``foreachBatch`` on a stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import sentiment as S
from tessera.functions.geo import post_lon_lat
from tessera.functions.text import ENGLISH_STOP_WORDS, post_tokens, words
from tessera.functions.topics import DEFAULT_TAG, tag_expr
from tessera.operators.graph import rank_within

VECTOR_WIDTH = 50


def with_location(posts: DataFrame) -> DataFrame:
    """Adds ``lon``, ``lat`` (see :func:`tessera.functions.geo.post_lon_lat`)."""
    lon, lat = post_lon_lat(F.col("point"), F.col("has_point"), F.col("ring"), F.col("has_box"))
    return posts.withColumn("lon", lon).withColumn("lat", lat)


def is_located() -> Column:
    return F.col("has_point") | F.col("has_box")


def valid_geo_posts(posts: DataFrame) -> DataFrame:
    """Posts usable on a map: dated, with non-empty text, and longitude not 0.

    Longitude 0 stands for "unknown", so real points on that meridian drop too.
    """
    located = with_location(posts)
    ok = F.col("created_at").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "") & (F.col("lon") != 0)
    return located.where(ok)


def with_tokens(df: DataFrame, stop_words: list[str] = ENGLISH_STOP_WORDS, text_col: str = "text") -> DataFrame:
    return df.withColumn("tokens", post_tokens(F.col(text_col), stop_words))


def with_topic(df: DataFrame, rules: list[tuple[str, str]], default: str = DEFAULT_TAG,
               text_col: str = "text", out: str = "tag") -> DataFrame:
    return df.withColumn(out, tag_expr(F.col(text_col), rules, default))


def with_sentiment(df: DataFrame, lexicon: DataFrame, key: str = "feed_offset", text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0.0 without a match) and ``sentiment``; ``key`` is unique per row."""
    scored = df.join(S.text_scores(df, key, text_col, lexicon), key, "left")
    return scored.withColumn("score", F.coalesce("score", F.lit(0.0))).withColumn("sentiment", S.label(F.col("score")))


def usable_vectors(word_vectors: DataFrame, width: int = VECTOR_WIDTH, finite: bool = False) -> DataFrame:
    """Word vectors of exactly ``width`` elements (optionally also all finite)."""
    ok = F.size("vector") == width
    if finite:
        ok = ok & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return word_vectors.where(ok)


def element_sums(column: str, width: int) -> Column:
    """Aggregate: the element-wise sum of an array column of ``width`` elements."""
    return F.expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(width))})")


def text_vectors(posts: DataFrame, word_vectors: DataFrame, width: int = VECTOR_WIDTH,
                 key: str = "feed_offset", tokens_col: str = "tokens") -> DataFrame:
    """``(key, n_known, vector)``: mean vector of each post's known tokens.

    Every occurrence counts; no known token gives ``width`` zeros. Vectors are
    summed element-wise with ``width`` plain ``sum`` aggregates, which run as a
    code-generated hash aggregate with map-side partial sums (one partial row
    per post and task). They are one SQL expression, as a stream builds this
    plan for every batch. Posts without tokens stay in the join, so none has to
    be restored afterwards.
    """
    vecs = usable_vectors(word_vectors, width).select(F.col("word").alias("_tok"), "vector")
    tokens = posts.select(key, F.explode_outer(tokens_col).alias("_tok"))
    agg = tokens.join(vecs, "_tok", "left").groupBy(key).agg(F.count("vector").alias("n_known"), element_sums("vector", width).alias("_sums"))
    n = F.col("n_known")
    mean = F.when(n > 0, F.transform("_sums", lambda total: total / n)).otherwise(F.array_repeat(F.lit(0.0), width))
    return agg.select(key, n.cast("int").alias("n_known"), mean.alias("vector"))


def geo_text_features(posts: DataFrame, vectors: DataFrame, key: str = "feed_offset",
                      location_weight: float = 1.0) -> DataFrame:
    """``(key, features)`` = ``[lon, lat]`` followed by the text vector.

    Degrees are far larger than word-vector components, so location dominates
    Euclidean distance; ``location_weight`` scales ``lon`` and ``lat`` to shift
    that balance. The default, 1.0, leaves every value unscaled.
    """
    joined = posts.select(key, "lon", "lat").join(vectors.select(key, "vector"), key)
    w = F.lit(float(location_weight))
    place = F.array(F.col("lon").cast("double") * w, F.col("lat").cast("double") * w)
    return joined.select(key, F.concat(place, "vector").alias("features"))


def phrase_words(phrases: DataFrame, column: str = "phrase") -> DataFrame:
    """``(wanted)``: the distinct word sets of tracked phrases, cut by the same rule as post text."""
    return phrases.select(F.array_sort(F.array_distinct(words(F.col(column)))).alias("wanted")).distinct()


def keyword_posts(posts: DataFrame, phrases: DataFrame, langs: list[str] = ("en",), key: str = "feed_offset") -> DataFrame:
    """Posts in ``langs`` whose text holds every word of some tracked phrase (see :func:`phrase_words`).

    A phrase is looked up by its longest word only, and the posts holding that
    word are then checked for the others, so the work per post does not grow
    with the number of phrases. A phrase without words is held by every post.
    """
    longest = F.array_max(F.transform("wanted", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    tracked = phrases.select("wanted", F.coalesce(longest, F.lit("")).alias("_word"))
    spoken = posts.where(F.col("lang").isin(list(langs))).withColumn("_words", words(F.col("text")))
    said = spoken.select(key, F.explode(F.array_distinct(F.concat("_words", F.array(F.lit(""))))).alias("_word"))
    hits = said.join(tracked, "_word").select(F.col(key).alias("_key"), "wanted")
    holds_all = F.size(F.array_except("wanted", "_words")) == 0
    return spoken.join(hits, (F.col(key) == F.col("_key")) & holds_all, "left_semi").drop("_words")


def posts_in_box(posts: DataFrame, box=(-130.0, -20.0, 100.0, 50.0), langs: list[str] = ("en",)) -> DataFrame:
    """Located posts in ``langs`` inside ``box`` = (west, south, east, north), bounds inclusive."""
    west, south, east, north = box
    located = with_location(posts).where(is_located())
    inside = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    return located.where(F.col("lang").isin(list(langs)) & inside)


def nearest_centre(features: Column, centres: list[list[float]]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centre (ties to the smaller number).

    The centres are one constant of the plan, so its size does not grow with their number.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    table = F.from_json(F.lit(json.dumps([[float(v) for v in c] for c in centres])), "array<array<double>>")

    def measured(centre: Column, number: Column) -> Column:
        squares = F.zip_with(features, centre, lambda a, b: (a - b) * (a - b))
        total = F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.sqrt(total).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(table, measured))


def assign_clusters(points: DataFrame, centres: list[list[float]], features_col: str = "features") -> DataFrame:
    """Adds ``cluster`` (int) and ``distance``: the nearest of the given centres."""
    best = nearest_centre(F.col(features_col), centres)
    return points.withColumn("_best", best).select(
        "*", F.col("_best.cluster").cast("int").alias("cluster"), F.col("_best.distance").alias("distance")).drop("_best")


def cluster_token_counts(df: DataFrame, label_col: str = "cluster", tokens_col: str = "tokens") -> DataFrame:
    """``(cluster, term, n)``: every token occurrence per cluster, counted with partial aggregation."""
    return (
        df.select(F.col(label_col).alias("cluster"), F.explode(tokens_col).alias("term"))
        .groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n"))
    )


def cluster_top_terms(counts: DataFrame, k: int = 5) -> DataFrame:
    """``(cluster, rank, term, n)``: the k most frequent terms per cluster (ties by term)."""
    return rank_within(counts, "cluster", [F.desc("n"), F.asc("term")], k).select("cluster", "rank", "term", "n")
