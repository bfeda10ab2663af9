"""Structured Streaming pipelines over the raw post feed.

Every pipeline is ``feed stream -> foreachBatch(handler)`` with a checkpoint,
so a stopped query resumes where it left off. Handlers write through the
idempotent per-batch sinks of :mod:`tessera.streaming.sinks`: each batch
replaces its own folder and skips offsets an earlier batch already wrote, so
replays and restarts change nothing in the final tables.

Per-post logic is the same Column code the batch queries use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import ENGLISH_STOP_WORDS, strip_non_ascii
from tessera.functions.topics import DEFAULT_TAG
from tessera.operators import posts as O
from tessera.session import cut_lineage
from tessera.sources.posts import created_time, split_feed
from tessera.streaming import kmeans
from tessera.streaming.sinks import (
    batch_folder, keep_batch, latest_per_key, read_batches, unseen, write_batch, write_bulk_files, post_bulk,
)

INGEST_COLUMNS = ["feed_offset", "received_at", "post_id", "author_id", "lang", "text", "lon", "lat", "created_at"]


def start(feed: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: str | None = None, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``feed`` with a checkpoint."""
    writer = feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _first_delivery_posts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed posts (one per offset, earliest arrival within the batch) and bad payloads."""
    return split_feed(batch, dedupe=True)


# ---------------------------------------------------------------- ingest


def ingest_handler(table_root: str, quarantine_root: str) -> Callable[[DataFrame, int], None]:
    """Append newly seen posts, typed and located, to the posts table; quarantine bad payloads."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, bad = _first_delivery_posts(batch)
        fresh = unseen(posts, table_root, "feed_offset", batch_id, batch)
        typed = O.with_location(fresh).withColumn("created_at", created_time(F.col("created_at")))
        write_batch(typed.select(*INGEST_COLUMNS), table_root, batch_id, "feed_offset")
        write_batch(bad, quarantine_root, batch_id)

    return handle


def ingest_posts(feed: DataFrame, table_root: str, quarantine_root: str, checkpoint: str, **kw) -> StreamingQuery:
    return start(feed, ingest_handler(table_root, quarantine_root), checkpoint, **kw)


def read_posts_table(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(table_root).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- sentiment


def with_labels(posts: DataFrame, lexicon: DataFrame, rules: list[tuple[str, str]], default: str = DEFAULT_TAG) -> DataFrame:
    """Posts with text, and their ``message``, ``sentiment`` and ``hashTag``."""
    msgs = posts.where(F.col("text").isNotNull()).withColumn("message", strip_non_ascii(F.col("text")))
    scored = O.with_sentiment(msgs, lexicon, text_col="message")
    return O.with_topic(scored, rules, default, text_col="message", out="hashTag")


def label_posts(posts: DataFrame, lexicon: DataFrame, rules: list[tuple[str, str]], default: str = DEFAULT_TAG) -> DataFrame:
    """``(feed_offset, message, sentiment, hashTag)`` for posts with text."""
    return with_labels(posts, lexicon, rules, default).select("feed_offset", "message", "sentiment", "hashTag")


def index_documents(labelled: DataFrame) -> DataFrame:
    """``(doc_id, document)``: JSON documents keyed by the feed offset."""
    return labelled.select(
        F.col("feed_offset").cast("string").alias("doc_id"),
        F.to_json(F.struct("message", "sentiment", "hashTag")).alias("document"),
    )


def sentiment_handler(lexicon: DataFrame, rules: list[tuple[str, str]], out_root: str, bulk_root: str,
                      index: str = "posts", index_url: str | None = None) -> Callable[[DataFrame, int], None]:
    """Label new posts; keep them per batch and deliver bulk index requests."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, _ = _first_delivery_posts(batch)
        labelled = label_posts(unseen(posts, out_root, "feed_offset", batch_id, batch), lexicon, rules)
        write_batch(labelled, out_root, batch_id, "feed_offset")
        docs = index_documents(batch.sparkSession.read.parquet(f"{out_root}/batch_id={batch_id}"))
        write_bulk_files(docs, bulk_root, batch_id, index)
        if index_url:
            post_bulk(docs, index_url, index)

    return handle


def sentiment_stream(feed: DataFrame, lexicon: DataFrame, rules: list[tuple[str, str]], out_root: str,
                     bulk_root: str, checkpoint: str, trigger: str = "20 seconds", index: str = "posts",
                     index_url: str | None = None, **kw) -> StreamingQuery:
    return start(feed, sentiment_handler(lexicon, rules, out_root, bulk_root, index, index_url),
                 checkpoint, trigger=trigger, **kw)


def read_bulk_documents(spark: SparkSession, bulk_root: str) -> DataFrame:
    """``(doc_id, document)`` from bulk request files: each action line is
    followed by its document; a later batch's document replaces an earlier one.

    Files are cut where an action line begins, so large ones are read by many
    tasks. A document never holds that mark: its line begins with another key
    and quotes inside its texts are escaped.
    """
    mark = '{"index":{"_index":'
    requests = spark.read.text(bulk_root, lineSep=f"\n{mark}").where(F.trim(F.col("value"), F.lit("\n")) != "")
    # Only a file's first request still has its mark.
    action = F.concat(F.lit(mark), F.replace(F.substring_index("value", "\n", 1), F.lit(mark), F.lit("")))
    docs = requests.select(
        "batch_id",
        F.from_json(action, "index struct<_index string, _id string>")["index"]["_id"].alias("doc_id"),
        F.split("value", "\n")[1].alias("document"))
    return latest_per_key(docs, "doc_id").select("doc_id", "document")


def read_labelled(spark: SparkSession, out_root: str) -> DataFrame:
    """The index view: the latest document per feed offset."""
    return latest_per_key(spark.read.parquet(out_root), "feed_offset").select("feed_offset", "message", "sentiment", "hashTag")


# ---------------------------------------------------------------- event-time windows


def _latest_arrival_before(spark: SparkSession, progress_root: str, batch_id: int) -> int | None:
    """Running maximum arrival time (microseconds) written by the batches before ``batch_id``."""
    if batch_id > 0:
        try:
            rows = spark.read.parquet(batch_folder(progress_root, batch_id - 1)).collect()
        except AnalysisException:
            rows = []
        if rows:
            return rows[0]["latest_us"]
    earlier = read_batches(spark, progress_root, before=batch_id)
    return None if earlier is None else earlier.agg(F.max("latest_us")).first()[0]


def window_handler(lexicon: DataFrame, rules: list[tuple[str, str]], root: str,
                   window_seconds: int = 60, lateness_seconds: int = 600) -> Callable[[DataFrame, int], None]:
    """Per-window counts by topic and sentiment in event time.

    A post counts when it arrived at most ``lateness`` after its creation.
    Each batch writes its new posts (``keys``), from which it goes on, their
    count increments (``deltas``) and its
    latest arrival time (``progress``); a window is final once the latest
    arrival passes its end plus the lateness (arrival order guarantees no
    later post can still count for it), and is then written once to
    ``emitted`` by the batch in which it closed. Each batch reads only the
    deltas of the windows closing in it, so its cost does not grow with the
    age of the stream.
    """
    keys_root, deltas_root, progress_root, emitted_root = (f"{root}/{p}" for p in ("keys", "deltas", "progress", "emitted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        posts, _ = _first_delivery_posts(batch)
        dated = posts.select("feed_offset", "received_at", "text", created_time(F.col("created_at")).alias("created_ts"))
        fresh = keep_batch(unseen(dated, keys_root, "feed_offset", batch_id, batch), keys_root, batch_id, "feed_offset")
        on_time = with_labels(fresh.where(
            F.col("created_ts").isNotNull()
            & (F.unix_micros("received_at") - F.unix_micros("created_ts") <= lateness_seconds * 1_000_000)), lexicon, rules)
        start_ts = F.timestamp_seconds(F.floor(F.unix_seconds("created_ts") / window_seconds) * window_seconds)
        deltas = on_time.groupBy(start_ts.alias("window_start"), "hashTag", "sentiment").agg(F.count(F.lit(1)).alias("n"))
        write_batch(deltas, deltas_root, batch_id)
        # Latest arrival before this batch and up to it, in microseconds. Each
        # progress folder holds the running maximum, so only the previous
        # batch's folder is read.
        before = _latest_arrival_before(spark, progress_root, batch_id)
        mine = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        now = max((v for v in (before, mine) if v is not None), default=None)
        write_batch(spark.createDataFrame([(now,)], "latest_us bigint"), progress_root, batch_id)
        marks = {"now": now, "before": before}
        if now is None:
            return
        # A window closes when its end plus the lateness has passed. The windows
        # closing in this batch are those whose closing time lies after the
        # previous batches' latest arrival and not after this one's; these
        # ranges never overlap, so each window is emitted by exactly one batch
        # (a replayed batch recomputes the same range) and only the deltas of
        # those windows are read, with the bounds pushed to the Parquet scan.
        span_us = (window_seconds + lateness_seconds) * 1_000_000
        in_range = F.col("window_start") <= F.timestamp_micros(F.lit(marks["now"] - span_us))
        if marks["before"] is not None:
            in_range = in_range & (F.col("window_start") > F.timestamp_micros(F.lit(marks["before"] - span_us)))
        final = read_batches(spark, deltas_root).where((F.col("batch_id") <= batch_id) & in_range) \
            .groupBy("window_start", "hashTag", "sentiment").agg(F.sum("n").alias("n"))
        write_batch(final, emitted_root, batch_id)

    return handle


def topic_sentiment_windows(feed: DataFrame, lexicon: DataFrame, rules: list[tuple[str, str]], root: str,
                            checkpoint: str, **kw) -> StreamingQuery:
    return start(feed, window_handler(lexicon, rules, root), checkpoint, **kw)


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """All window counts so far (final and still open)."""
    return (spark.read.parquet(f"{root}/deltas").groupBy("window_start", "hashTag", "sentiment")
            .agg(F.sum("n").alias("n")))


# ---------------------------------------------------------------- geo posts and online clustering


def geo_posts(posts: DataFrame, stop_words: list[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """``(feed_offset, lon, lat, tokens)`` of the valid located posts."""
    return O.with_tokens(O.valid_geo_posts(posts), stop_words).select("feed_offset", "lon", "lat", "tokens")


def geo_handler(out_root: str, stop_words: list[str] = ENGLISH_STOP_WORDS) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, _ = _first_delivery_posts(batch)
        write_batch(geo_posts(unseen(posts, out_root, "feed_offset", batch_id, batch), stop_words), out_root, batch_id, "feed_offset")

    return handle


def geo_post_stream(feed: DataFrame, out_root: str, checkpoint: str, **kw) -> StreamingQuery:
    return start(feed, geo_handler(out_root), checkpoint, **kw)


def cluster_handler(word_vectors: DataFrame, root: str, k: int = 3, decay: float = 0.6, seed: int = 3,
                    width: int = O.VECTOR_WIDTH, top_k: int = 5) -> Callable[[DataFrame, int], None]:
    """Train the online model on each batch, then label the batch with the updated centres.

    Writes per batch: ``located`` (the new posts with their place and tokens),
    ``points`` (their features), ``state`` (the model), ``clustered`` (each post
    with its cluster) and ``topics`` (the batch's top terms per cluster, no
    carry-over). Each step reads what the one before it wrote, so posts are
    parsed and their features computed once, in as few tasks as they need.
    """
    located_root, points_root, state_root, clustered_root, topics_root = (
        f"{root}/{p}" for p in ("located", "points", "state", "clustered", "topics"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, _ = _first_delivery_posts(batch)
        fresh = keep_batch(geo_posts(unseen(posts, clustered_root, "feed_offset", batch_id, batch)), located_root, batch_id)
        features = O.geo_text_features(fresh, O.text_vectors(fresh, word_vectors, width))
        points = keep_batch(features, points_root, batch_id)
        state = kmeans.train_batch(points, state_root, batch_id, k, decay, seed)
        if state:
            nearest = O.assign_clusters(points, [c for _, _, c in state]).select("feed_offset", "cluster")
        else:
            nearest = points.select("feed_offset", F.lit(None).cast("int").alias("cluster"))
        labelled = fresh.join(nearest, "feed_offset").select("feed_offset", "lon", "lat", "tokens", "cluster")
        written = keep_batch(labelled, clustered_root, batch_id, "feed_offset")
        write_batch(O.cluster_top_terms(O.cluster_token_counts(written), top_k), topics_root, batch_id)

    return handle


def online_post_clusters(feed: DataFrame, word_vectors: DataFrame, root: str, checkpoint: str,
                         trigger: str = "10 seconds", **kw) -> StreamingQuery:
    opts = {k: kw.pop(k) for k in ("k", "decay", "seed", "width", "top_k") if k in kw}
    return start(feed, cluster_handler(word_vectors, root, **opts), checkpoint, trigger=trigger, **kw)


# ---------------------------------------------------------------- relay


def relay_handler(phrases: DataFrame, langs, log_root: str, brokers: str | None = None,
                  topic: str | None = None) -> Callable[[DataFrame, int], None]:
    """Forward matching payloads unchanged with a null key; log what was sent per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, _ = _first_delivery_posts(batch)
        payloads = batch.select("feed_offset", "payload").dropDuplicates(["feed_offset"])
        kept = O.keyword_posts(unseen(posts, log_root, "feed_offset", batch_id, batch), phrases, langs).select("feed_offset")
        out = kept.join(payloads, "feed_offset").select("feed_offset", F.col("payload").alias("value"))
        write_batch(out, log_root, batch_id, "feed_offset")
        if brokers and topic:
            sent = batch.sparkSession.read.parquet(f"{log_root}/batch_id={batch_id}")
            (sent.select(F.lit(None).cast("string").alias("key"), "value").write.format("kafka")
             .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())

    return handle


def post_relay_stream(feed: DataFrame, phrases: DataFrame, log_root: str, checkpoint: str, langs=("en",),
                      brokers: str | None = None, topic: str | None = None, **kw) -> StreamingQuery:
    return start(feed, relay_handler(phrases, langs, log_root, brokers, topic), checkpoint, **kw)


# ---------------------------------------------------------------- prediction


def fit_text_model(labelled: DataFrame, text_col: str = "text", label_col: str = "sentiment",
                   features: int = 1 << 18) -> PipelineModel:
    """Fit a tokenizer, hashed TF-IDF and multinomial logistic regression on labelled texts.

    The model needs no label column to predict, and gives only labels it was fitted on.
    """
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern="[^a-z]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_features"),
        StringIndexer(inputCol=label_col, outputCol="_label"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred", maxIter=50),
    ]
    # Several stages learn from the same rows, which are computed once.
    known = cut_lineage(labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(text_col, label_col))
    *words, indexer, classifier = Pipeline(stages=stages).fit(known).stages
    return PipelineModel(stages=[*words, classifier, IndexToString(inputCol="_pred", outputCol="prediction", labels=indexer.labels)])


def predict_handler(model_path: str, out_root: str) -> Callable[[DataFrame, int], None]:
    model = PipelineModel.load(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts, _ = _first_delivery_posts(batch)
        texts = unseen(posts, out_root, "feed_offset", batch_id, batch).where(F.col("text").isNotNull() & (F.col("text") != ""))
        write_batch(model.transform(texts).select("feed_offset", "text", "prediction"), out_root, batch_id, "feed_offset")

    return handle


def predict_stream(feed: DataFrame, model_path: str, out_root: str, checkpoint: str, **kw) -> StreamingQuery:
    return start(feed, predict_handler(model_path, out_root), checkpoint, **kw)
