"""Trending hashtags of the post feed, counted by Spark's own windowed state.

Posts that arrive too late are left out first, so that no counted post can be older than the newest one less the allowed
lateness. That bound is the stream's watermark: replays are remembered until it passes them, and a window's counts are
emitted once, when it passes the window's end. State is kept on disk, so it may outgrow an executor's memory. It has one
part per task slot: every batch opens and saves each part, even an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.graph import rank_within
from tessera.sources.posts import created_time, parse_posts
from tessera.streaming.pipelines import start
from tessera.streaming.sinks import write_batch

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTS = "spark.sql.shuffle.partitions"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, in one part per task slot.

    A stream that resumes keeps the number of parts that its checkpoint names.
    """
    wanted = {_PROVIDER: _ON_DISK, _PARTS: str(max(spark.sparkContext.defaultParallelism, 1))}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def hashtags(text: Column) -> Column:
    """The distinct hashtags of a text: '#' and the letters, digits or underscores after it, lowercased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"#[\p{L}\p{N}_]+"), 0), F.lower))


def hashtag_counts(feed: DataFrame, window: str = "1 hour", lateness: str = "10 minutes") -> DataFrame:
    """``(window_start, hashtag, n_posts)`` of a feed stream, each window when it closes.

    A post counts once per hashtag, in the window of its creation, if it arrived at most ``lateness`` after that. Dated
    posts without a hashtag count nowhere but move the stream's clock.
    """
    posts = parse_posts(feed, dedupe=False).select("feed_offset", "received_at", "text", created_time(F.col("created_at")).alias("created_at"))
    on_time = posts.where(F.col("created_at") >= F.col("received_at") - F.expr(f"INTERVAL {lateness}"))
    once = on_time.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["feed_offset"])
    tagged = once.select("created_at", F.explode(hashtags(F.col("text"))).alias("hashtag"))
    counts = tagged.groupBy(F.window("created_at", window).alias("w"), "hashtag").agg(F.count("*").alias("n_posts"))
    return counts.select(F.col("w.start").alias("window_start"), "hashtag", "n_posts")


def _trend_handler(out_root: str, k: int) -> Callable[[DataFrame, int], None]:
    def handle(closed: DataFrame, batch_id: int) -> None:
        # All counts of a window arrive in the batch that closes it.
        best = rank_within(closed, "window_start", [F.desc("n_posts"), F.asc("hashtag")], k)
        write_batch(best.select("window_start", "rank", "hashtag", "n_posts"), out_root, batch_id)

    return handle


def trending_hashtags(feed: DataFrame, out_root: str, checkpoint: str, k: int = 5, window: str = "1 hour",
                      lateness: str = "10 minutes", **kw) -> StreamingQuery:
    """Write the ``k`` most used hashtags of every closed window under ``out_root``, one folder per batch."""
    with state_on_disk(feed.sparkSession):
        return start(hashtag_counts(feed, window, lateness), _trend_handler(out_root, k), checkpoint, **kw)


def read_trends(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).select("window_start", "rank", "hashtag", "n_posts")
