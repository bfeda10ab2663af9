"""Trending hashtags by Spark's windowed state, the sentiment job's arguments, and the saved text model."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.streaming import feed as feeds
from tessera.streaming import sentiment_job
from tessera.streaming.feed import file_feed
from tessera.streaming.trends import hashtags, read_trends, trending_hashtags

T0 = dt.datetime(2026, 3, 1)
FEED = "feed_offset bigint, received_at timestamp, payload string"


def post(offset, created, delay=0, text=None):
    # A made-up feed message, created some minutes after T0 and received ``delay`` minutes later.
    at = T0 + dt.timedelta(minutes=created)
    return offset, at + dt.timedelta(minutes=delay), json.dumps({"created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text})


def test_hashtags_of_odd_texts(spark):
    texts = ["#A #a ##b# #", "#río_1,x#Ж", None, "none", "# #"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(hashtags(F.col("t"))).collect()]
    assert got == [["#a", "#b"], ["#río_1", "#ж"], [], [], []]


def test_windows_close_once_through_replays_late_posts_and_a_restart(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "out")
    batches = [
        [post(1, 1, text="#a #a"), post(2, 2, text="#b"), post(1, 1, 3, "#a #a"), post(3, 3, 11, "#late")],
        [post(4, 55, 10, "#A"), post(5, 58, text="#c"), post(2, 2, 60, "#b"), (6, T0 + dt.timedelta(minutes=59), "{cut")],
        [post(7, 59, 9, "#c #d"), post(8, 70, text="#e")],
        [post(9, 75), post(5, 58, 20, "#c")],
        [post(10, 240)],
    ]

    def deliver(rows):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)

    def run():
        query = trending_hashtags(file_feed(spark, folder), root, f"{root}-checkpoint", k=3, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        return sorted((r.window_start.hour, r["rank"], r.hashtag, r.n_posts) for r in read_trends(spark, root).collect())

    first_hour = [(0, 1, "#a", 2), (0, 2, "#c", 2), (0, 3, "#b", 1)]
    deliver(batches[0])
    deliver(batches[1])
    assert run() == []  # the first hour may still receive posts
    deliver(batches[2])
    deliver(batches[3])
    assert run() == first_hour
    deliver(batches[4])
    assert run() == [*first_hour, (1, 1, "#e", 1)]
    assert run() == [*first_hour, (1, 1, "#e", 1)]


def test_sentiment_job_reads_the_feed_it_is_given(spark, tmp_path, monkeypatch):
    folder, asked = str(tmp_path / "feed"), []
    spark.createDataFrame([post(1, 1, text="great marathon"), post(2, 2, text="calm")], FEED).write.parquet(folder)
    spark.createDataFrame([("great", 1.0)], "term string, valence double").write.parquet(str(tmp_path / "terms"))
    spark.createDataFrame([(1, "marathon", "#run")], "priority int, phrase string, tag string").write.parquet(str(tmp_path / "rules"))
    monkeypatch.setattr(feeds, "kafka_feed", lambda s, *where: asked.append(where) or file_feed(s, folder))
    args = sentiment_job.arguments(["--brokers", "broker:9092", "--topic", "posts", "--lexicon", str(tmp_path / "terms"),
                                    "--rules", str(tmp_path / "rules"), "--output", str(tmp_path / "out")])
    assert args.trigger == "20 seconds"
    query = sentiment_job.start_job(spark, args, available_now=True)
    query.awaitTermination()
    assert asked == [("broker:9092", "posts")] and query.exception() is None
    got = {tuple(r) for r in spark.read.parquet(f"{args.output}/labelled").select("feed_offset", "sentiment", "hashTag").collect()}
    assert got == {(1, "positive", "#run"), (2, "neutral", "#corona")}


def test_saved_sentiment_model_agrees_with_its_predictions(spark, tables_root, tmp_path):
    from tessera.plans.posts import write_sentiment_model
    from tessera.sources.tables import read_table

    folder = f"{tables_root}/sf0.1"
    shown = write_sentiment_model(read_table(spark, folder, "posts"), read_table(spark, folder, "valence_terms"), str(tmp_path))
    rows = shown.collect()
    assert len(rows) >= 1_000 and all(r.feed_offset % 5 == 0 for r in rows)
    share = sum(r.label == r.prediction for r in rows) / len(rows)
    most = max(sum(r.label == label for r in rows) for label in {r.label for r in rows}) / len(rows)
    assert share >= (1 + most) / 2
    report = spark.read.parquet(f"{tmp_path}/held_out").first()
    assert report.n == len(rows) and report.accuracy == pytest.approx(share)
    some = spark.createDataFrame([(r.feed_offset, r.text) for r in shown_texts(spark, folder, rows[:50])], "feed_offset long, text string")
    again = PipelineModel.load(f"{tmp_path}/model").transform(some)
    assert {r.feed_offset: r.prediction for r in again.collect()} == {r.feed_offset: r.prediction for r in rows[:50]}


def shown_texts(spark, folder, rows):
    from tessera.sources.posts import parse_posts
    from tessera.sources.tables import read_table

    return parse_posts(read_table(spark, folder, "posts")).where(F.col("feed_offset").isin([r.feed_offset for r in rows])).collect()


def test_stream_state_has_one_part_per_task_slot(spark):
    from tessera.streaming.trends import state_on_disk

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_on_disk(spark):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
