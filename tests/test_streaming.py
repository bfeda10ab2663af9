"""Stream pipelines: the final tables equal the batch results, restarts and
replays change nothing, and the online k-means update follows its rule."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import posts as O
from tessera.sources.posts import parse_posts
from tessera.streaming import kmeans
from tessera.streaming import pipelines as S
from tessera.streaming.feed import file_feed

FEED = "feed_offset bigint, received_at timestamp, payload string"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
RULES = [("river fest", "#river_fest"), ("marathon", "#marathon")]


def message(i, text, lon, lat, minute):
    # A made-up feed message.
    created = (T0 + dt.timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return json.dumps({"id": i, "text": text, "lang": "en", "created_at": created, "user": {"id": 1},
                       "coordinates": {"type": "Point", "coordinates": [lon, lat]}, "place": None})


def feed_rows():
    rows = []
    for i in range(1, 41):
        text = ["great marathon today", "awful river fest", "calm day", "río seco"][i % 4]
        rows.append((i, T0 + dt.timedelta(minutes=i + (15 if i % 10 == 0 else 0)), message(i, text, 10.0 + i % 3, 20.0, i)))
    rows.append((5, T0 + dt.timedelta(minutes=50), message(5, "calm day", 11.0, 20.0, 5)))  # a replay
    rows.append((99, T0 + dt.timedelta(minutes=51), "{cut"))
    return rows


@pytest.fixture()
def staged(spark, tmp_path):
    """The feed written as three files in arrival order."""
    df = spark.createDataFrame(feed_rows(), FEED)
    folder = str(tmp_path / "feed")
    bounds = [T0, T0 + dt.timedelta(minutes=15), T0 + dt.timedelta(minutes=35), T0 + dt.timedelta(hours=2)]
    for lo, hi in zip(bounds, bounds[1:]):
        df.where((F.col("received_at") >= lo) & (F.col("received_at") < hi)).coalesce(1).write.mode("append").parquet(folder)
    return df, folder


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_equals_batch_and_survives_restart(spark, staged, tmp_path):
    df, folder = staged
    root = str(tmp_path / "out")
    run(S.ingest_posts(file_feed(spark, folder), f"{root}/posts", f"{root}/bad", f"{root}/cp", available_now=True))
    first = sorted(tuple(r) for r in S.read_posts_table(spark, f"{root}/posts").collect())
    batch = parse_posts(df)
    assert [r[0] for r in first] == sorted(r.feed_offset for r in batch.collect())
    replay = [r for r in first if r[0] == 5][0]
    assert replay[1] == T0 + dt.timedelta(minutes=5)
    assert spark.read.parquet(f"{root}/bad").select("feed_offset").collect()[0][0] == 99
    # A restart on the same checkpoint, then a fresh checkpoint over the same table: nothing changes.
    run(S.ingest_posts(file_feed(spark, folder), f"{root}/posts", f"{root}/bad", f"{root}/cp", available_now=True))
    run(S.ingest_posts(file_feed(spark, folder), f"{root}/posts", f"{root}/bad", f"{root}/cp2", available_now=True))
    again = sorted(tuple(r) for r in S.read_posts_table(spark, f"{root}/posts").collect())
    assert again == first


def test_sentiment_documents_and_windows(spark, staged, tmp_path):
    df, folder = staged
    root = str(tmp_path / "sent")
    lexicon = spark.createDataFrame([("great", 1.0), ("awful", -1.0)], "term string, valence double")
    run(S.sentiment_stream(file_feed(spark, folder), lexicon, RULES, f"{root}/labelled", f"{root}/bulk", f"{root}/cp",
                           available_now=True))
    labelled = {r.feed_offset: (r.message, r.sentiment, r.hashTag) for r in S.read_labelled(spark, f"{root}/labelled").collect()}
    assert len(labelled) == 40
    assert labelled[1] == ("awful river fest", "negative", "#river_fest")
    assert labelled[3] == ("ro seco", "neutral", "#corona")
    docs = {r.doc_id: json.loads(r.document) for r in S.read_bulk_documents(spark, f"{root}/bulk").collect()}
    assert docs["4"] == {"message": "great marathon today", "sentiment": "positive", "hashTag": "#marathon"}
    assert len(docs) == 40

    wroot = str(tmp_path / "win")
    run(S.topic_sentiment_windows(file_feed(spark, folder), lexicon, RULES, wroot, f"{wroot}/cp", available_now=True))
    counts = {(r.window_start, r.hashTag, r.sentiment): r.n for r in S.read_window_counts(spark, wroot).collect()}
    # Posts 10, 20, 30 and 40 arrive 16 minutes after creation and are too late.
    assert sum(counts.values()) == 36
    assert (T0 + dt.timedelta(minutes=1), "#river_fest", "negative") in counts
    assert all(k[0] != T0 + dt.timedelta(minutes=10) for k in counts)
    # Each window is emitted once, by the batch in which its end plus the
    # lateness passed, with its full count; windows still open are not emitted.
    emitted = spark.read.parquet(f"{wroot}/emitted").collect()
    keys = [(r.window_start, r.hashTag, r.sentiment) for r in emitted]
    assert len(keys) == len(set(keys))
    latest = max(r.received_at for r in df.collect())
    closed = {k: n for k, n in counts.items() if k[0] + dt.timedelta(minutes=11) <= latest}
    assert {k: r.n for k, r in zip(keys, emitted)} == closed
    assert closed
    assert len({r.batch_id for r in emitted}) >= 2


def test_large_bulk_files_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    from tessera.streaming.sinks import write_bulk_files

    # Made-up texts that look like the requests around them.
    texts = {str(i): f'{i}\n{{"index":{{"_index":"posts","_id":"{i + 1}"}}}}\n' for i in range(200)}
    docs = spark.createDataFrame([(k, json.dumps({"message": t})) for k, t in texts.items()], "doc_id string, document string")
    write_bulk_files(docs.coalesce(1), str(tmp_path), 0, "posts")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "1000")
        monkeypatch.setattr(S, "latest_per_key", lambda df, key: df)
        read = S.read_bulk_documents(spark, str(tmp_path))
        tasks, got = read.rdd.getNumPartitions(), read.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1 and len(got) == len(texts)
    assert {r.doc_id: json.loads(r.document)["message"] for r in got} == texts


def test_geo_stream_equals_batch(spark, staged, tmp_path):
    df, folder = staged
    root = str(tmp_path / "geo")
    run(S.geo_post_stream(file_feed(spark, folder), root, f"{root}/_cp", available_now=True))
    streamed = sorted((r.feed_offset, r.lon, r.lat, tuple(r.tokens)) for r in spark.read.parquet(root).collect())
    batch = sorted((r.feed_offset, r.lon, r.lat, tuple(r.tokens)) for r in S.geo_posts(parse_posts(df)).collect())
    assert streamed == batch


def test_online_clusters_label_every_post_once(spark, staged, tmp_path):
    _, folder = staged
    root = str(tmp_path / "km")
    vectors = spark.createDataFrame([("marathon", [1.0] * 50), ("river", [-1.0] * 50)], "word string, vector array<float>")
    run(S.online_post_clusters(file_feed(spark, folder), vectors, root, f"{root}/cp", available_now=True))
    labelled = spark.read.parquet(f"{root}/clustered").collect()
    assert sorted(r.feed_offset for r in labelled) == list(range(1, 41))
    assert {r.cluster for r in labelled} <= {0, 1, 2}
    state = spark.read.parquet(f"{root}/state")
    assert state.select("batch_id").distinct().count() == 3
    last = state.where(F.col("batch_id") == 2).orderBy("cluster").collect()
    centres = [list(r.centre) for r in last]
    # Posts of the last batch carry the cluster of the centres after that batch's update.
    pts = spark.read.parquet(f"{root}/clustered/batch_id=2")
    feats = O.geo_text_features(pts, O.text_vectors(pts, vectors))
    want = {r.feed_offset: r.cluster for r in O.assign_clusters(feats, centres).collect()}
    assert {r.feed_offset: r.cluster for r in pts.collect()} == want


def test_small_batches_are_clustered_in_few_tasks(spark, staged, tmp_path):
    _, folder = staged
    vectors = spark.createDataFrame([("marathon", [1.0] * 50)], "word string, vector array<float>")
    S.cluster_handler(vectors, str(tmp_path / "km"))(spark.read.parquet(folder), 0)
    # A handful of posts needs one task, not one for every shuffle partition.
    assert len(list((tmp_path / "km/clustered/batch_id=0").glob("*.parquet"))) == 1


def test_kmeans_update_matches_mllib(spark):
    from pyspark.mllib.clustering import StreamingKMeansModel

    rng = np.random.default_rng(0)
    centres = rng.normal(size=(3, 4))
    weights = [1.0, 2.0, 3.0]
    points = rng.normal(size=(30, 4)) + np.repeat(centres, 10, axis=0)
    state = [(j, weights[j], list(centres[j])) for j in range(3)]
    df = spark.createDataFrame([(list(map(float, p)),) for p in points], "features array<double>")
    ours = kmeans.update(state, kmeans.batch_statistics(df, [c for _, _, c in state]), 0.6)
    model = StreamingKMeansModel([list(c) for c in centres], weights)
    model.update(spark.sparkContext.parallelize([list(p) for p in points]), 0.6, "batches")
    for j in range(3):
        assert ours[j][1] == pytest.approx(model.clusterWeights[j])
        assert ours[j][2] == pytest.approx(list(model.centers[j]))


def test_dying_cluster_is_split():
    state = [(0, 1e-12, [0.0, 0.0]), (1, 5.0, [1.0, 1.0])]
    new = kmeans.update(state, {}, 1.0)
    assert new[0][1] == pytest.approx(new[1][1])
    assert new[0][2] == pytest.approx([1.0, 1.0]) and new[1][2] == pytest.approx([1.0, 1.0])


@pytest.mark.parametrize("max_ranges", [256, 1])
def test_unseen_drops_exactly_the_keys_written_before(spark, tmp_path, monkeypatch, max_ranges):
    from tessera.streaming import sinks

    monkeypatch.setattr(sinks, "MAX_KEY_RANGES", max_ranges)
    root = str(tmp_path / "out")
    written = {0: [1, 2, 70_000], 1: [200_000, 200_001, 5_000_000], 3: [9_000_000]}
    for b, keys in written.items():
        sinks.write_batch(spark.createDataFrame([(k,) for k in keys], "feed_offset bigint"), root, b, "feed_offset")
    # Replays of old keys (1, 70000, 5000000) mixed with new ones, a null and a
    # key written by a later batch (9000000), which must not count as seen.
    batch = spark.createDataFrame([(k,) for k in [1, 3, 70_000, 70_001, 5_000_000, 6_000_000, None, 9_000_000]],
                                  "feed_offset bigint")
    got = sorted((r.feed_offset for r in sinks.unseen(batch, root, "feed_offset", 3).collect()),
                 key=lambda v: (v is None, v))
    assert got == [3, 70_001, 6_000_000, 9_000_000, None]
    assert sinks.unseen(batch, str(tmp_path / "none"), "feed_offset", 3).count() == 8


def test_seen_keys_are_searched_without_computing_the_batch(spark, tmp_path):
    from tessera.streaming import sinks

    keys = spark.createDataFrame([(1,), (2,)], "feed_offset bigint")
    sinks.write_batch(keys.where("feed_offset = 1"), str(tmp_path), 0)
    costly = keys.withColumn("feed_offset", F.coalesce(F.raise_error(F.lit("computed")).cast("bigint"), "feed_offset"))
    assert sinks.unseen(costly, str(tmp_path), "feed_offset", 1, keys).columns == ["feed_offset"]


def test_latest_arrival_reads_the_previous_batch_or_falls_back(spark, tmp_path):
    from tessera.streaming import sinks

    root = str(tmp_path / "progress")
    assert S._latest_arrival_before(spark, root, 0) is None
    for b, v in [(0, 100), (2, 300)]:
        sinks.write_batch(spark.createDataFrame([(v,)], "latest_us bigint"), root, b)
    assert S._latest_arrival_before(spark, root, 1) == 100
    # Batch 1 wrote nothing, so batch 2 searches the earlier folders.
    assert S._latest_arrival_before(spark, root, 2) == 100
    assert S._latest_arrival_before(spark, root, 3) == 300
