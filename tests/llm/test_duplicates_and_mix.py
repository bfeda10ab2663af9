"""Near copies, linked vectors, source mixing and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from tessera.llm import near_duplicates
from tessera.llm.components import connected_components
from tessera.llm.decontamination import benchmark_overlaps
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.source_mix import mix_sources
from tessera.llm.vector_neighbours import linked_vectors

DOCS = "doc_id long, text string, source string, component int"


def _roots(links):
    up = {}

    def root(x):
        up.setdefault(x, x)
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return root


def _sentence(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100)] + [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = _roots(links)
    assert all(r["component"] == root(r["node"]) for r in found)
    assert {r["node"] for r in found} == {x for a, b in links if a != b for x in (a, b)}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    rows, base = [], _sentence(rng, 120)
    for i in range(60):
        words = list(base) if i < 30 else _sentence(rng, rng.randrange(1, 60))
        for _ in range(rng.randrange(0, 9) if i < 30 else 0):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), None, 1))
    rows += [(70, None, "a", None), (71, "", "a", 2), (72, " \n", "a", 2), (73, "Word", "a", 2), (74, "word ", "b", 2), (None, "Word", "a", 2)]
    got = {r["doc_id"]: r for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS), width=2).collect()}
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a is not None and b is not None and a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _roots(links)
    assert len(links) > 100
    assert {i: (len(s), root(i)) for i, s in sets.items() if i is not None} == {
        i: (r["n_shingles"], r["component_id"]) for i, r in got.items() if i is not None}
    assert got[None]["component_id"] is None and got[None]["kept"]
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_variants_near_the_threshold_meet_once(spark):
    # Made-up variants of one text that mostly differ by a little too much, so that hubs join few of them.
    rng = random.Random(12)
    base = _sentence(rng, 120)
    texts = []
    for i in range(150):
        words = base[:rng.randint(90, 120)]
        for at in rng.sample(range(len(words)), rng.randint(1, 3)):
            words[at] = f"w{i}x{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signatures = near_duplicates.set_signatures(docs, 5).select(
        F.col("doc_id").alias("id"), "n_shingles", *near_duplicates.PARITY, F.col("doc_id").alias("component"),
        F.col("bands_left").alias("l"), F.col("bands_right").alias("r"))
    buckets = (signatures.withColumn("l1", F.explode("l")).withColumn("r1", F.explode("r"))
               .select(F.xxhash64("l1", "r1").alias("key"), "id", "n_shingles", "component", F.lit(0).alias("degree"), *near_duplicates.PARITY))
    pairs = [tuple(sorted((r.id, r.id2))) for r in near_duplicates._apart(buckets, signatures, 80).select("id", "id2").collect()]
    shingles = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    linked = {(i, j) for i in range(150) for j in range(i) for a, b in [(shingles[i], shingles[j])] if 5 * len(a & b) >= 4 * len(a | b)}
    assert len(pairs) == len(set(pairs)) and {(j, i) for i, j in linked} <= set(pairs)
    assert 0 < len(linked) and len(pairs) < 150 * 149 / 4


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.05, 0.2, 0.35)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] + [1.0] * 15, 0), (203, rows[0][1], None),
             (204, rows[0][1], 0), (205, [None] + [1.0] * 15, 0), (206, [], 1)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shard_rows=32).collect()}
    sound = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if i < 200 or i == 204}
    links = [(a, b) for a in sound for b in sound if a < b and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.93]
    root = _roots(links)
    assert links
    assert got == {i: (sum(i in link for link in links), root(i)) for i, *_ in rows}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_sentence(rng, rng.randrange(1, 200))), f"s{i % 5}" if i % 7 else None, 0) for i in range(400)]
    rows += [(900, None, "s0", 0), (901, "", "zero", 0), rows[0]]
    documents, pieces = mix_sources(spark.createDataFrame(rows, DOCS), block_words=16)
    found = documents.collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)
    per = {r["source"]: r for r in documents.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["target"] <= 2 * r["size"] for r in per.values())
    assert sum(r["target"] for r in per.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert pieces.agg(F.sum("n_words")).first()[0] == sum(r["taken"] for r in found)
    again, _ = mix_sources(spark.createDataFrame(rows[::-1], DOCS), block_words=16)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_benchmark_passages_survive_substitutions(spark):
    rng = random.Random(5)
    item, clean = _sentence(rng, 40), _sentence(rng, 300)
    changed = [("x" if i % 9 == 4 else w) for i, w in enumerate(item)]
    docs = [(1, " ".join(clean), None, 0), (2, " ".join(clean[:50] + changed + clean[50:]).upper(), None, 0), (3, None, None, 0),
            (4, ", ".join(item[20:] + clean[:9]), None, 0), (5, " ".join(item[:6] + clean), None, 0), (None, " ".join(item), None, 0)]
    benchmark = spark.createDataFrame([(7, " ".join(item), 0), (9, " ".join(item), 0), (8, "too short", 0), (None, " ".join(clean), 0), (3, None, 0)],
                                      "item_id long, text string, doc_id int")
    found = {(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in benchmark_overlaps(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found == {(2, 7, 50, 36), (4, 7, -20, 20)}


def test_every_placement_of_substitutions_is_found(spark):
    long, short = [f"long{i}" for i in range(13)], [f"short{i}" for i in range(8)]
    texts = [["x" if i in (a, b) else w for i, w in enumerate(long)] for a in range(13) for b in range(a)]
    texts += [["x" if i == a else w for i, w in enumerate(short)] for a in range(8)] + [short[1:], short[:-1]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["n_equal"]) for r in benchmark_overlaps(docs, benchmark).collect())
    assert found == [(i, 1, 11) if i < 78 else (i, 2, 7) for i in range(len(texts))]


def test_repeated_rows_are_kept_once(spark):
    rng = random.Random(10)
    first, second = (" ".join(_sentence(rng, 60)) for _ in range(2))
    docs = spark.createDataFrame([(1, first), (1, first), (2, first), (None, second), (None, second)], "doc_id long, text string")
    assert sorted(map(str, drop_near_copies(spark, docs, "").collect())) == sorted(map(str, [*docs.where("doc_id = 1").limit(1).collect(), *docs.where("doc_id is null").limit(1).collect()]))
