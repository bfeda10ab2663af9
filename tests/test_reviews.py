"""Review operators and general relational building blocks on small tables."""

from __future__ import annotations

import math
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.operators import relational as RL

BIZ = "business_id string, full_address string, categories string"
USERS = "user_id string, name string, url string"
REVIEWS = "review_id string, user_id string, business_id string, stars double"


def tables(spark):
    biz = spark.createDataFrame([
        ("b1", "1 Stanford Ave\nPalo Alto, CA", "List(Bars)"),
        ("b1", "1 Stanford Ave\nPalo Alto, CA", "List(Bars)"),
        ("b2", "2 stanford rd\nX, TX", "List()"),
        ("b3", "3 Elm\nY, NY", "List(Pizza, Bars)"),
    ], BIZ)
    users = spark.createDataFrame([("u1", "Ann", "a"), ("u2", "Ann", "b"), ("u3", None, "c"), ("u4", "Bo", "d")], USERS)
    reviews = spark.createDataFrame([
        ("r1", "u1", "b1", 5.0), ("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 3.0), ("r3", "u3", "b2", None),
        ("r4", "u4", "b3", 4.0), ("r5", "u9", "b3", 2.0), ("r6", "u1", "b9", 1.0), ("r7", "u4", "b3", 7.0),
    ], REVIEWS)
    return biz, users, reviews


def test_lookup_splits_a_key_that_holds_much_of_the_rows(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 5 < 2, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"))
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = RL.keyed_lookup(rows, table.hint("merge"), "k")
    want = rows.join(table, "k")
    assert sorted(map(tuple, got.select("id", "k", "n").collect())) == sorted(map(tuple, want.select("id", "k", "n").collect()))
    # The rows of the hot key meet the table in every cell, none of which holds more than a small part.
    cells = rows.where("k = 'hot'").groupBy(F.pmod(F.xxhash64("id", "k"), F.lit(RL.LOOKUP_CELLS))).count().collect()
    assert len(cells) == RL.LOOKUP_CELLS and max(c["count"] for c in cells) < 100


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_weights_are_not_broadcast_as_copies(spark, tmp_path, capsys):
    facts = stored(spark.createDataFrame([("a", "x", 10.0)], "l string, r string, v double"), tmp_path / "facts")
    weights = stored(spark.createDataFrame([("a", 2.0), ("x", 3.0)], "k string, w double"), tmp_path / "weights")
    RL.pairs_over_threshold(facts, weights, weights, "l", "r", "v").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_pairs_over_threshold(spark):
    # The worked example: facts keyed by a pair, weights looked up per half.
    facts = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 3.0), ("b", "x", 9.0), ("c", "x", 99.0)],
                                  "l string, r string, v double")
    lw = spark.createDataFrame([("a", 2.0), ("b", 5.0)], "k string, w double")
    rw = spark.createDataFrame([("x", 3.0), ("y", 1.0)], "k string, w double")
    got = sorted((r.l, r.r, r.v) for r in RL.pairs_over_threshold(facts, lw, rw, "l", "r", "v").collect())
    assert got == [("a", "x", 10.0), ("b", "x", 9.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["Drama", "Comedy", "War", "Sci-Fi", "drama", "Noir"]), max_size=8), st.integers(1, 3))
def test_ordered_tuples_count(spark, names, k):
    df = spark.createDataFrame([(n,) for n in names] or [(None,)], "g string")
    got = {tuple(r["items"]) for r in RL.ordered_tuples(df, "g", k, buckets=4).collect()}
    distinct = sorted(set(names))
    assert got == set(permutations(distinct, k))


def test_global_row_number_is_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("v"), F.col("id"))
    ranked = RL.global_row_number(df.repartition(7), [F.desc("v"), F.asc("id")])
    got = [(r["rank"], r.v, r.id) for r in ranked.orderBy("rank").collect()]
    want = sorted(((v, i) for v, i in ((i % 37, i) for i in range(1000))), key=lambda t: (-t[0], t[1]))
    assert [(v, i) for _, v, i in got] == want
    assert [r for r, _, _ in got] == list(range(1, 1001))
