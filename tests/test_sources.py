"""Readers and writers: pair-list text, key/value lines, '::' review files,
the plot-corpus CSV and labelled vectors, each checked by a round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.plans import graph as GP
from tessera.sources.vectors import parse_labeled_lines, split_word_vectors

LISTS = [(1, "2,3,4"), (2, "1,3, x9,"), (3, "1,2,4"), (4, "1,3"), (5, None)]


def test_recommendation_lines(spark, tmp_path):
    src = str(tmp_path / "lists")
    spark.createDataFrame(LISTS, "user_id bigint, friends string").write.parquet(src)
    out = str(tmp_path / "recs")
    GP.write_friend_recommendations(spark, src, out, k=10)
    got = dict(r.value.split("\t") for r in spark.read.text(out).collect())
    assert got["2"] == "4"
    assert set(got) <= {"1", "2", "3", "4", "5"}


@pytest.mark.parametrize("line, label, features", [
    ("(1.0), [0.5, -2, 3e-1]", 1.0, [0.5, -2.0, 0.3]),
    ("0.5 -2 3e-1", None, [0.5, -2.0, 0.3]),
    ("  (2), [1]  ", 2.0, [1.0]),
])
def test_labeled_lines(spark, line, label, features):
    rows, rejected = parse_labeled_lines(spark.createDataFrame([(line,)], "value string"))
    got = rows.collect()
    assert len(got) == 1 and got[0].label == label and got[0].features == pytest.approx(features)
    assert rejected.count() == 0


def test_labeled_lines_rejects(spark):
    bad = spark.createDataFrame([("(x), [1, 2]",), ("[1, 2]",), ("1, 2",), ("(1), [1, y]",)], "value string")
    rows, rejected = parse_labeled_lines(bad)
    assert rows.count() == 0 and rejected.count() == 4


def test_word_vectors_quarantine_wrong_width(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0]), ("c", [float("nan"), 1.0]), ("A", [3.0, 4.0])],
                               "word string, vector array<float>")
    good, bad = split_word_vectors(df, 2)
    assert sorted(r.word for r in good.collect()) == ["A", "a"]
    assert {r.word: r.length for r in bad.collect()} == {"b": 1, "c": 2}
    assert good.select(F.size("vector")).distinct().collect()[0][0] == 2


def test_adjacency_lines_parse_and_reject(spark):
    from tessera.sources.graph_files import parse_adjacency_lines

    lines = spark.createDataFrame(
        [("1\t2,3,4",), ("7",), ("3\t",), ("4\t1, 2,x9,",), ("abc\t1,2",), ("",), (" 5\t1",)], "value string")
    rows, rejected = parse_adjacency_lines(lines)
    assert sorted(map(tuple, rows.collect())) == [(1, "2,3,4"), (3, ""), (4, "1, 2,x9,"), (7, "")]
    assert sorted(r.value for r in rejected.collect()) == ["", " 5\t1", "abc\t1,2"]
    edges = G.to_edges(rows)
    assert sorted(map(tuple, edges.collect())) == [(1, 2), (1, 3), (1, 4), (4, 1), (4, 2)]


def test_profile_records_parse_and_reject(spark):
    from tessera.sources.graph_files import parse_profile_lines

    # Made-up profile records for the test.
    lines = spark.createDataFrame([
        ("1,Ann,Lee,1 Main St,Dallas,TX,75001,US,alee,1/2/1990",),
        ("2,Bo,,,Austin,tx,,US,bo,",),
        ("3,Too,Few,fields",),
        ("x,Bad,Id,a,b,c,d,e,f,g",),
        ("4,Comma,In,12 Elm St, Apt 3,Waco,TX,76701,US,ci,3/4/1980",),
    ], "value string")
    rows, rejected = parse_profile_lines(lines)
    got = {r.user_id: r for r in rows.collect()}
    assert set(got) == {1, 2}
    assert got[1].address == "1 Main St" and got[1].state == "TX" and got[1].dob == "1/2/1990"
    assert got[2].last_name is None and got[2].state == "tx" and got[2].dob is None
    assert rejected.count() == 3


def test_top_pairs_and_age_ranking_jobs_write_in_rank_order(spark, tmp_path):
    src, members_path = str(tmp_path / "lists"), str(tmp_path / "members")
    spark.createDataFrame(LISTS, "user_id bigint, friends string").write.parquet(src)
    # Made-up birth dates; 5's is not a date.
    spark.createDataFrame(
        [(1, "1/2/1990"), (2, "3/4/1970"), (3, "5/6/1980"), (4, "7/8/2000"), (5, "unknown")],
        "user_id bigint, dob string").write.parquet(members_path)
    top_out, age_out = str(tmp_path / "top"), str(tmp_path / "ages")
    top = GP.write_top_mutual_pairs(spark, src, top_out, k=2)
    assert [r.value for r in spark.read.text(top_out).collect()] == \
        [f"{r.user_a},{r.user_b}\t{r.n_mutual}" for r in top.orderBy("rank").collect()]
    # 1 and 3 share {2, 4}; 2 and 4 share {1, 3}: a tie broken by the smaller first id.
    assert [r.value for r in spark.read.text(top_out).collect()] == ["1,3\t2", "2,4\t2"]
    ranked = GP.write_friend_age_ranking(spark, src, members_path, age_out, as_of_year=2016, k=3)
    lines = [r.value for r in spark.read.text(age_out).collect()]
    assert lines == [f"{r.user_id}\t{r.avg_age}" for r in ranked.orderBy("rank").collect()]
    # Ages in 2016: 1 -> 26, 2 -> 46, 3 -> 36, 4 -> 16; user 1's friends average 98 / 3.
    assert lines[0].split("\t")[0] == "1" and float(lines[0].split("\t")[1]) == pytest.approx(98 / 3)


def test_friend_list_and_profile_jobs_keep_what_they_reject(spark, tmp_path):
    lists, members = str(tmp_path / "lists"), str(tmp_path / "members")
    spark.createDataFrame([(1, "2,x,3"), (2, "1")], "user_id bigint, friends string").write.parquet(lists)
    table = GP.write_friend_lists(spark, lists, str(tmp_path / "typed"))
    assert {r.user_id: (list(r.friends), r.n_rejected) for r in table.collect()} == {1: ([2, 3], 1), 2: ([1], 0)}
    rejected = spark.read.parquet(str(tmp_path / "typed_rejected")).collect()
    assert [(r.user_id, list(r.rejected)) for r in rejected] == [(1, ["x"])]
    # Birth dates made up for the test: a real one, an impossible one and none.
    rows = spark.createDataFrame([(1, "2/29/2000"), (2, "2/30/2000"), (3, None)], "user_id bigint, dob string")
    rows.write.parquet(members)
    profiles = GP.write_profiles(spark, members, str(tmp_path / "profiles"))
    assert {r.user_id: r.dob_ok for r in profiles.collect()} == {1: True, 2: False, 3: False}
    bad = spark.read.parquet(str(tmp_path / "profiles_bad_birth_dates")).collect()
    assert {r.user_id: r.dob for r in bad} == {2: "2/30/2000", 3: None}
