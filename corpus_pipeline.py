"""From raw documents to token shards for training.

Each stage takes (spark, docs, folder), where docs has the columns of ``documents`` and
folder holds the other tables, and works on all that the stage before it kept. Toxic
documents go, one of each group of near copies stays, documents with benchmark passages
go, the sources are mixed to their target weights, and the result is written as token
ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_overlaps
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.source_mix import mix_sources
from tessera.llm.store import saved
from tessera.llm.token_archive import tokenize_to_shards
from tessera.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents less likely toxic than not, by a model of the labelled ones."""
    score = toxicity_score(fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(score("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies.

    Rows that repeat both doc_id and text count once. Documents without an id are only compared with each other, and
    only for equal texts.
    """
    groups = near_duplicate_groups(docs)
    kept = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Only ids that repeat have their texts compared.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated"))
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    return kept.join(repeated, same, "left_anti").union(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a benchmark passage."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, in whole copies: never, once or twice.

    Documents without words, or without an id, carry no weight and stay once.
    """
    taken, _ = mix_sources(docs)
    copies = (taken.where("size > 0 and doc_id is not null").groupBy("doc_id")
              .agg(F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("copies")))
    counted = docs.join(copies, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1))).where("copies > 0")
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What the token shards written from ``docs`` hold, document by document."""
    return tokenize_to_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on ``documents``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
