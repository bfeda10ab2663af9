"""Mixing document sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot n takes the source into whose share of the unit
interval the n-th golden-ratio point falls, so every stretch of the mix is close to
the targets. A source's documents, in hashed order, form a stream of words cut into
equal blocks; its k-th slot takes its k-th block, and a second pass over the stream
supplies what exceeds the source's size.

All ranks and running totals are built in two levels (within and across roughly
square-root many parts), so a source that holds most rows is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import saved

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
CELLS = 1024


def _preceding(rows: DataFrame, key: str, part: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over earlier rows of the same ``key``, by part and order."""
    rows = rows.withColumn("amount", amount)
    inner = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(key, part).agg(F.sum("amount").alias("total"))
             .select(key, part, F.coalesce(F.sum("total").over(outer), F.lit(0)).alias("earlier")))
    return (rows.withColumn("before", F.coalesce(F.sum("amount").over(inner), F.lit(0)))
            .join(parts, [key, part]).withColumn("before", F.col("before") + F.col("earlier")).drop("earlier", "amount"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], epochs: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) per source of ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share ``epochs`` times all words. A
    target stops at ``most`` times its source's size; the excess goes to the others by weight until none is above.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "source_no")
    cap = F.col("source_size") * F.lit(float(most))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(everywhere))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
               .withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
               .withColumn("capped", F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
               .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("all", F.sum("source_size").over(Window.partitionBy()))
               .withColumn("level", (F.col("all") * F.lit(float(epochs)) - F.col("capped")) / F.col("open"))
               .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(Window.partitionBy())))
    return sources.select("source", "source_no", "source_size",
                          F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _schedule(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """(source_no, k, slot): the slot of each source's k-th block."""
    n_slots = int((targets.agg(F.sum("target")).first()[0] or 0) // block_words) + 1
    shares = (targets.where("target >= 0.5")
              .withColumn("hi", F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy()))
              .withColumn("lo", F.coalesce(F.lag("hi").over(Window.orderBy("source_no")), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") * CELLS), F.floor(F.col("hi") * CELLS)))))
    point = F.pmod((F.col("id") + 0.5) * F.lit(GOLDEN), F.lit(1.0))
    slots = (spark.range(n_slots).select(F.col("id").alias("slot"), point.alias("x"))
             .withColumn("cell", F.floor(F.col("x") * CELLS)).join(shares, "cell").where("lo <= x and x < hi")
             .select("source_no", "slot"))
    # A source too small for any point still gets one slot, after all others.
    last = targets.where("target >= 0.5").select("source_no", (F.col("source_no") + n_slots).alias("slot"))
    slots = slots.union(last.join(slots.select("source_no").distinct(), "source_no", "left_anti"))
    stripe = max(1, int(n_slots ** 0.5))
    slots = slots.withColumn("part", F.floor(F.col("slot") / stripe))
    return _preceding(slots, "source_no", "part", ["slot"], F.lit(1)).select("source_no", F.col("before").alias("k"), "slot")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs(doc_id, text, source, ...)`` as (documents, pieces).

    documents has a row per input row: doc_id, source, size (its words), source_size, target (its source's) and
    taken (words the mix takes from it, repeats counted; at most ``most`` times its size, rounded up to whole
    words). pieces lists the mix itself: slot, doc_id, first_word, n_words. Null and empty texts have size 0 and
    are never taken; a null source is a source of its own. Repeated rows count one by one. Reruns agree. ``most``
    may be any number of passes. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select(F.col("doc_id"), "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("spot")), "sizes")
    targets = saved(source_targets(sizes, weights, epochs, most), "targets")
    slots = saved(_schedule(spark, targets, block_words), "slots")
    counts = slots.groupBy("source_no").agg(F.count("*").alias("n_slots"))
    streams = (targets.join(counts, "source_no", "left").withColumn("length", F.round("target").cast("long"))
               .withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("length") / F.coalesce("n_slots", F.lit(1))))))
    parts = max(1, int(sizes.count() ** 0.5))
    rows = (sizes.join(streams, sizes["source"].eqNullSafe(streams["source"])).drop(streams["source"])
            .withColumn("part", F.pmod("spot", F.lit(parts))))
    placed = saved(_preceding(rows, "source_no", "part", ["spot", "doc_id", "size"], F.col("size")), "placed")
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)))
    spans = (placed.where("size > 0").withColumn("lap", passes)
             .withColumn("head", F.col("lap") * F.col("source_size") + F.col("before"))
             .withColumn("end", F.least(F.col("head") + F.col("size"), "length")).where("head < end")
             .withColumn("k", F.explode(F.sequence(F.expr("head div block"), F.expr("(end - 1) div block")))))
    start = F.greatest("head", F.col("k") * F.col("block"))
    pieces = (spans.join(slots, ["source_no", "k"])
              .select("source_no", "before", "size", "doc_id", "slot", (start - F.col("head")).alias("first_word"),
                      (F.least("end", (F.col("k") + 1) * F.col("block")) - start).alias("n_words")))
    taken = pieces.groupBy("source_no", "before", "size").agg(F.sum("n_words").alias("taken"))
    documents = (placed.join(taken, ["source_no", "before", "size"], "left")
                 .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return documents, pieces.select("slot", "doc_id", "first_word", "n_words")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    documents, _ = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source")
