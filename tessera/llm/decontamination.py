"""Finding benchmark passages in training documents with spaced seeds.

A mask hashes some of eight neighbouring words and ignores the others, so a hit
survives substituted words at the ignored places. The benchmark's hashes are joined
with those of every position of every document; around each hit the document is laid
against the item word by word, and a stretch with few substitutions confirms it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import saved

# Together they hit 13 words with any two of them substituted, and 8 words with any one.
MASKS = ("01011111", "10101111", "11110110", "11111001")
SEEDS_PER_PASS = 1_000_000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(masks: tuple[str, ...]) -> Column:
    """One hash per mask for the words from ``at`` on."""
    return F.array(*(F.xxhash64(F.lit(m), *(F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"))
                     for m, mask in enumerate(masks)))


def _positions(masks: tuple[str, ...], beyond: int = 0) -> Column:
    """Where a mask can lie, with up to ``beyond`` of its places before the first word or after the last."""
    span = max(map(len, masks)) - beyond
    return F.explode(F.when(F.size("words") >= span, F.sequence(F.lit(-beyond), F.size("words") - span)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_equal: int = 11,
                       masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(doc_id, item_id, start, n_equal, n_words) for every benchmark passage found in a document.

    A document holds a passage of an item when, laid side by side, some ``window`` neighbouring words have at
    least ``least_equal`` equal ones; of a shorter item, all words but ``window - least_equal`` times its share of
    the window. start is the word of the document where the item would begin (negative if its head is missing),
    n_equal counts equal words over the whole item of n_words. Words are runs of letters and digits, case aside.
    Items with fewer words than a mask can't be told from chance and are never reported; equal items count as
    the one with the smallest item_id. Null texts, and rows with a null id, match nothing. A repeated row gives
    its overlaps once. Other columns are ignored.
    """
    items = saved(benchmark.where("item_id is not null").select("item_id", _words("text").alias("words"))
                  .where(F.size("words") >= max(map(len, masks))).groupBy("words").agg(F.min("item_id").alias("item_id")), "items")
    seeds = saved(items.select("item_id", "words", F.size("words").alias("n"), _positions(masks).alias("at"))
                  .select("item_id", "n", F.col("at").alias("item_at"), F.explode(_seeds(masks)).alias("seed"))
                  .dropDuplicates(["seed", "item_id", "item_at"]), "seeds")
    # However large the benchmark is, each pass broadcasts a bounded part of its seeds.
    passes = seeds.count() // SEEDS_PER_PASS + 1
    text = docs.where("doc_id is not null").select("doc_id", _words("text").alias("words"))
    places = (text.select("doc_id", "words", _positions(masks, beyond=1).alias("at"))
              .select("doc_id", "words", "at", F.explode(_seeds(masks)).alias("seed")))
    start = F.col("at") - F.col("item_at")
    found = [
        places.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(passes)) == part)), "seed")
        .select("doc_id", "item_id", start.alias("start"),
                F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("part"))
        for part in range(passes)]
    hits = reduce(DataFrame.union, found).dropDuplicates(["doc_id", "item_id", "start"])
    # Compare from the item's word where the document's part begins.
    there = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("part"))
    equal = F.zip_with("part", there, lambda a, b: F.when(a == b, 1).otherwise(0))
    width = F.least(F.lit(window), F.size("words"))
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("width") + 1, F.lit(1))),
                                   lambda i: total(F.slice("equal", i, F.col("width")))))
    return (hits.join(items, "item_id").withColumn("equal", equal).withColumn("width", width)
            .where(best * window >= F.col("width") * least_equal)
            .select("doc_id", "item_id", "start", total("equal").alias("n_equal"), F.size("words").alias("n_words")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the training documents."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
