"""Near-duplicate documents by tensored MinHash banding.

Two small collections of minhash bands are computed per document; every pair of a
left and a right band is one hash table's key. 8 + 8 bands of two minhashes give 64
tables from 32 minhashes instead of 256, and miss a pair of similarity 0.8 about
once in 1,800. Candidates are verified on the full shingle sets.

Documents with equal sets are one class from the start. Within a table's bucket every
class is first compared with one member, the hub, which joins nearly all true groups
at linear cost; only classes that are still in different components are then compared
with each other, so no link between components is lost and no group is expanded into
all its pairs. These meet by table and size, as linked sets are of similar size, and a
pair is formed in the first table that it shares, not in each. Before that, 512 parity
bits of either set give a lower bound on how many shingles differ, which rules out most
pairs without a chance of a false miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.store import saved
from tessera.llm.wordhash import WordHasher, mix

BANDS = 8
ROWS = 2
PARITY = [f"parity{i}" for i in range(8)]
TEXT_CELLS = 16
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_IDS = mix(np.arange(101, 101 + 2 * BANDS, dtype=np.uint64))


def _bands(shingles: np.ndarray) -> np.ndarray:
    """The left and right band values of one non-empty set."""
    least = np.array([(shingles * seed).min() for seed in _SEEDS]).reshape(2 * BANDS, ROWS)
    values = _BAND_IDS.copy()
    for k in range(ROWS):
        values = mix(values + least[:, k])
    return values


def set_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest, parity bits and bands of the shingle set of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, sums, xors, odd, bands = [], [], [], [], []
            for s in hasher.shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                sums.append(mix(s).sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(s) if len(s) else np.uint64(0))
                odd.append(np.packbits((np.bincount((s & np.uint64(511)).astype(int), minlength=512) & 1).astype(np.uint8)))
                bands.append(_bands(s) if len(s) else np.zeros(2 * BANDS, np.uint64))
            values = np.array(bands, np.uint64).reshape(-1, 2, BANDS).view(np.int64)
            parity = np.array(odd, np.uint8).reshape(-1, 64).view(np.int64)
            ends = np.arange(0, (len(sizes) + 1) * BANDS, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(xors, np.uint64).view(np.int64)),
                *(pa.array(parity[:, i]) for i in range(len(PARITY))),
                *(pa.ListArray.from_arrays(ends, values[:, side].ravel()) for side in (0, 1)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", *PARITY, "bands_left", "bands_right"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_shingles long, set_a long, set_b long, {' long, '.join(PARITY)} long, "
             "bands_left array<long>, bands_right array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity; ``texts(id, text)`` holds them.

    The pairs of one text are dealt over cells, and a text is copied only to the cells that need it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sides = []
            for key, text in (("a", "text_a"), ("b", "text_b")):
                ids = batch.column(key).to_numpy(zero_copy_only=False)
                _, first, where = np.unique(ids, return_index=True, return_inverse=True)
                sets = list(hasher.shingle_sets(batch.column(text).take(pa.array(first)), width))
                sides.append([sets[i] for i in where])
            keep = []
            for x, y in zip(*sides):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    dealt = pairs.withColumn("cell", F.pmod(F.xxhash64("a", "b"), F.lit(TEXT_CELLS)))
    for side in ("a", "b"):
        needed = dealt.select(F.col(side).alias("id"), "cell").distinct()
        copies = texts.join(needed, "id").toDF(side, f"text_{side}", "cell")
        dealt = dealt.join(copies, [side, "cell"])
    return dealt.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _outside(step: int) -> Column:
    """After the first round, prefer hubs that no link has reached: they still have to meet the others."""
    return (F.col("id") == F.col("component")) if step else F.lit(True)


def _may_link(percent: int) -> Column:
    """Whether two sets can reach the similarity, by the least number of shingles in which they must differ."""
    total = F.col("n_shingles") + F.col("n2")
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_2"))) for p in PARITY), F.lit(0))
    return (F.greatest(F.abs(F.col("n_shingles") - F.col("n2")), differing) * (100 + percent) <= total * (100 - percent))


def _other(rows: DataFrame) -> DataFrame:
    """Rows as the second side of a pair."""
    second = {"id": "id2", "n_shingles": "n2", "component": "component2", **{p: f"{p}_2" for p in PARITY}, "l": "l2", "r": "r2"}
    return rows.withColumnsRenamed(second)


def _apart(buckets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that may link and are not yet in one component, once each.

    Sizes are classed by powers of 100 / percent: linked sets lie in one class or in two that adjoin. The smaller set
    of a pair waits in its class, where the larger one looks, as it does in the class below its own.
    """
    rows = buckets.drop("degree").join(classes.select("id", "l", "r"), "id")
    size = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent + 1e-9)).cast("long")
    smaller = rows.withColumn("size", size)
    larger = _other(rows.withColumn("size", F.explode(F.array(size, size - 1))))
    first = lambda x, y: F.get(F.array_intersect(x, y), F.lit(0))
    once = F.col("key") == F.xxhash64(first("l", "l2"), first("r", "r2"))
    return (smaller.join(larger, ["key", "size"])
            .where("component <> component2 and (n_shingles < n2 or (n_shingles = n2 and id < id2))").where(_may_link(percent)).where(once))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, hub_rounds: int = 2) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text, ...)``.

    Documents are linked when 100 * |A ∩ B| >= percent * |A ∪ B| over their sets of ``width``-word shingles.
    component_id is the smallest doc_id reachable by links; ``kept`` marks the row with that id.
    A text with fewer words than ``width`` has one shingle, its word sequence. Null, empty and wordless
    texts have none and are linked with nothing. A row with a null doc_id is kept, linked with nothing and has
    a null component. Rows that repeat a doc_id each get a row. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = saved(set_signatures(docs, width), "signatures")
    digest = ["set_a", "set_b", "n_shingles"]
    classes = saved(
        signatures.where("n_shingles > 0 and doc_id is not null").groupBy(*digest)
        .agg(F.min("doc_id").alias("id"), F.first("bands_left").alias("l"), F.first("bands_right").alias("r"),
             *(F.first(p).alias(p) for p in PARITY)), "classes")
    keyed = (classes.select("id", F.explode("l").alias("l"), "r").select("id", "l", F.explode("r").alias("r"))
             .select(F.xxhash64("l", "r").alias("key"), "id"))
    traits = ["id", "n_shingles", "component", *PARITY]
    shared = keyed.groupBy("key").agg(F.count("*").alias("mates")).where("mates > 1")
    buckets = saved(keyed.join(shared, "key"), "buckets")
    # The text that copies were made from meets more of them than they meet each other, so it makes the best hub.
    central = buckets.groupBy("id").agg(F.sum("mates").alias("degree"))
    known = central.join(classes.select("id", "n_shingles", *PARITY), "id").withColumn("component", F.col("id"))
    buckets = saved(buckets.drop("mates").join(known, "id"), "buckets")
    texts = saved(docs.withColumnRenamed("doc_id", "id").join(buckets.select("id").distinct(), "id"), "texts")
    components = None
    for step in range(hub_rounds + 1):
        if buckets.isEmpty():
            break
        if step < hub_rounds:
            hubs = buckets.groupBy("key").agg(
                F.max(F.struct(_outside(step), "degree", *traits)).alias("h")).select("key", *(f"h.{t}" for t in traits))
            pairs = buckets.join(_other(hubs), "key").where("component <> component2").where(_may_link(percent))
        else:
            pairs = _apart(buckets, classes, percent)
        pairs = pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
        found = saved(_confirmed(saved(pairs, "pairs"), texts, width, percent), "links")
        if components is not None:  # what is known to belong together needs no more than its stars
            found = found.union(components)
        components = connected_components(found)
        if step < hub_rounds:
            moved = (buckets.join(components, F.col("id") == F.col("node"), "left")
                     .select("key", "degree", "id", "n_shingles", F.coalesce(components["component"], "id").alias("component"), *PARITY))
            apart = moved.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
            buckets = saved(moved.join(apart.select("key"), "key"), "buckets")
    if components is not None:
        classes = (classes.join(components, F.col("id") == F.col("node"), "left")
                   .select(*digest, F.coalesce("component", "id").alias("component")))
    else:
        classes = classes.select(*digest, F.col("id").alias("component"))
    return (signatures.join(classes, digest, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, on two-word shingles at similarity 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
