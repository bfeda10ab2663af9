"""General relational building blocks: global ranks, threshold joins,
ordered tuples and co-grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast, cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits

# A join key with more rows than this on the right side is split over a grid of tasks.
HOT_KEY_ROWS = 20_000
# Rows of one key are dealt out to this many join cells when a table is looked up by that key.
LOOKUP_CELLS = 16
# Hot keys are looked up from a broadcast table of at most this many rows.
MAX_HOT_KEYS = 1_000_000


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Gap-free 1-based position of every row under a total ``order``.

    An unpartitioned window would pull every row into one task. Instead the
    rows are range-partitioned and sorted, each row is numbered within its
    partition, and a per-partition offset (one row per partition, so its size
    is bounded by the partition count) is broadcast back. The numbered table
    is checkpointed first so both passes see the same partitioning.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    pid = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(pid.alias("_pid")).count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("int")).drop("_mid", "_pid", "_offset")


def hot_key_join(left: DataFrame, right: DataFrame, key: str, left_spread: str, right_spread: str,
                 hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join on ``key`` that splits keys with many rows over many tasks.

    A key with ``c > hot_rows`` rows on the right side gets ``n = ceil(c /
    hot_rows)`` salts. Each left row of that key picks one left salt from a
    hash of ``left_spread`` and is copied to every right salt; each right row
    picks a right salt from ``right_spread`` and is copied to every left salt.
    Every left/right pair of the key then meets in exactly one of the ``n * n``
    cells, and the cells hash to different tasks, so no single task produces
    the whole quadratic output of a hot key. Other keys join with salt 0.

    The hot-key table is bounded by ``rows / hot_rows`` and is broadcast only
    within ``MAX_HOT_KEYS`` rows.
    """
    counts = right.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    hot = counts.where(F.col("_c") > hot_rows).select(key, F.ceil(F.col("_c") / hot_rows).cast("int").alias("_n"))
    hot = bounded_broadcast(hot, MAX_HOT_KEYS)
    n = F.coalesce(F.col("_n"), F.lit(1))
    every = F.explode(F.sequence(F.lit(0), n - 1))
    lhs = (left.join(hot, key, "left")
           .withColumn("_sl", F.pmod(F.xxhash64(left_spread), n).cast("int"))
           .withColumn("_sr", every).drop("_n"))
    rhs = (right.join(hot, key, "left")
           .withColumn("_sr", F.pmod(F.xxhash64(right_spread), n).cast("int"))
           .withColumn("_sl", every).drop("_n"))
    return lhs.join(rhs, [key, "_sl", "_sr"]).drop("_sl", "_sr")


def keyed_lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", cells: int = LOOKUP_CELLS) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per ``key``, splitting every key over ``cells`` tasks.

    Each row goes to a cell by a hash of all its columns and the table is copied
    to every cell, so a key holding much of the data never meets in one task.
    Both sides are shuffled for this join alone, which also lets adaptive
    execution split a cell that is still too large. The copies are never
    broadcast: Spark judges a table by its size before copying, so they could
    fill the driver's memory.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*rows.columns), F.lit(cells)).cast("int"))
    copies = table.withColumn("_cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    return dealt.join(copies.hint("merge"), [key, "_cell"], how).drop("_cell")


def pairs_over_threshold(
    facts: DataFrame, left_weights: DataFrame, right_weights: DataFrame,
    left_key: str, right_key: str, value: str,
) -> DataFrame:
    """Facts keyed by ``(left_key, right_key)`` whose ``value`` exceeds the sum of
    the weight looked up for each half of the key.

    ``left_weights``/``right_weights`` are ``(key, weight)`` tables; facts whose
    halves have no weight drop out. Two lookups that split hot keys and a filter.
    """
    lw = left_weights.toDF(left_key, "_lw")
    rw = right_weights.toDF(right_key, "_rw")
    joined = keyed_lookup(keyed_lookup(facts, lw, left_key), rw, right_key)
    return joined.where(F.col(value) > F.col("_lw") + F.col("_rw")).drop("_lw", "_rw")


def ordered_tuples(values: DataFrame, column: str, k: int, buckets: int = 64) -> DataFrame:
    """``(items)``: every ordered k-tuple of distinct values of ``column``.

    The answer is a product of the value set with itself, so its size is
    n!/(n-k)!. It is built as k-1 equi-joins on a bucket id: each new value
    lands in one bucket and each partial tuple is sent to every bucket, which
    spreads the product evenly over tasks without a nested-loop cartesian join.
    """
    distinct = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    keyed = distinct.withColumn("_b", F.pmod(F.xxhash64("v"), F.lit(buckets)))
    tuples = distinct.select(F.array("v").alias("items"))
    for _ in range(k - 1):
        spread = tuples.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        tuples = (
            spread.join(keyed, "_b")
            .where(~F.array_contains("items", F.col("v")))
            .select(F.concat("items", F.array("v")).alias("items"))
        )
    return tuples


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """``(key, left_values, right_values)`` for keys present on both sides.

    Values are first counted per distinct value (partial aggregation shrinks a
    hot key to one row per distinct value), then expanded back with their
    multiplicity, so no task ever buffers the raw rows of a hot key.
    """

    def side(df: DataFrame, col: str, out: str) -> DataFrame:
        counted = df.where(F.col(col).isNotNull()).groupBy(key, col).count()
        runs = F.array_sort(F.collect_list(F.struct(F.col(col).alias("v"), F.col("count").alias("n"))))
        return counted.groupBy(key).agg(F.flatten(F.transform(runs, lambda s: F.array_repeat(s["v"], s["n"].cast("int")))).alias(out))

    present_left = left.select(key).distinct()
    present_right = right.select(key).distinct()
    keys = present_left.join(present_right, key)
    lv = side(left, left_value, left_value)
    rv = side(right, right_value, right_value)
    return (
        keys.join(lv, key, "left").join(rv, key, "left")
        .select(
            key,
            F.coalesce(left_value, F.array().cast(f"array<{dict(left.dtypes)[left_value]}>")).alias(left_value),
            F.coalesce(right_value, F.array().cast(f"array<{dict(right.dtypes)[right_value]}>")).alias(right_value),
        )
    )
