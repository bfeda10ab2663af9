"""Online k-means with forgetting, for micro-batches.

State is a k-row table ``(cluster, weight, centre)`` stored per batch under
``<state_root>/batch_id=N``. Batch N reads the latest state before N and
replaces state N, so a replayed batch never decays the model twice.

Update rule for each batch (decay factor a): points are assigned to the old
centres, and per cluster the count m and vector sum s are aggregated on
Spark. Then ``w' = a*w + m`` and ``c' = (a*w*c + s) / w'``; a cluster with no
points keeps its centre and only loses weight. When the lightest weight falls
below 1e-8 of the heaviest, the heaviest is split into two slightly offset
centres sharing its weight.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.posts import element_sums, nearest_centre
from tessera.streaming.sinks import batch_folder, read_batches, write_batch

DYING = 1e-8
STATE_SCHEMA = "cluster int, weight double, centre array<double>"


def random_centres(k: int, dim: int, weight: float = 1.0, seed: int = 3) -> list[tuple[int, float, list[float]]]:
    """k standard-normal centres of equal weight (a seeded start)."""
    rng = np.random.default_rng(seed)
    return [(i, float(weight), [float(x) for x in rng.standard_normal(dim)]) for i in range(k)]


def load_state(spark: SparkSession, state_root: str, batch_id: int, k: int, dim: int, seed: int) -> list[tuple[int, float, list[float]]]:
    """The latest state written before ``batch_id``, else the seeded start.

    Batch ids are consecutive, so that is normally the folder of batch
    ``batch_id - 1``, read on its own; only when it is missing (a batch that
    had no points) are the earlier folders searched.
    """
    if batch_id > 0:
        try:
            rows = spark.read.schema(STATE_SCHEMA).parquet(batch_folder(state_root, batch_id - 1)).collect()
        except AnalysisException:
            rows = []
        if rows:
            return sorted((r["cluster"], r["weight"], list(r["centre"])) for r in rows)
    earlier = read_batches(spark, state_root, before=batch_id)
    if earlier is not None:
        last = earlier.agg(F.max("batch_id")).first()[0]
        if last is not None:
            rows = earlier.where(F.col("batch_id") == last).orderBy("cluster").collect()
            return [(r["cluster"], r["weight"], list(r["centre"])) for r in rows]
    return random_centres(k, dim, 1.0, seed)


def batch_statistics(points: DataFrame, centres: list[list[float]], features_col: str = "features") -> dict[int, tuple[int, np.ndarray]]:
    """Per cluster: number of points nearest to it and their vector sum (aggregated on Spark)."""
    dim = len(centres[0])
    assigned = points.select(nearest_centre(F.col(features_col), centres)["cluster"].alias("c"), F.col(features_col).alias("f"))
    rows = assigned.groupBy("c").agg(F.count(F.lit(1)).alias("m"), element_sums("f", dim).alias("s")).collect()
    return {r["c"]: (r["m"], np.array(r["s"], dtype=float)) for r in rows}


def update(state: list[tuple[int, float, list[float]]], stats: dict[int, tuple[int, np.ndarray]], decay: float,
           seed: int = 0) -> list[tuple[int, float, list[float]]]:
    """Apply one decayed update and the dying-cluster split; returns the new state."""
    weights = np.array([w for _, w, _ in state], dtype=float) * decay
    centres = np.array([c for _, _, c in state], dtype=float)
    for j in range(len(state)):
        if j in stats and stats[j][0] > 0:
            m, s = stats[j]
            new_w = weights[j] + m
            centres[j] = (weights[j] * centres[j] + s) / max(new_w, 1e-16)
            weights[j] = new_w
    heavy, light = int(np.argmax(weights)), int(np.argmin(weights))
    if weights[light] < DYING * weights[heavy]:
        shared = (weights[heavy] + weights[light]) / 2.0
        rng = np.random.default_rng(seed)
        noise = rng.standard_normal(centres.shape[1]) * 1e-14 * max(float(np.abs(centres[heavy]).max()), 1.0)
        base = centres[heavy].copy()
        centres[heavy], centres[light] = base + noise, base - noise
        weights[heavy] = weights[light] = shared
    return [(j, float(weights[j]), [float(x) for x in centres[j]]) for j in range(len(state))]


def train_batch(points: DataFrame, state_root: str, batch_id: int, k: int = 3, decay: float = 0.6, seed: int = 3,
                features_col: str = "features") -> list[tuple[int, float, list[float]]]:
    """Read state N-1, fold in this batch's points, write and return state N."""
    spark = points.sparkSession
    first = points.select(F.size(features_col)).limit(1).collect()
    dim = first[0][0] if first else None
    if dim is None:
        earlier = read_batches(spark, state_root, before=batch_id)
        if earlier is None:
            return []
        state = load_state(spark, state_root, batch_id, k, 1, seed)
    else:
        state = load_state(spark, state_root, batch_id, k, dim, seed)
        state = update(state, batch_statistics(points, [c for _, _, c in state], features_col), decay, seed + batch_id)
    write_batch(spark.createDataFrame(state, STATE_SCHEMA).coalesce(1), state_root, batch_id)
    return state
