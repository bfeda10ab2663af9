"""Idempotent per-batch sinks for ``foreachBatch``.

Each micro-batch writes its rows to ``<root>/batch_id=<N>``, replacing that
folder, so a batch replayed after a failure rewrites the same result instead
of adding a second copy. Rows whose key an earlier batch already wrote are
dropped with an anti-join on the key (restricted to the key blocks the batch
touches, so files sorted by key are pruned by their min/max statistics); no
unbounded streaming state is kept.
"""

from __future__ import annotations

import json
import urllib.request
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, sort_key: str | None = None) -> None:
    """Replace the batch's folder with ``df``."""
    if sort_key:
        df = df.sortWithinPartitions(sort_key)
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def keep_batch(df: DataFrame, root: str, batch_id: int, sort_key: str | None = None) -> DataFrame:
    """Replace the batch's folder with ``df`` and read it back, so that later steps do not compute ``df`` again."""
    write_batch(df, root, batch_id, sort_key)
    return df.sparkSession.read.schema(df.schema).parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All batch folders under ``root`` (optionally only those before a batch id), or None."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as exc:
        # Only a stream without batches yet has no history; any other failure must not look like one.
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return df if before is None else df.where(F.col("batch_id") < before)


# Integer keys are grouped in blocks of 2**BLOCK_BITS consecutive values when
# earlier batches are searched; at most MAX_KEY_RANGES merged block ranges are
# pushed to the Parquet scan, beyond that the batch's [min, max] is used.
BLOCK_BITS = 16
MAX_KEY_RANGES = 256


def _key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]] | None:
    """Merged ``[lo, hi]`` ranges of the key blocks the batch touches, or None if too many."""
    blocks = F.shiftright(F.col(key), BLOCK_BITS)
    rows = batch.select(blocks.alias("b")).where(F.col("b").isNotNull()).distinct() \
        .limit(4 * MAX_KEY_RANGES + 1).collect()
    if len(rows) > 4 * MAX_KEY_RANGES:
        return None
    ranges: list[list[int]] = []
    for b in sorted(r["b"] for r in rows):
        if ranges and b == ranges[-1][1] + 1:
            ranges[-1][1] = b
        else:
            ranges.append([b, b])
    if len(ranges) > MAX_KEY_RANGES:
        return None
    return [(lo << BLOCK_BITS, ((hi + 1) << BLOCK_BITS) - 1) for lo, hi in ranges]


def unseen(batch: DataFrame, root: str, key: str, batch_id: int, source: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` whose integer ``key`` no earlier batch wrote under ``root``.

    Earlier output is read only where it can hold one of the batch's keys:
    the blocks of keys the batch touches become range predicates that the
    Parquet scan checks against file and row-group statistics (files are
    written sorted by key). A late replay of an old key therefore reads the
    old block it falls in, not every batch in between. With very scattered
    keys the batch's [min, max] range is used instead; either way the
    anti-join gives the same rows. ``source``, a table that holds at least the
    batch's keys, is searched for them instead of a ``batch`` that is costly to compute.
    """
    earlier = read_batches(batch.sparkSession, root, before=batch_id)
    if earlier is None:
        return batch
    source = batch if source is None else source
    ranges = _key_ranges(source, key)
    if ranges is None:
        bounds = source.agg(F.min(key), F.max(key)).first()
        ranges = [(bounds[0], bounds[1])]
    if not ranges or ranges[0][0] is None:
        return batch
    cond = reduce(lambda a, b: a | b, [F.col(key).between(lo, hi) for lo, hi in ranges])
    seen = earlier.where(cond).select(key)
    return batch.join(seen, key, "left_anti")


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's row from its latest batch: the view an overwrite-by-key index holds."""
    w = Window.partitionBy(key).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def bulk_index_lines(docs: DataFrame, index: str, id_col: str = "doc_id", doc_col: str = "document") -> DataFrame:
    """Bulk-API NDJSON: an ``index`` action line keyed by the id, then the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


def write_bulk_files(docs: DataFrame, root: str, batch_id: int, index: str) -> None:
    """Write a batch's bulk requests as text files (the fallback when no index is reachable)."""
    bulk_index_lines(docs, index).write.mode("overwrite").text(batch_folder(root, batch_id))


def post_bulk(docs: DataFrame, url: str, index: str, chunk: int = 500) -> None:
    """Send documents to a search index's ``_bulk`` endpoint from the executors.

    Each partition posts its own requests; keyed ``index`` actions make a
    replay overwrite the same documents.
    """
    endpoint = url.rstrip("/") + "/_bulk"

    def send(rows):
        buf = []
        for r in rows:
            buf.append(json.dumps({"index": {"_index": index, "_id": r["doc_id"]}}))
            buf.append(r["document"])
            if len(buf) >= 2 * chunk:
                _post(endpoint, buf)
                buf = []
        if buf:
            _post(endpoint, buf)

    docs.select("doc_id", "document").foreachPartition(send)


def _post(endpoint: str, lines: list[str], attempts: int = 3) -> None:
    """Send action and document lines; items the index refuses are sent again, then raise."""
    for _ in range(attempts):
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(endpoint, data=body, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=60) as resp:
            items = json.loads(resp.read()).get("items", [])
        failed = [i for i, item in enumerate(items) if any("error" in result for result in item.values())]
        if not failed:
            return
        lines = [line for i in failed for line in lines[2 * i:2 * i + 2]]
    raise RuntimeError(f"{len(failed)} documents were refused by the index")
