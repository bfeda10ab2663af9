"""Near-duplicate vectors through navigable small-world graphs.

Every label's vectors are dealt into bounded shards, each shard gets a layered graph,
and every vector searches every shard of its label. A beam that misses neighbours in
an audit against brute force is widened until the audit passes. Found links are
verified in double precision and joined into components; inside the components, links
are then counted exactly, block by block, without listing the pairs.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.store import saved

SHARD_ROWS = 4096
DEGREE = 12
BEAM = 64
AUDIT_QUERIES = 48
AUDIT_RECALL = 0.97


def unit(rows: pd.Series) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    matrix = np.array(rows.tolist(), dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class SmallWorldGraph:
    """A hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time.

    Vectors are taken in random order and every layer holds the first ones of it, so the upper layers are samples.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 7) -> None:
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self._v = vectors[self.order].astype(np.float32)
        self._degree = degree
        sizes = [len(vectors)]
        while sizes[-1] > 4 * degree:
            sizes.append(max(1, sizes[-1] // degree))
        self._layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._layers.append(self._build(size, beam))

    @classmethod
    def restored(cls, state: dict) -> SmallWorldGraph:
        """The graph that ``vars`` gave as ``state``."""
        graph = cls.__new__(cls)
        vars(graph).update(state)
        return graph

    def _build(self, size: int, beam: int) -> np.ndarray:
        """The links of the layer over the first ``size`` vectors; -1 fills short rows."""
        links = np.full((size, 2 * self._degree), -1, np.int32)
        done = 0
        above = len(self._layers[-1]) if self._layers else 0
        while done < size:
            # The vectors of the layer above come first and together, as searches enter through them.
            new = np.arange(done, min(size, done + max(4 * self._degree, done // 5, 0 if done else above)))
            among = self._v[new] @ self._v[new].T
            np.fill_diagonal(among, -np.inf)
            k = min(beam, len(new) - 1)
            near = np.argpartition(-among, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(new), 0), int)
            found, sims = new[near], np.take_along_axis(among, near, 1)
            if done:
                old, old_sims = self._search(self._v[new], [*self._layers, links[:done]], beam)
                found, sims = np.concatenate([found, old], 1), np.concatenate([sims, old_sims], 1)
            chosen = self._spread(found, sims, self._degree)
            links[new, :self._degree] = chosen
            self._link_back(links, np.repeat(new, self._degree), chosen.ravel())
            done = new[-1] + 1
        return links

    def _spread(self, found: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates up to ``most`` that are closer to the row's vector than to one chosen before.

        Free places take the nearest of the others, so links lead both into a dense group and out of it.
        """
        order = np.argsort(-sims, axis=1, kind="stable")[:, :3 * most + BEAM]
        found, sims = np.take_along_axis(found, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self._v[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        blocked = ~np.isfinite(sims)
        for k in range(found.shape[1]):
            take = ~blocked[:, k] & (taken.sum(1) < most)
            taken[:, k] = take
            blocked |= take[:, None] & (between[:, k] > sims)
        rank = np.where(taken, 2.0, 0.0) + np.where(np.isfinite(sims), sims, -np.inf) / 4
        best = np.argsort(-rank, axis=1, kind="stable")[:, :most]
        out = np.full((len(found), most), -1, np.int32)
        out[:, :best.shape[1]] = np.where(np.isfinite(np.take_along_axis(sims, best, 1)), np.take_along_axis(found, best, 1), -1)
        return out

    def _link_back(self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
        """Let the targets link back to the sources, thinning rows that overflow."""
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
        rows = np.repeat(np.arange(len(nodes)), counts)
        for low in range(0, len(nodes), 512):
            some = slice(low, low + 512)
            width = int(counts[some].max())
            incoming = np.full((len(nodes[some]), width), -1, np.int32)
            inside = (rows >= low) & (rows < low + 512)
            incoming[rows[inside] - low, (np.arange(len(targets)) - np.repeat(first, counts))[inside]] = sources[inside]
            found = np.concatenate([links[nodes[some]], incoming], 1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            sims = np.einsum("nkd,nd->nk", self._v[found], self._v[nodes[some]])
            sims[found < 0] = -np.inf
            links[nodes[some]] = self._spread(found, sims, links.shape[1])

    def _beam(self, queries: np.ndarray, links: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for all queries in step."""
        n = len(queries)
        row = np.arange(n)[:, None]
        seen = np.zeros((n, len(links)), bool)
        stamp = np.zeros((n, len(links)), np.int16)
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -np.inf, np.float32)
        spent = np.ones((n, beam), bool)
        fresh = entries
        while True:
            valid = (fresh >= 0) & ~seen[row, fresh]
            columns = np.broadcast_to(np.arange(fresh.shape[1], dtype=np.int16), fresh.shape)
            stamp[row, fresh] = columns
            valid &= stamp[row, fresh] == columns
            seen[np.broadcast_to(row, fresh.shape)[valid], fresh[valid]] = True
            near = np.einsum("nkd,nd->nk", self._v[fresh], queries)
            near[~valid] = -np.inf
            ids, sims = np.concatenate([ids, fresh], 1), np.concatenate([sims, near], 1)
            spent = np.concatenate([spent, ~valid], 1)
            top = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
            ids, sims, spent = (np.take_along_axis(x, top, 1) for x in (ids, sims, spent))
            waiting = np.where(spent, -np.inf, sims)
            width = min(4, beam)
            pick = np.argpartition(-waiting, width - 1, axis=1)[:, :width]
            live = np.isfinite(np.take_along_axis(waiting, pick, 1))
            if not live.any():
                return ids, sims
            np.put_along_axis(spent, pick, True, 1)
            fresh = np.where(live[:, :, None], links[np.where(live, np.take_along_axis(ids, pick, 1), 0)], -1).reshape(n, -1)

    def _search(self, queries: np.ndarray, layers: list[np.ndarray], beam: int) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for low in range(0, len(queries), 512):
            some = queries[low:low + 512].astype(np.float32)
            entries = np.zeros((len(some), 1), np.int64)
            for depth, links in enumerate(layers):
                wide = beam if depth == len(layers) - 1 else 4
                ids, sims = self._beam(some, links, entries, min(wide, max(1, len(links))))
                entries = ids
            found.append((np.pad(ids, ((0, 0), (0, beam - ids.shape[1])), constant_values=-1),
                          np.pad(sims, ((0, 0), (0, beam - sims.shape[1])), constant_values=-np.inf)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each query the positions of up to ``beam`` near vectors, -1 where there are fewer."""
        ids, _ = self._search(queries, self._layers, beam)
        return np.where(ids >= 0, self.order[ids], -1)


def audited_search(graph: SmallWorldGraph, vectors: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """Search results of a beam wide enough for the audit, and that beam.

    The audit takes evenly spread queries and wants their four nearest vectors and, as far as the beam can hold
    them, all at the threshold; a beam as wide as the shard is exact.
    """
    probes = np.unique(np.linspace(0, len(queries) - 1, AUDIT_QUERIES).astype(int))
    exact = queries[probes] @ vectors.T
    beam = min(BEAM, len(vectors))
    while beam < len(vectors):
        found = graph.search(queries[probes], beam)
        hits = total = 0
        for ids, sims in zip(found, exact):
            wanted = np.argsort(-sims)[:max(4, min(int((sims >= threshold).sum()), beam // 2))]
            hits, total = hits + len(np.intersect1d(wanted, ids)), total + len(wanted)
        if hits >= AUDIT_RECALL * total:
            return graph.search(queries, beam), beam
        beam = min(2 * beam, len(vectors))
    return np.broadcast_to(np.arange(len(vectors)), (len(queries), len(vectors))), beam


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the links (a, b) suffice to join all they join."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = root[x]
        return x

    keep = np.zeros(len(a), bool)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            keep[k] = True
    return keep


def _shard_pairs(rows: DataFrame, mine: str, other: str, up: bool) -> DataFrame:
    """Rows repeated for every shard they meet: those from their own on (``up``), or those up to it."""
    span = F.sequence(F.col("shard"), F.col("shards") - 1) if up else F.sequence(F.lit(0).cast("long"), F.col("shard"))
    return rows.withColumn(other, F.explode(span)).withColumnRenamed("shard", mine)


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding, label, ...)``.

    Vectors of one label are linked at a cosine of at least ``threshold``. n_links counts the other rows linked
    directly, component_id is the smallest vec_id reachable, ``kept`` marks the row with that id. A null label, and a
    vector that is null, empty, zero or holds a null, NaN or infinite value, links with nothing; so does a row with
    a null vec_id, which is kept. Vectors of different widths never link. Rows repeating a vec_id count as rows and
    share their component. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keys = ["label", "width", "h1", "h2"]
    usable = (rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound)
              .withColumns({"width": F.size("embedding"), "h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), "embedding")}))
    classes = usable.groupBy(*keys).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("v"))
    shards = F.ceil(F.count("*") / shard_rows)
    classes = saved(classes, "vector-classes")
    groups = classes.groupBy("label", "width").agg(shards.alias("shards"))
    dealt = saved(classes.join(groups, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards")), "vector-shards")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        matrix = unit(frame["v"])
        blob = pickle.dumps((frame["id"].to_numpy(), matrix, vars(SmallWorldGraph(matrix))))
        return frame[["label", "width", "shard", "shards"]].head(1).assign(graph=[blob])

    graphs = saved(dealt.groupBy("label", "width", "shard").applyInPandas(
        build, f"label {dealt.schema['label'].dataType.simpleString()}, width int, shard long, shards long, graph binary"), "vector-graphs")

    def search(queries: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(graph):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids, matrix, state = pickle.loads(graph["graph"].iloc[0])
        index = SmallWorldGraph.restored(state)
        mine, wanted = queries["id"].to_numpy(), unit(queries["v"])
        found, _ = audited_search(index, matrix, wanted, threshold)
        parts = []
        for low in range(0, len(mine), 256):
            near = found[low:low + 256]
            cosine = np.einsum("nkd,nd->nk", matrix[near], wanted[low:low + 256]) if near.shape[1] < len(ids) else wanted[low:low + 256] @ matrix.T
            q, k = np.nonzero((cosine >= threshold) & (near >= 0))
            parts.append((mine[low + q], ids[near[q, k]]))
        a, b = (np.concatenate(x) for x in zip(*parts))
        keep = _spanning(a, b)
        return pd.DataFrame({"a": a[keep], "b": b[keep]})

    pair = ["label", "width", "i", "j"]
    links = saved(_shard_pairs(dealt.select("label", "width", "shard", "shards", "id", "v"), "i", "j", True).groupBy(*pair)
                  .cogroup(_shard_pairs(graphs, "j", "i", False).groupBy(*pair)).applyInPandas(search, "a long, b long"), "vector-links")
    components = saved(connected_components(links), "vector-components")

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        ids, sums = [], []
        if len(left) and len(right):
            same = left["i"].iloc[0] == left["j"].iloc[0]
            others = dict(list(right.groupby("component")))
            for component, mine in left.groupby("component"):
                if (other := others.get(component)) is None:
                    continue
                near = unit(mine["v"]) @ unit(other["v"]).T >= threshold
                ids.append(mine["id"].to_numpy())
                sums.append(near @ other["copies"].to_numpy() - (mine["copies"].to_numpy() if same else 0))
                if not same:
                    ids.append(other["id"].to_numpy())
                    sums.append(near.T @ mine["copies"].to_numpy())
        return pd.DataFrame({"id": np.concatenate(ids) if ids else [], "n": np.concatenate(sums) if sums else []}, dtype="int64")

    # Both sides are the same table; new names keep their columns apart.
    members = dealt.join(components, F.col("id") == F.col("node")).select("label", "width", "shard", "shards", "id", "v", "copies", "component")
    counts = (_shard_pairs(members, "i", "j", True).groupBy(*pair).cogroup(_shard_pairs(members.toDF(*members.columns), "j", "i", False).groupBy(*pair))
              .applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    judged = (classes.join(components, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
              .select(*keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = usable.select("vec_id", *keys).join(judged, keys).select("vec_id", "n_links", "component_id")
    rest = rows.where(~F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound, F.lit(False)))
    return (linked.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
