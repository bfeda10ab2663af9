"""Whitened embeddings from an exact spectrum of their covariance.

Entries are put on a grid of 1/64, which makes the scatter matrix an integer one: its sums are exact in any order, so
every run finds the same components. Tasks add up their own rows and Spark adds the tasks; only one width x width matrix
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_spectrum import largest_eigenpairs
from tessera.llm.store import saved

GRID = 64
# Partial sums travel in three parts of 40 bits and the rest.
_PART = 40
_ROWS = 4_096


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the number of fitted rows, their grid sums, and the components as rows."""

    n: int
    sums: list[int]
    values: list[float]  # eigenvalues of n * n * covariance on the grid
    vectors: np.ndarray
    trace: int

    @property
    def explained(self) -> list[float]:
        return [value / self.trace for value in self.values]


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and holds only numbers that have a place on the grid."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float(1 << 56))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, fits))


def _grids(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every width among some rows: their positions and grid entries, one row each."""
    for at in range(0, batch.num_rows, _ROWS):
        lists = batch.column(column).slice(at, _ROWS)
        lengths = np.diff(lists.offsets.to_numpy())
        flat = np.floor(GRID * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
        for width in np.unique(lengths):
            rows = np.flatnonzero(lengths == width)
            yield at + rows, flat[np.repeat(lengths == width, lengths)].reshape(len(rows), width)


def _products(x: np.ndarray) -> np.ndarray:
    """x.T @ x as Python integers."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < 1 << 53:  # floating point adds these without rounding
        real = x.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def _scatter(vectors: DataFrame, column: str) -> DataFrame:
    """(width, cell, a, b, c): sums over the rows of each width, as a + b * 2**40 + c * 2**80.

    Cell -1 counts the rows, cells below ``width`` add up entries, the others products of two entries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for rows, x in _grids(batch, column):
                mine = totals.setdefault(x.shape[1], [0, 0, 0])
                for i, part in enumerate((len(rows), x.sum(0, dtype=object), _products(x))):
                    mine[i] = mine[i] + part
        for width, (n, sums, products) in totals.items():
            cells = np.concatenate([[n], sums, products[np.triu_indices(width)]]).astype(object)
            low = (1 << _PART) - 1
            parts = [(cells & low), (cells >> _PART) & low, cells >> 2 * _PART]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), width, np.int32)), pa.array(np.arange(-1, len(cells) - 1)),
                 *(pa.array(part.astype(np.int64)) for part in parts)], ["width", "cell", "a", "b", "c"])

    partial = vectors.select(column).mapInArrow(run, "width int, cell long, a long, b long, c long")
    return partial.groupBy("width", "cell").agg(*(F.sum(part).alias(part) for part in "abc"))


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 32) -> Whitening | None:
    """The ``most`` largest principal components of all usable vectors.

    Vectors that are null or hold null, non-finite or huge entries (2**56 and more) are left out, and so are those of
    another width than most have (of equally frequent widths, the larger counts). Repeated rows count each time.
    Directions in which the vectors do not differ have no component. Without a vector there is no model: None.
    """
    cells = saved(_scatter(usable(vectors, column), column), "scatter")
    common = cells.where("cell = -1").orderBy(F.desc("a"), F.desc("width")).first()
    if common is None:
        return None
    width = common["width"]
    rows = cells.where(F.col("width") == width).collect()
    sums = np.zeros(len(rows), object)
    for r in rows:
        sums[r["cell"] + 1] = r["a"] + (r["b"] << _PART) + (r["c"] << 2 * _PART)
    n, total, upper = int(sums[0]), sums[1:width + 1], sums[width + 1:]
    scatter = np.zeros((width, width), object)
    scatter[np.triu_indices(width)] = upper
    scatter.T[np.triu_indices(width)] = upper
    scatter = scatter * n - np.outer(total, total)
    values, directions = largest_eigenpairs(vectors.sparkSession, scatter, most)
    return Whitening(n, total.tolist(), values, directions, int(np.trace(scatter)) if width else 0)


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) for the vectors that :func:`fit_whitening` uses.

    whitened has one number per component. deviation is the squared distance from the mean on the grid, times n * n:
    exact, and null where it exceeds 64 bits. Other columns are ignored.
    """
    n, sums, scale = model.n, np.array(model.sums, object), model.vectors.T / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _grids(batch, column):
                if x.shape[1] != len(sums):
                    continue
                most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
                kind = np.int64 if most * most * len(sums) < 1 << 63 else object
                apart = x.astype(kind) * n - sums.astype(kind)
                squares = [s if s < 1 << 63 else None for s in (apart * apart).sum(1).tolist()] if len(sums) else [0] * len(rows)
                white = apart.astype(np.float64) @ scale
                ends = np.arange(0, white.size + 1, max(white.shape[1], 1), dtype=np.int32) if white.size else np.zeros(len(rows) + 1, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(rows)), pa.array(squares, pa.int64()), pa.ListArray.from_arrays(ends, white.ravel())],
                    [key, "deviation", "whitened"])

    kept = usable(vectors, column).select(F.col(key).cast("long").alias(key), column)
    return kept.mapInArrow(run, f"{key} long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` (centred vectors) minus the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            rows = batch.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            products, sums = products + rows.T @ rows, sums + rows.sum(0)
        i, j = (x.ravel() for x in np.indices((width + 1, width)))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(np.concatenate([products, [sums]]).ravel())], ["i", "j", "total"])

    if not width:
        return 0.0
    cells = whitened.select("whitened").mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros((width + 1, width))
    for r in cells:
        totals[r["i"], r["j"]] = r["total"] / n
    return float(np.abs(totals[:-1] - np.outer(totals[-1], totals[-1]) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings along up to 32 whitened components, one row per vector and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = whiten(vectors, model)
    error = identity_error(white, model.n, len(model.values))
    shares = F.array(*map(F.lit, model.explained)) if model.values else F.array().cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))
