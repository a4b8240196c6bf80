"""Whitening of embeddings: components of equal variance and without correlation, from one covariance matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm.columns import settled
from lineops.llm.spectral import eigen

#: Entries become whole numbers: this many steps a unit, moved by this much.
STEPS, MOVED = 64, 1_000_000
COMPONENTS = 16
#: Entries are held between plus and minus this many steps.
FARTHEST = 2.0 ** 52


@dataclass
class Whitening:
    """What every task needs to whiten vectors: the size of the fit list and its sums, and the components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The means of the fit list as whole numbers and what is left of them."""
        whole = [s // self.n for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])


def on_grid(embedding: str = "embedding") -> Column:
    """The vector in whole steps, or null if it or one of its entries is null or not finite."""
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(FARTHEST)), F.lit(-FARTHEST))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(steps(c)).cast("long") + MOVED))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def covariance(vectors: DataFrame, dims: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of ``centred`` rows of ``vectors(x)``, divisor their number.

    Each task sends one matrix of sums, and executors add them up; the driver gets a single one.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            for first in range(0, len(batch), 4096):
                rows = centred(_matrix(batch.column(0).slice(first, 4096)))
                rows = np.append(rows, np.ones((len(rows), 1)), axis=1)
                total += rows.T @ rows
        row, column = np.divmod(np.arange(total.size), dims + 1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["i", "j", "s"])

    sums = np.zeros((dims + 1, dims + 1))
    for r in vectors.mapInArrow(summed, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        sums[r.i, r.j] = r.s
    n = max(sums[-1, -1], 1)
    return sums[:-1, :-1] / n - np.outer(sums[-1, :-1] / n, sums[-1, :-1] / n)


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The whitening of the different vectors ``fit(x)``; None without vectors.

    Sums are exact, and rows are centred by whole numbers before they are multiplied, so the covariance does
    not depend on the order of the rows. Components without variance are left out.
    """
    entries = fit.select(F.posexplode("x").alias("i", "c"))
    sums = entries.groupBy("i").agg(F.count("*").alias("n"), F.sum(F.shiftright("c", 26)).alias("upper"),
                                    F.sum(F.col("c").bitwiseAND(F.lit((1 << 26) - 1))).alias("lower")).orderBy("i").collect()
    if not sums:
        return None
    found = Whitening(sums[0].n, [(r.upper << 26) + r.lower for r in sums], np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0))
    whole, rest = found.centre()
    matrix = covariance(fit, len(sums), lambda x: (x - whole).astype(float))
    values, vectors = eigen(matrix)
    kept = np.flatnonzero(values > len(sums) * np.finfo(float).eps * max(values[0], 0))[:most]
    found.values, found.vectors, found.explained = values[kept], vectors[:, kept], values[kept] / max(np.trace(matrix), 1e-300)
    return found


def _whitened(fit: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    whole, rest = fit.centre()
    scaled = fit.vectors / np.sqrt(fit.values)
    return lambda x: ((x - whole) - rest) @ scaled


def deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sums) ** 2`` for each row, exact; None where it exceeds 64 bits."""
    whole, _ = fit.centre()
    rest = [s - int(w) * fit.n for s, w in zip(fit.sums, whole)]
    near = x - whole
    farthest = fit.n * (int(np.abs(near).max(initial=0)) + 1)
    kind = np.int64 if farthest ** 2 * max(1, x.shape[1]) < 1 << 63 else object
    total = ((near.astype(kind) * fit.n - np.array(rest, kind)) ** 2).sum(axis=1)
    return [d if d < 1 << 63 else None for d in total.tolist()]


def whiten(vectors: DataFrame, fit: Whitening, identity_error: float) -> DataFrame:
    """One row per vector of ``vectors(vec_id, x)`` and component, numbered from 1."""
    project, k = _whitened(fit), len(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 4096):
                part = batch.slice(first, 4096)
                x = _matrix(part.column(1))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), fit.n)), pa.array(deviations(x, fit), pa.int64()).take(pa.array(each)),
                     pa.array(project(x).ravel()), pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(each), identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """The whitened components of every vector that has only finite entries.

    Entries are rounded down to steps of 1/64. The whitening is fitted on the different vectors, so that copies do
    not weigh more. It is measured on the same list: ``identity_error`` is the largest entry in which the covariance
    of what it returns differs from the identity. Vectors must have one length; those of a length other than the
    most frequent one (of several, the longest) return no rows, as do tables whose vectors are all equal. The
    driver holds matrices of the vectors' length squared, never vectors.
    """
    vectors = embeddings.select("vec_id", on_grid().alias("x")).where("x IS NOT NULL")
    fit = settled(vectors.select("x").distinct())
    length = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = length.dims if length else 0
    fit = fit.where(F.size("x") == dims)
    found = fit_whitening(fit, most) or Whitening(1, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    error = 0.0
    if len(found.values):
        error = float(np.abs(covariance(fit, len(found.values), _whitened(found)) - np.eye(len(found.values))).max())
    return whiten(vectors.where((F.size("x") == dims) & F.lit(len(found.values) > 0)), found, error)


def document_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whitened_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
