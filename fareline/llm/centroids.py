"""Clusters vectors around centroids, with exact integer distances.

Vectors and centroids are turned by a Walsh-Hadamard transform, which only adds and subtracts
and keeps distances but for a fixed factor. The first coefficients hold the coarse shape of a
vector. Their differences alone bound a distance from below, so most centroids drop out before
the fine coefficients are looked at. Only strictly farther ones drop out, so ties stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources import written

#: After so many coefficients, centroids that are too far drop out.
STEPS = 4, 16
#: Largest integer component: with it, no distance between 64 coefficients leaves 64 bits.
LARGEST = 1 << 24
#: Vectors compared with all centroids at a time.
BLOCK = 8192


def _butterfly(values: np.ndarray) -> np.ndarray:
    n, width = values.shape
    step = 1
    while step < width:
        a, b = np.moveaxis(values.reshape(n, width // (2 * step), 2, step), 2, 0)
        values = np.stack([a + b, a - b], 2).reshape(n, width)
        step *= 2
    return values


@cache
def _coarse_first(width: int) -> np.ndarray:
    """Order of the coefficients by how often their pattern of signs changes."""
    patterns = _butterfly(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(1))


def transform(values: np.ndarray) -> np.ndarray:
    """Coefficients of integer vectors, coarse to fine. The width must be a power of two.

    Squared distances between the results are `width` times those between the vectors.
    """
    return _butterfly(values)[:, _coarse_first(values.shape[1])]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The vectors that `transform` made the coefficients of."""
    width = coefficients.shape[1]
    values = np.empty_like(coefficients)
    values[:, _coarse_first(width)] = coefficients
    return _butterfly(values) // width


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For transformed vectors, the nearest centroid (of equal ones the first) and its squared distance."""
    n, width = vectors.shape
    sums = np.zeros((n, len(centroids)), np.int64)
    left = np.ones(sums.shape, bool)
    every = np.arange(n)

    def add(rows: np.ndarray, columns: np.ndarray, first: int, end: int) -> None:
        away = vectors[rows, first:end] - centroids[columns, first:end]
        sums[rows, columns] += np.einsum("ij,ij->i", away, away)

    done = 0
    for end in (*(s for s in STEPS if s < width), width):
        add(*np.nonzero(left), done, end)
        done = end
        if end < width:
            # The whole distance to the centroid that looks nearest so far is the one to beat.
            guess = np.where(left, sums, np.iinfo(np.int64).max).argmin(1)
            away = vectors[:, end:] - centroids[guess, end:]
            left &= sums <= (sums[every, guess] + np.einsum("ij,ij->i", away, away))[:, None]
    best = np.where(left, sums, np.iinfo(np.int64).max).argmin(1)
    return best, sums[every, best] // width


def _coefficients(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[pa.RecordBatch]:
    width = 1 << (dimensions - 1).bit_length()
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch.column("embedding")), dimensions))
        values = batch.column("embedding").flatten().fill_null(float("nan")).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        values = np.floor(values * scale)
        usable = (np.abs(values) <= LARGEST).all(1)
        whole = np.zeros((usable.sum(), width), np.int64)
        whole[:, :dimensions] = values[usable]
        rows = transform(whole).astype("<i4")
        ids = batch.column("vec_id").filter(pa.array(usable))
        yield pa.RecordBatch.from_arrays([ids, pa.array([row.tobytes() for row in rows], pa.binary())], ["vec_id", "coefficients"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            data = b"".join(part.column("coefficients").to_pylist())
            yield part.column("vec_id"), np.frombuffer(data, "<i4").reshape(-1, width).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors nearest to each centroid, one row per centroid and task."""
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for _, vectors in _blocks(batches, centroids.shape[1]):
        best, _ = nearest(vectors, centroids)
        counts += np.bincount(best, minlength=len(centroids))
        for cluster in np.unique(best):
            sums[cluster] += vectors[best == cluster].sum(0)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict(
        {"cluster": pa.array(some, pa.int32()), "n": counts[some], "sums": pa.array(sums[some].tolist(), pa.list_(pa.int64()))}
    )


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _blocks(batches, centroids.shape[1]):
        best, distance = nearest(vectors, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: str = "1:"
) -> tuple[DataFrame, DataFrame]:
    """The clusters of `vectors` (vec_id, embedding): members and centroids.

    Members are (vec_id, cluster, distance): the nearest centroid, of equally near ones that with
    the smallest number, and the squared distance to it. Centroids are (cluster, n, inertia,
    centroid): number of members, their summed distance, and the integer components.

    Each component x counts as the integer floor(scale * x). The first centroids are the k vectors
    whose vec_id has the smallest SHA-256 behind `seed`; each round moves every centroid with
    members to their floored mean. Vectors that are null, have another length or hold a null, a
    non-finite component or one beyond 2**24 after scaling take no part. Fewer than k vectors make
    fewer clusters; none make none. Repeated rows count each; other columns are ignored.
    """
    spark = vectors.sparkSession
    wanted = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    table = wanted.mapInArrow(partial(_coefficients, dimensions=dimensions, scale=scale), "vec_id long, coefficients binary")
    table = written(table, "coefficients")
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = table.orderBy(order, "coefficients").limit(k).collect()
    width = 1 << (dimensions - 1).bit_length()
    components = restore(np.array([np.frombuffer(row.coefficients, "<i4") for row in first], np.int64).reshape(-1, width))
    schema = "vec_id long, cluster int, distance long"
    members = spark.createDataFrame([], schema)
    if len(components):
        for _ in range(rounds):
            sums = table.mapInArrow(partial(_sums, centroids=transform(components)), "cluster int, n long, sums array<long>")
            total = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
            for row in total.collect():
                components[row.cluster] = restore(np.array([row.sums], np.int64))[0] // row.n
        members = written(table.mapInArrow(partial(_assign, centroids=transform(components)), schema), "clusters")
    found = [(i, row[:dimensions].tolist()) for i, row in enumerate(components)]
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia"))
    centroids = spark.createDataFrame(found, "cluster int, centroid array<long>").join(sizes, "cluster", "left")
    return members, centroids.select("cluster", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid")
