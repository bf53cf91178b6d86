"""Exact nearest neighbours by way of balanced posting lists.

A bounded sample is halved again and again into equally large parts, whose means, moved a few
times to the middle of what is nearest to them, are the centroids; so dense regions get more
lists, and no list is much longer than another. Each vector joins the list of its nearest
centroid. A graph over the centroids, small enough for every task, leads a query to its nearest
lists, and what they hold tells how far its neighbours can be at most. The query is then compared
with every list that can hold something as near, by the distance of the list's centroid and the
list's radius. So no neighbour is missed, whatever the vectors are like; vectors in groups need
few lists, evenly spread ones most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources import written

#: The index is fitted on at most so many vectors: those with the smallest hashes of their ids.
SAMPLE = 50_000
#: Vectors per list, as far as the sample allows, and sampled vectors that a centroid needs.
LIST_SIZE, LEAST_SAMPLED = 100, 12
#: Lists that a query reads to learn how far its neighbours can be.
FIRST_LISTS = 8
#: Neighbours of a centroid in the graph.
GRAPH_LINKS = 24
#: Vectors and queries that one task compares at a time, and the blocks that fewer vectors make.
BLOCK_VECTORS, BLOCK_QUERIES, LEAST_BLOCKS = 100_000, 100_000, 48


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of a and b."""
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)[None, :]
    return np.maximum(squares - 2 * (a @ b.T), 0)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, and for each the nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> CentroidGraph:
        parts = [np.arange(len(sample))]
        while len(parts) < lists:
            halves = []
            for part in parts:
                points = sample[part]
                spread = points - points.mean(0)
                # The direction of greatest spread, by a few steps of power iteration.
                direction = spread[np.argmax(np.einsum("ij,ij->i", spread, spread))]
                for _ in range(5):
                    direction = spread.T @ (spread @ direction)
                    direction /= np.linalg.norm(direction) or 1
                order = part[np.argsort(spread @ direction, kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            parts = [part for part in halves if len(part)]
        centroids = np.array([sample[part].mean(0) for part in parts])
        for _ in range(6):
            nearest = np.concatenate([_distances(x, centroids).argmin(1) for x in np.array_split(sample, -(-len(sample) // 5000))])
            for i, part in enumerate(np.split(np.argsort(nearest, kind="stable"), np.cumsum(np.bincount(nearest, minlength=len(parts)))[:-1])):
                if len(part):
                    centroids[i] = sample[part].mean(0)
        apart = _distances(centroids, centroids)
        np.fill_diagonal(apart, np.inf)
        near = np.argsort(apart, axis=1, kind="stable")[:, :GRAPH_LINKS]
        # A few far links keep the graph in one piece.
        far = (np.arange(len(parts))[:, None] + (1 << np.arange(len(parts).bit_length()))) % len(parts)
        return CentroidGraph(centroids, np.concatenate([near, far], axis=1))

    def list_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list that each vector joins, and the distance from its centroid. All centroids
        are compared, so that none is misplaced."""
        nearest = _distances(points, self.centroids).argmin(1)
        return nearest, np.sqrt(((points - self.centroids[nearest]) ** 2).sum(1))

    def near_lists(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, centroid) for the lists that queries read first.

        All queries walk the graph together: each looks at the neighbours of the best centroid
        it has not yet followed, until that is farther than the lists it has found.
        """
        n, rows = len(self.centroids), np.arange(len(points))
        seen = np.full((len(points), n), np.inf)
        open_ = np.full((len(points), n), np.inf)
        squares, norms = np.einsum("ij,ij->i", self.centroids, self.centroids), np.einsum("ij,ij->i", points, points)
        start = np.linspace(0, n - 1, min(n, 16)).astype(int)
        seen[:, start] = open_[:, start] = _distances(points, self.centroids[start])
        active, last = rows, min(n, FIRST_LISTS) - 1
        while True:
            best = open_[active].argmin(1)
            going = open_[active, best] < np.inf
            going &= open_[active, best] <= np.partition(seen[active], last, axis=1)[:, last]
            active, best = active[going], best[going]
            if not len(active):
                found = np.argpartition(seen, last, axis=1)[:, : last + 1]
                point = np.repeat(rows, last + 1)
                known = np.isfinite(seen[point, found.ravel()])
                return point[known], found.ravel()[known]
            open_[active, best] = np.inf
            links = self.links[best]
            new = np.isinf(seen[active[:, None], links])
            at, link = np.broadcast_to(active[:, None], links.shape)[new], links[new]
            d = np.maximum(norms[at] + squares[link] - 2 * np.einsum("ij,ij->i", points[at], self.centroids[link]), 0)
            seen[at, link] = open_[at, link] = d


@dataclass(frozen=True)
class Blocks:
    """Which blocks of vectors the lists lie in: from `first` to `last`, and the lists' radii."""

    graph: CentroidGraph
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray

    def in_reach(self, points: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, block) for the blocks that can hold a vector within a point's bar."""
        apart = np.sqrt(_distances(points, self.graph.centroids))
        # Products round, by far less than a millionth of the vectors' own lengths.
        slack = 1e-6 * (np.linalg.norm(points, axis=1)[:, None] + np.linalg.norm(self.graph.centroids, axis=1)[None, :])
        reached = apart <= bars[:, None] + self.radius[None, :] + slack
        block = np.arange(self.last.max() + 1)
        holds = (self.first[:, None] <= block) & (block <= self.last[:, None])
        return np.nonzero(reached.astype(np.float32) @ holds.astype(np.float32))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _with_columns(columns_of: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                new = columns_of(part)
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], [*part.schema.names, *new])

    return extend


def _grouped(row: np.ndarray, value: np.ndarray, rows: int) -> pa.Array:
    """A list of values for each row; `row` ascends."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(value.astype(np.int32)))


def _first_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The rows without those that cannot be among any query's k nearest: of equal vectors,
    only the k + 1 smallest ids can, one of which may be the query's own."""
    key = (vectors * np.cos(np.arange(vectors.shape[1]))).sum(1)
    order = np.lexsort((ids, key))
    at = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    same = np.zeros(len(order), bool)
    for part in np.array_split(at, -(-len(at) // 10_000) or 1):
        same[part + 1] = (vectors[order[part + 1]] == vectors[order[part]]).all(1)
    new_id = ~same
    new_id[1:] |= ids[order[1:]] != ids[order[:-1]]
    count = np.cumsum(new_id)
    before = np.maximum.accumulate(np.where(same, 0, count - 1))
    return np.sort(order[new_id & (count - before <= k + 1)])


def _within(asked: np.ndarray, bars: np.ndarray, stored: np.ndarray, need: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, vector, distance) for at least the `need` nearest vectors of each query, as far as
    they lie within its bar. Products in single precision leave out what is surely farther."""

    def exact(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        parts = zip(*(np.array_split(x, -(-len(row) // 50_000) or 1) for x in (row, column)), strict=True)
        return np.concatenate([np.sqrt(((asked[r] - stored[c]) ** 2).sum(1)) for r, c in parts])

    centre = stored.mean(0)
    a, b = asked - centre, stored - centre
    kind = np.float32 if max(np.abs(a).max(), np.abs(b).max()) < 1e15 else np.float64
    sure = 1 - 4 * (a.shape[1] + 8) * float(np.finfo(kind).eps)
    a_half, b_half = (sure * np.einsum("ij,ij->i", x, x) / 2 for x in (a, b))
    a, b = np.column_stack([a, np.full(len(a), -1.0)]).astype(kind), np.column_stack([b, b_half]).astype(kind)
    bars = bars * (1 + 1e-12)
    for i in range(0, len(a), 256):
        rows = np.arange(i, min(i + 256, len(a)))
        for j in range(0, len(b), 8192):
            near = a[rows] @ b[j : j + 8192].T
            width = near.shape[1]
            hits = np.flatnonzero(near >= (a_half[rows] - bars[rows] ** 2 / 2).astype(kind)[:, None])
            if len(hits) > 4 * need * len(rows) and width > need:
                # The farthest of any `need` vectors is a bar, too.
                best = np.argpartition(near, width - need, axis=1)[:, width - need :]
                far = exact(np.repeat(rows, need), j + best.ravel()).reshape(-1, need).max(1)
                bars[rows] = np.minimum(bars[rows], far * (1 + 1e-12))
                hits = np.flatnonzero(near >= (a_half[rows] - bars[rows] ** 2 / 2).astype(kind)[:, None])
            row, column = i + hits // width, j + hits % width
            distance = exact(row, column)
            close = distance <= bars[row]
            yield row[close], column[close], distance[close]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def nearest(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k nearest of each query; a vector found twice counts once."""
        order = np.lexsort((score, vec, query))
        query, vec, score = query[order], vec[order], score[order]
        new = np.append(True, (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]))[: len(query)]
        query, vec, score = query[new], vec[new], score[new]
        order = np.lexsort((vec, score, query))
        query, vec, score = query[order], vec[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[keep], vec[keep], score[keep]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(queries) and len(vectors):
            (queries,), (vectors,) = (t.combine_chunks().to_batches() for t in (queries, vectors))
            asked, stored = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
            query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
            ask_list, store_list, bars = queries.column("list").to_numpy(), vectors.column("list").to_numpy(), queries.column("bar").to_numpy()
            ask_order, store_order = np.argsort(ask_list, kind="stable"), np.argsort(store_list, kind="stable")
            found, held = [best], 0
            for key in np.intersect1d(ask_list, store_list):
                q = ask_order[slice(*np.searchsorted(ask_list[ask_order], [key, key + 1]))]
                v = store_order[slice(*np.searchsorted(store_list[store_order], [key, key + 1]))]
                v = v[_first_copies(stored[v], ids[v], k)]
                # So many rows hold k other ids than the query's own, even if ids repeat.
                need = (k + 1) * int(np.unique(ids[v], return_counts=True)[1].max())
                for row, column, score in _within(asked[q], bars[q], stored[v], need):
                    query, vec = query_ids[q[row]], ids[v[column]]
                    other = query != vec
                    found.append((query[other], vec[other], score[other]))
                    held += len(query)
                    if held > 2_000_000:
                        found, held = [nearest(*(np.concatenate(x) for x in zip(*found, strict=True)))], 0
            best = nearest(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return pa.table({"query_id": pa.array(best[0], pa.int64()), "vec_id": pa.array(best[1], pa.int64()), "score": pa.array(best[2], pa.float64())})

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty, zero or hold a null or a
    number that is not finite."""
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where("vec_id is not null and vector is not null")
        .where(finite & F.exists("vector", lambda x: x != 0))
    )


def _nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest among the vectors that share a block and
    a list with the query, if within its bar. Both sides have block, list, vec_id and vector."""
    near = queries.groupBy("block").cogroup(vectors.groupBy("block")).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of `vectors` for each of `queries`.

    Both have vec_id and embedding; vectors of another length than most take no part. `score` is the Euclidean distance in
    double precision; ties go to the smaller vec_id. A vector is never its own neighbour.
    Unusable vectors (see `usable_vectors`) take no part. Of rows that repeat a vec_id only
    the nearest counts; a repeated query is answered once for all its rows.
    """
    stored, asked = usable_vectors(vectors), usable_vectors(queries)
    # One row per vector length, of which there should be one.
    lengths = stored.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = lengths or (0, 0)
    stored, asked = (side.where(F.size("vector") == length) for side in (stored, asked))
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    if not total:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    wanted = max(1, min(total // LIST_SIZE, len(sample) // LEAST_SAMPLED))
    graph = CentroidGraph.fit(_matrix(sample.column("vector").chunk(0)), wanted)

    def joined(part: pa.RecordBatch) -> dict[str, pa.Array]:
        nearest, away = graph.list_of(_matrix(part.column("vector")))
        return {"list": pa.array(nearest.astype(np.int32)), "away": pa.array(away)}

    def fields(side: DataFrame) -> str:
        return f"vec_id long, vector {side.schema['vector'].dataType.simpleString()}"

    postings = written(stored.mapInArrow(_with_columns(joined), f"{fields(stored)}, list int, away double"), "postings")
    # There is one row per centroid, whatever the number of vectors. Blocks are equally large:
    # they take several short lists or a part of a long one.
    lists = postings.groupBy("list").agg(F.count("*").alias("size"), F.max("away").alias("radius")).orderBy("list").toArrow()
    number, size, radius = (lists.column(c).to_numpy() for c in ("list", "size", "radius"))
    per_block = min(BLOCK_VECTORS, -(-total // LEAST_BLOCKS))
    start = np.cumsum(size) - size
    first, last = start // per_block, (start + size - 1) // per_block
    places = F.broadcast(vectors.sparkSession.createDataFrame(pa.table({"list": number, "start": start, "size": size, "first": first, "last": last})))
    block = F.floor((F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")) / per_block).alias("block")
    placed = postings.join(places, "list").select(block, "list", "vec_id", "vector")

    def near(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"lists": _grouped(*graph.near_lists(_matrix(part.column("vector"))), len(part))}

    probes = asked.mapInArrow(_with_columns(near), f"{fields(asked)}, lists array<int>").withColumn("list", F.explode("lists"))
    probes = probes.join(places, "list").withColumn("block", F.explode(F.sequence("first", "last")))
    found = _nearest(probes.select("block", "list", "vec_id", "vector", F.lit(float("inf")).alias("bar")), placed, k)
    bars = written(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar")), "bars")

    blocks = Blocks(CentroidGraph(graph.centroids[number], graph.links), first, last, radius)

    def reached(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"blocks": _grouped(*blocks.in_reach(_matrix(part.column("vector")), part.column("bar").to_numpy()), len(part))}

    # Many queries are dealt out, too: each part of them meets the blocks in tasks of its own.
    parts = -(-asked.count() // BLOCK_QUERIES) or 1
    barred = asked.join(bars, "vec_id", "left").select("vec_id", "vector", F.coalesce("bar", F.lit(float("inf"))).alias("bar"))
    barred = barred.mapInArrow(_with_columns(reached), f"{fields(asked)}, bar double, blocks array<int>").withColumn("block", F.explode("blocks"))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every_part = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return _nearest(
        barred.select((F.col("block") * parts + part).alias("block"), F.lit(0).alias("list"), "vec_id", "vector", "bar"),
        every_part.select((F.col("block") * parts + F.col("part")).alias("block"), F.lit(0).alias("list"), "vec_id", "vector"),
        k,
    )
