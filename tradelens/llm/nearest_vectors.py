"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is hashed into one bucket of each table by random projections cut
into slots. A query visits the buckets whose slots it nearly falls into, in
order of estimated success, and goes on to further buckets of the first table if
these hold fewer vectors than it asks for. The best candidates of all tables are
ranked by their exact inner product. Vectors are scaled to the longest one and get a last
component that makes their lengths equal, so near in distance means a large
inner product.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do those of another length than most. A vec_id that repeats counts once. A
bucket larger than a task should hold is dealt to several tasks; a task keeps
one such part in memory and reads its queries in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HashTables:
    """Projections (components + 1, tables * hashes), shifts and slot width."""

    directions: np.ndarray
    shifts: np.ndarray
    tables: int
    width: float
    longest: float

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Position of each vector on each projection, in slots: (rows, tables, hashes)."""
        if queries:
            scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            last = np.zeros(len(vectors))
        else:
            scaled = vectors / self.longest
            last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        place = (np.column_stack([scaled, last]) @ self.directions + self.shifts) / self.width
        return place.reshape(len(vectors), self.tables, -1)


def hash_tables(components: int, longest: float, tables: int, hashes: int, width: float, seed: int) -> HashTables:
    """Gaussian directions, made orthogonal as far as there are components."""
    rng = np.random.default_rng(seed)
    wanted, size = tables * hashes, components + 1
    groups = [np.linalg.qr(rng.normal(size=(size, size)))[0] * np.sqrt(size) for _ in range(-(-wanted // size))]
    directions = np.concatenate(groups, axis=1)[:, :wanted]
    return HashTables(directions, rng.uniform(0, width, wanted), tables, width, longest)


def bucket_numbers(slots: np.ndarray) -> np.ndarray:
    """One number for the table and slots of each bucket: (rows, tables, hashes) to (rows, tables)."""
    number = np.broadcast_to(np.arange(slots.shape[1], dtype=np.int64), slots.shape[:2])
    for k in range(slots.shape[2]):
        number = number * 64 + np.clip(slots[:, :, k].astype(np.int64) + 32, 0, 63)
    return number


def probes(place: np.ndarray, occupied: np.ndarray, visits: int) -> list[np.ndarray]:
    """Buckets to visit for each query, those first whose edges are nearest to it.

    ``place`` is (queries, tables, hashes). A step to the next slot costs the
    squared distance to it; empty buckets are skipped.
    """
    steps = np.array(list(product((-1, 0, 1), repeat=place.shape[2])))
    slot = np.floor(place)
    part = place - slot
    cost = (np.where(steps == 1, 1 - part[:, :, None], np.where(steps == -1, part[:, :, None], 0)) ** 2).sum(3)
    n, tables, _ = place.shape
    bucket = bucket_numbers((slot[:, :, None] + steps).transpose(0, 2, 1, 3).reshape(n * len(steps), tables, -1))
    bucket = bucket.reshape(n, len(steps), tables).transpose(0, 2, 1)
    cost[~np.isin(bucket, occupied)] = np.inf
    order = np.argsort(cost, axis=2, kind="stable")[:, :, :visits]
    chosen, costs = np.take_along_axis(bucket, order, 2), np.take_along_axis(cost, order, 2)
    return [b[np.isfinite(c)] for b, c in zip(chosen.reshape(n, -1), costs.reshape(n, -1), strict=True)]


def all_within_reach(place: np.ndarray, occupied: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """The nearest buckets of one table, for one query, that hold at least ``least`` vectors together, or all of them.

    ``place`` is the query's position on the table's projections; the distance to a
    bucket is that to its slots.
    """
    slots = np.stack([(occupied >> (6 * k)) % 64 - 32 for k in reversed(range(len(place)))], axis=1)
    order = np.argsort((np.maximum(0, np.maximum(slots - place, place - slots - 1)) ** 2).sum(1), kind="stable")
    return occupied[order[:np.searchsorted(np.cumsum(sizes[order]), least) + 1]]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), float).reshape(len(column), -1)


def best_in_bucket(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """For rows in order of (cell, asks): each query's best candidates within its cell."""
    cell, ids, vectors, held = None, [], [], None
    for batch in batches:
        cells, asks = np.array(batch.column("cell")), np.array(batch.column("asks"))
        cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(cells)], strict=True):
            if lo == hi:
                continue
            if cells[lo] != cell:
                cell, ids, vectors, held = cells[lo], [], [], None
            own, x = np.array(batch.column("vec_id").slice(lo, hi - lo)), _matrix(batch.column("vector").slice(lo, hi - lo))
            if not asks[lo]:
                ids.append(own)
                vectors.append(x)
                continue
            if not ids:
                continue
            if held is None:
                held = np.concatenate(ids), np.concatenate(vectors)
            for at in range(0, len(own), 256):
                found = [(q, *row) for q, row in zip(own[at:at + 256].tolist(),
                                                     _best(own[at:at + 256], x[at:at + 256], *held, neighbours), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                    (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))], names=["query_id", "found", "scores"])


def _best(own: np.ndarray, x: np.ndarray, ids: np.ndarray, vectors: np.ndarray, neighbours: int) -> Iterator[tuple]:
    """Best candidates of each query by exact inner product, ties to the smaller id."""
    near = x @ vectors.T
    near[own[:, None] == ids] = -np.inf
    k = min(neighbours, len(ids)) - 1
    least = -np.partition(-near, k, axis=1)[:, k] if len(ids) else np.zeros(len(own))
    for query, row, limit in zip(x, near, least, strict=True):
        # A product's last digits depend on its place in the matrix, so near ties are taken along.
        at = np.flatnonzero((row >= limit - 1e-9 * max(1.0, abs(limit)) if np.isfinite(limit) else row > -np.inf))
        score = (vectors[at] * query).sum(1)
        order = np.lexsort((ids[at], -score))[:neighbours]
        yield ids[at][order], score[order]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) as doubles, without vectors that can't be compared."""
    vector = F.col("embedding").cast("array<double>")
    good = F.forall("vector", lambda v: F.coalesce((v == v) & (F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector")).where(
        "vec_id is not null and vector is not null").where(good & F.exists("vector", lambda v: v != 0))
    return rows.dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, asks: Column, neighbours: int, tables: int = 3, hashes: int = 4,
                       width: float = 2.0, visits: int = 16, part_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the rows where ``asks`` holds, against all other rows."""
    rows = usable_vectors(vectors)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(F.sqrt(squares)).alias("longest"))
    usual = sizes.orderBy(F.desc("rows"), "n").first()
    components, longest = (usual["n"], usual["longest"]) if usual else (1, 1.0)
    index = hash_tables(components, longest, tables, hashes, width, seed)
    rows = rows.where(F.size("vector") == components)

    @F.arrow_udf("array<bigint>")
    def buckets(vector: pa.Array) -> pa.Array:
        return pa.array(list(bucket_numbers(np.floor(index.places(_matrix(vector), False)))), pa.list_(pa.int64()))

    kept = rows.select("vec_id", "vector", F.explode(buckets("vector")).alias("bucket"))
    # Slots are few for vectors of bounded length, so this table stays small however many vectors there are.
    sizes = {r["bucket"]: r["count"] for r in kept.groupBy("bucket").count().collect()}
    filled = {bucket: -(-n // part_rows) for bucket, n in sizes.items()}
    occupied = np.array(sorted(filled), np.int64)
    held = np.array([sizes[bucket] for bucket in occupied.tolist()], np.int64)
    first = occupied >> (6 * hashes) == 0

    def enough(chosen: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The chosen buckets, with further ones of the first table if this holds too few candidates in them."""
        own = chosen[chosen >> (6 * hashes) == 0]
        # One of the vectors may be the query's own.
        if held[np.searchsorted(occupied, own)].sum() > neighbours:
            return chosen
        return np.union1d(chosen, all_within_reach(place[0], occupied[first], held[first], neighbours + 1))

    @F.arrow_udf("array<struct<bucket:bigint,part:int>>")
    def visited(vector: pa.Array) -> pa.Array:
        places = index.places(_matrix(vector), True) if len(vector) else []
        chosen = map(enough, probes(places, occupied, visits), places) if len(vector) else []
        return pa.array([[{"bucket": b, "part": p} for b in own.tolist() for p in range(filled[b])] for own in chosen],
                        pa.list_(pa.struct([("bucket", pa.int64()), ("part", pa.int32())])))

    parts = rows.sparkSession.createDataFrame(list(filled.items()), "bucket bigint, parts int")
    stored = kept.join(F.broadcast(parts), "bucket").select(
        F.struct("bucket", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part")).alias("cell"), "vec_id", "vector",
        F.lit(False).alias("asks"))
    asking = rows.where(asks).select(F.explode(visited("vector")).alias("cell"), "vec_id", "vector", F.lit(True).alias("asks"))
    cell = F.xxhash64("cell.bucket", "cell.part")
    found = (stored.unionByName(asking).select(cell.alias("cell"), "vec_id", "vector", "asks").repartition("cell")
             .sortWithinPartitions("cell", "asks")
             .mapInArrow(lambda batches: best_in_bucket(batches, neighbours), "query_id bigint, found array<bigint>, scores array<double>"))
    best = (found.select("query_id", F.explode(F.arrays_zip("found", "scores")).alias("f"))
            .groupBy("query_id", F.col("f.found").alias("vec_id")).agg(F.max("f.scores").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
