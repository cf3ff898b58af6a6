"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A node splits its vectors by their distance to a vantage point. The triangle inequality
bounds how near the other side can come; a side is skipped if ``relaxation`` times that
bound exceeds the query's tenth best distance. 1 keeps the search exact, larger
values skip more. Every shard answers every query and the answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
SHARD_BYTES = 64 << 20      # vectors of one tree
QUERY_BLOCK = 1024
NO_ID = np.iinfo(np.int64).max


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    out = np.empty((len(queries), len(points)))
    for start in range(0, len(queries), 64):
        block = queries[start:start + 64, None, :] - points[None, :, :]
        out[start:start + 64] = np.sqrt(np.einsum("qpd,qpd->qp", block, block))
    return out


class VantagePointTree:
    """Search tree over the rows of ``vectors``, named by ``ids``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = self._build(np.argsort(ids, kind="stable"), np.random.default_rng(3))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        vantage = self.vectors[rng.choice(rows)]
        away = _distances(vantage[None, :], self.vectors[rows])[0]
        radius = np.median(away)
        inner = away <= radius
        if inner.all():  # repeated vectors can't be split by distance
            return rows
        return vantage, radius, self._build(rows[inner], rng), self._build(rows[~inner], rng)

    def search(self, queries: np.ndarray, own: np.ndarray, count: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``count`` nearest per query, without ids equal to ``own``; ties to the smaller id."""
        best, names = np.full((len(queries), count), np.inf), np.full((len(queries), count), NO_ID)

        def leaf(rows: np.ndarray, active: np.ndarray) -> None:
            for start in range(0, len(rows), 4096):
                part = rows[start:start + 4096]
                away = _distances(queries[active], self.vectors[part])
                away[own[active][:, None] == self.ids[part][None, :]] = np.inf
                near = away.min(axis=1) <= best[active, -1]
                rows_now = active[near]
                away = np.concatenate((best[rows_now], away[near]), axis=1)
                found = np.concatenate((names[rows_now], np.broadcast_to(self.ids[part], (len(rows_now), len(part)))), axis=1)
                found = np.where(np.isinf(away), NO_ID, found)
                order = np.lexsort((found, away), axis=1)[:, :count]
                best[rows_now], names[rows_now] = (np.take_along_axis(x, order, axis=1) for x in (away, found))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                leaf(node, active)
                return
            vantage, radius, inner, outer = node
            beyond = _distances(queries[active], vantage[None, :])[:, 0] - radius
            inside = beyond <= 0
            visit(inner, active[inside])
            visit(outer, active[~inside])
            # The other side, where it may still hold something nearer; the margin covers rounding.
            open_ = np.abs(beyond) * relaxation <= best[active, -1] * (1 + 1e-9) + 1e-12
            visit(outer, active[inside & open_])
            visit(inner, active[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return best, names


def _usable(vector) -> F.Column:
    """Neither null nor zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, relaxation: float = 1.0,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance), ties to the smaller
    id. A vector with the query's own id is no candidate. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows with a null id; vectors are compared with those of
    their own length. Rows that repeat an id and vector count as one. Fewer candidates give fewer rows.
    """
    def rows(table: DataFrame, kind: int) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return (table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull())
                .where(_usable(F.col("vector"))).select(F.lit(kind).alias("kind"), "id", F.size("vector").alias("length"), "vector"))

    points = rows(vectors, 0)
    total, longest = points.agg(F.count(F.lit(1)), F.max("length")).first()
    context = vectors.sparkSession.sparkContext
    shards = max(context.defaultParallelism, -(-total * 8 * (longest or 1) // SHARD_BYTES))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    placed = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")) \
        .unionByName(rows(queries, 1).withColumn("shard", every))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tree = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in (1, 2, 0)])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                length, shard, kind = map(int, keys[start])
                part = batch.slice(start, end - start)
                ids = part.column(3).to_numpy()
                values = part.column(4).flatten().to_numpy().reshape(-1, length)
                if (length, shard) != place:
                    place, held, tree = (length, shard), [], None
                if kind == 0:
                    held.append((values, ids))
                    continue
                if held:
                    tree, held = VantagePointTree(*(np.concatenate(x) for x in zip(*held))), []
                for at in range(0, len(ids) if tree else 0, QUERY_BLOCK):
                    asked = ids[at:at + QUERY_BLOCK]
                    best, names = tree.search(values[at:at + QUERY_BLOCK], asked, count, relaxation)
                    found = np.isfinite(best)
                    yield pa.record_batch([pa.array(np.repeat(asked, found.sum(axis=1))), pa.array(names[found]),
                                           pa.array(best[found])], ["query_id", "vec_id", "score"])

    # A shard's vectors come before its queries, so a task holds one tree and one block of queries.
    found = (placed.select("kind", "length", "shard", "id", "vector").repartition(shards, "length", "shard")
             .sortWithinPartitions("length", "shard", "kind").mapInArrow(run, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.distinct().withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
