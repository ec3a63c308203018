"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors and queries are dealt into blocks of bounded size by a hash of their id, and each block of queries
meets each block of vectors in a task of its own. Every block of vectors keeps several hash tables, whose cells come from random Gaussian projections cut into equal widths. A query
visits the cells of each table in the order of the estimated chance that a neighbour lies there,
until the chances add up to a target. Candidates of all tables are merged and ranked by
their exact inner products, first within a block and then over all blocks.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES, PROJECTIONS, CELL_WIDTH, TARGET = 2, 8, 4.0, 0.82
QUERY_ROWS = 256


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scale to at most unit length and add the coordinate that makes it exactly one.

    For a fixed query, the nearest of the lifted vectors is the one with the largest inner product.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1 - (scaled * scaled).sum(axis=1)))
    return np.concatenate([scaled, rest[:, None]], axis=1)


class HashTable:
    """Cells of lifted vectors under one set of projections."""

    def __init__(self, points: np.ndarray, rng: np.random.Generator):
        self.axes = rng.normal(size=(points.shape[1], PROJECTIONS))
        places = np.floor(points @ self.axes / CELL_WIDTH).astype(np.int64)
        self.cells, self.cell = np.unique(places, axis=0, return_inverse=True)
        self.sizes = np.bincount(self.cell.ravel())

    def visited(self, queries: np.ndarray, similarity: float, least: int) -> np.ndarray:
        """Which vectors each query meets. ``similarity`` is that of a typical neighbour.

        A neighbour's projection is normal, with mean ``similarity`` times the query's. Cells are taken by
        falling chance until these sum to the target and at least ``least`` vectors are met.
        """
        spread = math.sqrt(1 - similarity ** 2)
        centre = similarity * (queries @ self.axes)
        chance = np.ones((len(queries), len(self.cells)))
        for j in range(PROJECTIONS):
            values, at = np.unique(self.cells[:, j], return_inverse=True)
            below = [[math.erf((edge * CELL_WIDTH - c) / spread / math.sqrt(2)) for c in centre[:, j].tolist()]
                     for edge in (*values.tolist(), values[-1] + 1)]
            inside = np.maximum(np.diff(np.array(below), axis=0) / 2, 1e-300)
            chance *= inside.T[:, at]
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, 1)
        wanted = (np.cumsum(ranked, 1) - ranked < TARGET) | (np.cumsum(self.sizes[order], 1) - self.sizes[order] < least)
        out = np.empty_like(wanted)
        np.put_along_axis(out, order, wanted, 1)
        return out[:, self.cell.ravel()]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best found in a block for each query: (query id, vector id, score)."""
    rng = np.random.default_rng(11)
    points = _lift(vectors, np.sqrt((vectors * vectors).sum(axis=1)).max())
    aims = np.concatenate([queries / np.sqrt((queries * queries).sum(axis=1, keepdims=True)), np.zeros((len(queries), 1))], axis=1)
    tables = [HashTable(points, rng) for _ in range(TABLES)]
    # the typical neighbour of this block, measured on a few queries
    near = np.partition(aims[:: max(1, len(aims) // 64)] @ points.T, -min(k, len(points)), axis=1)[:, -min(k, len(points))]
    similarity = float(np.clip(near.mean(), 0.05, 0.95))
    out = []
    for at in range(0, len(queries), QUERY_ROWS):
        part = slice(at, at + QUERY_ROWS)
        met = np.logical_or.reduce([t.visited(aims[part], similarity, k + 1) for t in tables])
        met &= ids[None, :] != query_ids[part, None]
        scores = np.where(met, queries[part] @ vectors.T, -np.inf)
        floor = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for query_id, query, row, least in zip(query_ids[part].tolist(), queries[part], scores, floor):
            found = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[found] * query).sum(axis=1)  # equal vectors get equal scores
            best = np.lexsort([ids[found], -exact])[:k]
            out += zip([query_id] * len(best), ids[found][best].tolist(), exact[best].tolist())
    return out


def block_pairs(queries: DataFrame, n_queries: int, rows: DataFrame, n_rows: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Copies of both tables, dealt so that each query meets each row once under one (``query_block``, ``block``).

    No such pair of blocks has many more than ``block_rows`` rows of either table.
    """
    sides = (("query_block", max(1, -(-n_queries // block_rows))), ("block", max(1, -(-n_rows // block_rows))))

    def dealt(table: DataFrame, own: int) -> DataFrame:
        (name, count), (other, others) = sides[own], sides[1 - own]
        return (table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    return dealt(queries, 0), dealt(rows, 1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 16384,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Up to ``k`` nearest ``vectors`` of each of the ``queries`` (tables of id and vector) by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double precision. Ties go to the smaller id. A vector is
    no neighbour of a query with its own id. Rows with a null id, and vectors that are null, zero, of another length than most, or
    with null or non-finite parts, take no part. Repeated rows count once. Empty tables give an empty result.
    """
    def usable(table: DataFrame) -> DataFrame:
        parts = F.col(vector_col).cast("array<double>")
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (table.select(F.col(id_col).cast("long").alias("id"), parts.alias("v")).where("id is not null and v is not null")
                .where(~bad & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"]))

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("v").alias("n")).count().collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = max(sizes, key=lambda r: (r["count"], r.n)).n
    rows, asked = (t.where(F.size("v") == length) for t in (rows, asked))
    asked, rows = block_pairs(asked, asked.count(), rows, sum(r["count"] for r in sizes), block_rows)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (q, qv), (i, iv) = ((np.asarray(t.column("id")), np.asarray(t.column("v").combine_chunks().flatten()).reshape(-1, length))
                                for t in (left, right))
            found = search_block(q, qv, i, iv, k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    pair = ["query_block", "block"]
    found = asked.groupBy(pair).cogroup(rows.groupBy(pair)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose id is divisible by 20."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
