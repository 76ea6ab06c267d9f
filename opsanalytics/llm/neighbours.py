"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns a unit vector;
its bucket is the nearest signed axis. Several tables use different rotations. A query looks into
the buckets of its nearest few axes in each table, and what it finds there is ranked by exact
cosine. Buckets are compared in blocks of bounded size, so a bucket may hold any share of the rows;
of equal vectors only the few of smallest id can be among the answers, and only they are indexed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut, read
from opsanalytics.session import ship_package

TABLES, PROBES, SEED = 12, 12, 7
BLOCK = 20_000  # rows of one side compared at once
FOUND = "query_id long, vec_id long, score double"


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` after one round of sign changes and a Hadamard transform for each row of ``signs``."""
    n, dim = x.shape
    for flip in signs:
        x, half = x * flip, 1
        while half < dim:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, dim)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """[row, table, probe]: signed axes by nearness, numbered apart for each table."""
    dim = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, dim - x.shape[1])))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 3, dim))
    out = np.empty((len(x), tables, min(probes, 2 * dim)), np.int32)
    for t in range(tables):
        y = rotate(x, signs[t])
        out[:, t] = np.argsort(-np.concatenate([y, -y], axis=1), axis=1, kind="stable")[:, :probes] + t * 2 * dim
    return out


def _matrix(vectors: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    return np.array([v + [0.0] * (dim - len(v)) for v in vectors.to_pylist()], np.float64).reshape(-1, dim)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) with one row per id; without null ids and vectors that have no direction.

    Of rows that share an id the smallest vector counts."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than any number
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _compare(index: DataFrame, queries: DataFrame, k: int, dim: int) -> DataFrame:
    """The ``k`` best of each query in each block; both sides have the block's ``key`` and ``part``."""

    def best(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not queries.num_rows or not index.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        qid, vid = queries["vec_id"].to_numpy(), index["vec_id"].to_numpy()
        order = np.argsort(vid)
        vid, x = vid[order], _matrix(index["vector"], dim)[order]
        q, out = _matrix(queries["vector"], dim), []
        x_norm, q_norm = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
        for at in range(0, len(q), 256):
            rows = slice(at, at + 256)
            near = (q[rows] / q_norm[rows, None]) @ (x / x_norm[:, None]).T
            near[qid[rows, None] == vid] = -np.inf
            # Twice as many as asked for: equal vectors may differ here in the last digits.
            take = np.argpartition(-near, min(2 * k + 1, len(vid) - 1), axis=1)[:, :2 * k + 2]
            row, col = np.repeat(np.arange(len(near)), take.shape[1]), take.ravel()
            other = qid[rows][row] != vid[col]
            row, col = row[other] + at, col[other]
            score = (q[row] * x[col]).sum(axis=1) / (q_norm[row] * x_norm[col])
            rank = np.lexsort((vid[col], -score, row))
            row, col, score = row[rank], col[rank], score[rank]
            first = np.r_[True, row[1:] != row[:-1]]
            place = np.arange(len(row)) - np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
            out.append((qid[row[place < k]], vid[col[place < k]], score[place < k]))
        query, found, score = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    pairs = queries.groupBy("key", "part").cogroup(index.groupBy("key", "part"))
    return pairs.applyInArrow(best, FOUND)


def _blocked(index: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``part``, such that every query meets every row of its key in one part and
    no part has more than about ``BLOCK`` rows of either side."""
    sizes = index.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("rows")).join(
        queries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("columns")), "key")
    sizes = F.broadcast(cut(sizes))  # one row for each axis of each table
    row, column = F.pmod(F.xxhash64("vec_id"), F.col("rows")), F.pmod(F.xxhash64("vec_id"), F.col("columns"))
    index = index.join(sizes, "key").select("key", "vec_id", "vector", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda c: row * F.col("columns") + c)).alias("part"))
    queries = queries.join(sizes, "key").select("key", "vec_id", "vector", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("columns") + column)).alias("part"))
    return index, queries


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest found of every query: (query_id, rank, vec_id, score), by cosine, ties to
    the smaller id. ``is_query`` is a condition on ``vec_id``; every other row is a candidate.

    Null ids, and vectors that are null, zero or hold null or non-finite numbers, take no part.
    Shorter vectors count as filled up with zeros. A query whose buckets hold fewer than ``k``
    others is compared with all rows, so it gets ``k`` answers whenever there are that many."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = cut(usable_vectors(vectors, id_col, vector_col))
    n, dim = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    of_equal = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.withColumn("_place", F.row_number().over(of_equal)).filter(F.col("_place") <= k + 1).drop("_place")
    queries = rows.filter(is_query)

    def hashed(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    part = batch.slice(at, 2048)
                    axes = nearest_axes(_matrix(part.column("vector"), dim), tables, probes)
                    keys = pa.array(list(axes.reshape(len(axes), -1)), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*part.columns, keys], ["vec_id", "vector", "keys"])
        return run

    shape = "vec_id long, vector array<double>, keys array<int>"
    index_keys, query_keys = (side.mapInArrow(hashed(p), shape).select(F.explode("keys").alias("key"), "vec_id", "vector")
                              for side, p in ((index, 1), (queries, probes)))
    found = cut(_compare(*_blocked(index_keys, query_keys), k, dim).distinct())
    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(k, n - 1))
    short = cut(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if n > 1 and not short.isEmpty():
        everywhere = [side.withColumn("key", F.lit(0)) for side in (index, short)]
        found = found.unionByName(_compare(*_blocked(*everywhere), k, dim)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fiftieth vector id as a query against all vectors."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
