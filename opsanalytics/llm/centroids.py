"""Centroid clustering of vectors with 64 components, by counting bits.

Components become integers. Bit ``p`` of all 64 components of a vector is packed into one 64-bit
word, its bit plane ``p``. A dot product is then a weighted sum of the number of bits that two
planes share, so distances and centroids are exact at any number of rows. The packed vectors are
stored once; each round reads them, and only one row of totals for each cluster comes back."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut, matrix, read
from opsanalytics.session import ship_package

WIDTH = 64  # components, one for each bit of a word
LARGEST = 1 << 27  # beyond it a squared distance may not fit a signed 64-bit number


class Clusters(NamedTuple):
    """``rows``: (id, cluster, distance) of each vector; ``centroids``: their components, by number."""

    rows: DataFrame
    centroids: list[list[int]]


def plane_weights(bits: int) -> np.ndarray:
    """Value of each bit of a signed number: the highest one counts negative."""
    weights = 1 << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(components: np.ndarray, bits: int) -> np.ndarray:
    """[row, plane]: bit ``p`` of each row's 64 components as one unsigned word."""
    planes = (((components >> p) & 1).astype(np.uint8) for p in range(bits))
    return np.concatenate([np.packbits(p, axis=1, bitorder="little").view(np.uint64) for p in planes], axis=1)


def dot(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes on the last axis; the other axes broadcast."""
    total = np.int64(0)
    for p, weight in enumerate(weights):
        shared = np.bitwise_count(a[..., p, None] & b)
        total = total + weight * (shared * weights).sum(axis=-1)
    return total


def nearest_centroid(planes: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on ties, and the squared distance."""
    weights = plane_weights(planes.shape[1])
    packed = pack(centroids, planes.shape[1])
    distance = np.stack([norms + (c * c).sum() - 2 * dot(planes, packed[i], weights) for i, c in enumerate(centroids)], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    planes = batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
    return planes, batch.column("norm").to_numpy()


def _packed(rows: DataFrame, bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = pack(matrix(batch.column("components"), WIDTH), bits)
            norms = dot(planes, planes, plane_weights(bits)) if batch.num_rows else np.zeros(0, np.int64)
            words = pa.ListArray.from_arrays(np.arange(0, planes.size + 1, bits, dtype=np.int32), planes.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), words, pa.array(norms)], ["id", "planes", "norm"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, planes array<long>, norm long")


def _next_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean; an empty cluster keeps its own."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            planes, norms = _unpack(batch)
            cluster, _ = nearest_centroid(planes, norms, centroids)
            weights = plane_weights(planes.shape[1])
            for c in np.unique(cluster):
                members = np.ascontiguousarray(planes[cluster == c])
                bits = np.unpackbits(members.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                count[c] += len(members)
                total[c] += weights @ bits.reshape(-1, WIDTH)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         ["cluster", "count", "total"])

    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(WIDTH)]
    found = packed.mapInArrow(totals, "cluster int, count long, total array<long>").groupBy("cluster").agg(
        F.sum("count").alias("count"), F.array(*sums).alias("total")).collect()  # a row for each cluster
    moved = centroids.copy()
    for row in found:
        moved[row["cluster"]] = [int(t) // row["count"] for t in row["total"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, salt: str = "1:",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Assign every vector of 64 finite components to one of ``clusters`` centroids.

    A component ``x`` counts as ``floor(scale * x)``. The first centroids are the vectors whose ids have
    the smallest SHA-256 after ``salt``, fewer if there are fewer vectors; then come ``rounds`` rounds of
    assignment by squared distance (ties to the smaller number) and of replacing each centroid by the
    floor of its vectors' mean.

    Other vectors take no part: null, of another length, with null or non-finite components, or with an
    integer beyond 2**27, whose distances need more than 64 bits. Repeated rows count each; null ids
    are assigned too, but start a centroid only if other ids run out. No usable vector gives no rows."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        (F.size("vector") == WIDTH) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST)))
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("components"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256).asc_nulls_last(), "components")
    centroids = np.array([r[0] for r in first.select("components").limit(clusters).collect()], np.int64).reshape(-1, WIDTH)
    if not len(centroids):
        return Clusters(rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    # Bits of the largest magnitude, and one for the sign.
    size = F.array_max(F.transform("components", lambda x: F.greatest(x, -x - 1)))
    packed = cut(_packed(rows, int(rows.agg(F.max(size)).first()[0]).bit_length() + 1))
    for _ in range(rounds):
        centroids = _next_centroids(packed, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroid(*_unpack(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return Clusters(packed.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), centroids.tolist())


def cluster_report(vectors: DataFrame, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Each vector's cluster and distance, the summed distance of its cluster and of all vectors, and a
    digest of its final centroid."""
    found = cluster_vectors(vectors, clusters, rounds)
    rows = cut(found.rows)
    sums = dict(rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # one for each cluster
    names = ["cluster_inertia long", "centroid_sha256 string"]
    digests = [F.sha2(F.lit(",".join(map(str, c))), 256) for c in found.centroids]
    values = [[F.lit(int(sums.get(i, 0))) for i in range(len(digests))], digests]
    looked_up = [(F.array(*v)[F.col("cluster")] if v else F.lit(None)).cast(n.split()[1]).alias(n.split()[0])
                 for n, v in zip(names, values, strict=True)]
    return rows.select(F.col("id").alias("vec_id"), "cluster", "distance", looked_up[0],
                       F.lit(int(sum(sums.values()))).cast("long").alias("inertia"), looked_up[1])


def cluster_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in one of 16 clusters after three rounds."""
    return cluster_report(read(spark, folder, "embeddings"))
