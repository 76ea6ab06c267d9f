"""Hard negatives for contrastive training, mined with a secondary sort.

Each anchor's nearest rows of its own label are its positives. Its hard negatives are rows of other
labels that score nearly as high as a positive. Scores are computed in blocks of bounded size, and a
block hands on only the rows that can be among the answers: first its best positives, then, once
the positives' scores are known, its best negatives below each of them. These rows are packed into
keys (anchor, descending score, id), dealt out by anchor and sorted within partitions. A single pass
over the sorted keys opens a window at each positive and fills it with the negatives that follow, so
no anchor's rows are ever held together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut, matrix, read
from opsanalytics.session import ship_package

BLOCK = 10_000  # rows, and anchors, that one task compares at once
LARGEST = 1 << 26  # beyond it a product may not fit a signed 64-bit number
SIGN = -(1 << 63)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows, by floating point where that is exact."""
    if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _in_blocks(rows: DataFrame, anchors: DataFrame, find: Callable, width: int) -> DataFrame:
    """(anchor_id, id, score) of what ``find`` picks for every anchor from every block of rows.

    ``find(anchor, scores, ids, labels)`` gets a block's rows and returns the positions it picks."""
    row_blocks, anchor_blocks = (max(1, -(-side.count() // BLOCK)) for side in (rows, anchors))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    rows = rows.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", each(anchor_blocks))
    anchors = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", each(row_blocks))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(3)]
        if anchors.num_rows and rows.num_rows:
            rows, anchors = (t.combine_chunks() for t in (rows, anchors))
            x, a = (matrix(t["components"].chunk(0), width) for t in (rows, anchors))
            ids, labels, named = rows["id"].to_numpy(), rows["label"].to_numpy(), anchors.drop_columns(["components"])
            for at in range(0, len(a), 256):
                for anchor, scores in zip(named.slice(at, 256).to_pylist(), _products(a[at:at + 256], x), strict=True):
                    got = find(anchor, scores, ids, labels)
                    for column, values in zip(out, (np.full(len(got), anchor["id"]), ids[got], scores[got]), strict=True):
                        column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["anchor_id", "id", "score"])

    by = "anchor_block", "row_block"
    anchors = anchors.toDF(*anchors.columns)  # columns apart from those of ``rows``, which they come from
    return anchors.groupBy(*by).cogroup(rows.groupBy(*by)).applyInArrow(compare, "anchor_id long, id long, score long")


def _best(which: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of the positions ``which`` by descending score, then id."""
    if len(which) > k:  # without sorting all: what scores below the k-th is out
        which = which[scores[which] >= np.partition(scores[which], -k)[-k]]
    return which[np.lexsort((ids[which], -scores[which]))[:k]]


def lowest_score(positive: int, percent: int) -> int:
    """Smallest whole score that is at least ``percent`` of ``positive``."""
    return -(-percent * positive // 100)


def sort_key(anchor: Column, score: Column, is_negative: bool, id_: Column) -> Column:
    """25 bytes that sort by anchor, descending score, positives first, then id."""
    parts = [anchor.bitwiseXOR(F.lit(SIGN)), F.bitwise_not(score).bitwiseXOR(F.lit(SIGN)), id_.bitwiseXOR(F.lit(SIGN))]
    a, s, i = (F.lpad(F.hex(p), 16, "0") for p in parts)
    return F.unhex(F.concat(a, s, F.lit("01" if is_negative else "00"), i))


def _windows(k: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pass over sorted keys that pairs each positive with the first ``k`` negatives in its window."""
    packed = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []  # windows as [positive id, its score, lowest score, negatives so far]
        for batch in batches:
            keys, out = np.frombuffer(b"".join(batch.column("key").to_pylist()), packed), []
            signed = [(keys[c].astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64) for c in ("anchor", "score", "id")]
            for anchor, score, id_, negative in zip(signed[0].tolist(), (~signed[1]).tolist(), signed[2].tolist(),
                                                    keys["negative"].tolist(), strict=True):
                if anchor != current:
                    current, opened = anchor, []
                if not negative:
                    opened.append([id_, score, lowest_score(score, percent), 0])
                    continue
                opened = [w for w in opened if w[3] < k and score >= w[2]]  # later scores are lower still
                for w in opened:
                    w[3] += 1
                    out.append((anchor, w[0], w[3], id_, w[1], score))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Up to ``negatives`` hard negatives for each of up to ``positives`` positives of every anchor:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on ``id``. A component ``x`` counts as ``floor(scale * x)`` and a score
    is an inner product; shorter vectors count as filled up with zeros. Higher scores come first, ties by
    smaller id. A negative has another label and scores from ``percent`` percent of the positive's score
    up to that score, so a positive with a negative score has none.

    Rows with a null id, label, vector or component take no part, nor do non-finite components or those
    that become integers beyond 2**26, whose products need more than 64 bits. Of rows that share an
    id the smallest counts. An empty table, and an anchor without positives, give no rows."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = rows.withColumn("components", F.transform("vector", lambda x: F.floor(x * scale)))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "components")).alias("row")).select("id", "row.*")
    rows = cut(rows)
    width = rows.agg(F.coalesce(F.max(F.size("components")), F.lit(0))).first()[0]
    anchors = rows.filter(is_anchor)

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _best(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), scores, ids, positives)

    def below_positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        other = np.flatnonzero((labels != anchor["label"]) & (scores >= lowest_score(min(anchor["limits"]), percent)))
        found = [_best(other[(scores[other] <= p) & (scores[other] >= lowest_score(p, percent))], scores, ids, negatives)
                 for p in set(anchor["limits"])]
        return np.unique(np.concatenate(found))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _in_blocks(rows, anchors, same_label, width).withColumn("place", F.row_number().over(order))
    best = cut(best.filter(F.col("place") <= positives).drop("place"))
    limits = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("limits"))  # ``positives`` at most
    close = _in_blocks(rows, anchors.join(limits, "id"), below_positives, width)
    keys = [side.select("anchor_id", sort_key(F.col("anchor_id"), F.col("score"), negative, F.col("id")).alias("key"))
            for side, negative in ((best, False), (close, True))]
    keys = keys[0].unionByName(keys[1]).repartition("anchor_id").sortWithinPartitions("key").select("key")
    return keys.mapInArrow(_windows(negatives, percent), "anchor_id long, positive_id long, rank int, negative_id long, "
                           "positive_score long, negative_score long")


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Every seventh vector first moves on to the next of the ten labels, so that some close rows differ in label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, folder, "embeddings").withColumn("label", moved), F.col("id") % 100 == 0)
