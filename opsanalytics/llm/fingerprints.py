"""SimHash near-duplicates by anchor-point covering.

A fingerprint is the bitwise majority of the hashes of a document's word shingles. Its 64 bits
are cut into three blocks; two fingerprints that differ in at most ``max_distance`` bits differ
in at most a third of that in one of them. In each block the anchors are the words of a covering
code: Hamming's [15,11] code on 15 bits, every value on the others, so that each block value is
within one bit of an anchor. A fingerprint lives at its nearest anchor and is copied to every
anchor within the covering radius plus the block's share of the distance. Two linked
fingerprints therefore meet at the home anchor of either, where they are compared in full.

Equal fingerprints are one row throughout, and an anchor reports a spanning tree of its links,
so neither exact nor near copies multiply into pairs."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut, drop_ids, read
from opsanalytics.llm.components import components
from opsanalytics.session import ship_package

SHINGLE, MAX_DISTANCE, SEED = 4, 4, 42
BLOCKS = [(0, 21), (21, 21), (42, 22)]  # first bit and width
CODED = 15  # bits of a block under the Hamming code
PAIRS_AT_ONCE = 1 << 21
DENSE = 2048  # rows at one anchor beyond which it is searched cluster by cluster


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority bits over the XXH64 hashes of the shingles; 0 for a text without words."""
    tokens = text.lower().split()  # bytes: A-Z only, and the six ASCII white spaces
    if not tokens:
        return 0
    runs = iter(zip(*[tokens[i:] for i in range(shingle)], strict=False) if len(tokens) >= shingle else [tokens])
    votes, n, digest = np.zeros(64, np.int64), 0, xxhash.xxh64_intdigest
    while part := [digest(b" ".join(run), SEED) for run in itertools.islice(runs, 65536)]:
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every row; null and empty texts have fingerprint 0."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _syndrome(bits: Column | int) -> Column | int:
    """Syndrome under the Hamming code whose columns are 1 to 15: 0 for a code word."""
    masks = [sum(1 << i for i in range(CODED) if (i + 1) >> j & 1) for j in range(4)]
    if isinstance(bits, int):
        return sum(((bits & m).bit_count() & 1) << j for j, m in enumerate(masks))
    return sum((F.bit_count(bits.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)) * (1 << j) for j, m in enumerate(masks)),
               F.lit(0))


def _changes(width: int, radius: int) -> list[list[int]]:
    """By syndrome: the changes of at most ``radius`` bits that turn a block value into an anchor."""
    out: list[list[int]] = [[] for _ in range(16)]
    for k in range(radius + 1):
        for bits in itertools.combinations(range(width), k):
            change = sum(1 << b for b in bits)
            out[_syndrome(change & ((1 << CODED) - 1))].append(change)
    return out


def at_anchors(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each fingerprint at its home anchor and at those within reach: (anchor, home, fingerprint)."""
    changes = [F.lit(_changes(width, 1 + max_distance // len(BLOCKS))) for _, width in BLOCKS]

    def spots(b: int) -> Column:
        first, width = BLOCKS[b]
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        # The first change is the smallest: the way to the nearest anchor.
        return F.transform(F.get(changes[b], _syndrome(value)), lambda change, i: F.struct(
            (value.bitwiseXOR(change) + F.lit(b << 32)).alias("anchor"), (i == 0).alias("home")))

    return prints.select("fingerprint", F.explode(F.concat(*map(spots, range(len(BLOCKS))))).alias("at")).select(
        "at.*", "fingerprint")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) of the links a-b, without the smallest ones."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _clusters(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within reach of each other at one crowded anchor.

    Each fingerprint is compared with those not yet reached only, so a dense cluster costs
    about one comparison a member."""
    left, a, b = np.unique(prints), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= max_distance
            if near.any():
                found = left[near]
                a.append(found)
                b.append(np.full(len(found), x))
                queue.extend(found)
                left = left[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _links(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple]:
    """Links among the rows of whole anchors, sorted by anchor, as spanning trees."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    for s, n in zip(starts[sizes > DENSE], sizes[sizes > DENSE], strict=True):
        yield _forest(*_clusters(prints[s:s + n], max_distance))
    of = np.repeat(np.arange(len(starts)), sizes)
    rows = np.flatnonzero(home & (sizes[of] > 1) & (sizes[of] <= DENSE))
    ends = np.cumsum(sizes[of[rows]])
    at = 0
    while at < len(rows):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        part = rows[at:upto]
        n = sizes[of[part]]
        left = np.repeat(part, n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[of[part]], n)
        x, y = prints[left], prints[right]
        near = (np.bitwise_count(x ^ y) <= max_distance) & (x != y)
        if near.any():
            yield _forest(x[near], y[near])
        at = upto


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints which chains of at most
    ``max_distance`` differing bits connect. ``prints``: distinct fingerprints."""
    spots = at_anchors(prints, max_distance)
    spots = spots.repartition("anchor").sortWithinPartitions("anchor")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def done(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
            if parts:
                for a, b in _links(*[np.concatenate(x) for x in zip(*parts, strict=True)], max_distance):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, home, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bits = bits.view(np.uint64)
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if last or held and held[-1][0][-1] != anchor[0]:
                yield from done([*held, [anchor[:last], home[:last], bits[:last]]])
                held = []
            held.append([anchor[last:], home[last:], bits[last:]])
        yield from done(held)

    return spots.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of every row: (id, fingerprint, component).

    ``component`` is the smallest id that a chain of fingerprints, each at most ``max_distance``
    bits from the next, reaches. Null and empty texts have fingerprint 0 and link like any
    other. Rows with a null id take a component but never name one; repeated rows stay."""
    prints = cut(fingerprints(docs, id_col, text_col, shingle))
    groups = cut(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    members = components(near_links(groups.select("fingerprint"), max_distance))
    linked = groups.join(members, groups["fingerprint"] == members["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # Cut, so that the join has a shuffle of its own on each side and a large component can be split.
    named = cut(linked.groupBy("root").agg(F.min("least").alias("component")))
    classes = linked.join(named, "root").select("fingerprint", "component")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint as hexadecimal digits and the smallest id of its component."""
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id of each component; rows with a null id stay."""
    found = near_duplicates(docs, id_col, text_col)
    return drop_ids(docs, found.filter(F.col("id") != F.col("component")).withColumnRenamed("id", id_col), id_col)


def near_duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates over the whole corpus."""
    return near_duplicate_report(read(spark, folder, "documents"))
