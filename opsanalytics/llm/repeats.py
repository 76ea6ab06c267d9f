"""Removal of long repeated passages with run-length compressed suffix indexes.

Every byte inside a 100-byte string that also starts earlier in the corpus goes. A string's anchor is
the smallest hash among its 40-byte substrings; equal strings have equal anchors at the same place. The
strings of a text that share an anchor form a region, and only regions with equal anchors can share
strings, so the corpus falls into small independent parts:

1. Texts are cut into regions. Of equal regions all but the first are repeated as a whole.
2. Regions that share an anchor but differ are where repeats begin and end. They are indexed together:
   a suffix order, its Burrows-Wheeler transform in runs, and match lengths sampled at the run ends.
   Streaming the samples gives every match length, and matches of 100 bytes mark the repeated strings.
   An anchor with more distinct regions than one index should hold is crowded: its strings are
   hashed one by one instead, and the first place of each is found by grouped aggregation.
3. Each text is cut by its marks.

Copies thus cost one row a region, and an index holds each context once. Texts are shuffled once, and
those with crowded anchors once more if there are too many to broadcast the list of their regions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.llm.common import checked_broadcast, cut, read, slices
from opsanalytics.session import ship_package

LENGTH, KMER = 100, 40
FACTOR = 0x9E3779B97F4A7C15 | 1
INDEX_BYTES = 1 << 20  # of regions that are indexed together
MAX_BROADCAST_TEXTS = 50_000  # with crowded anchors
MARKS = "array<struct<start:int,size:int>>"


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    out = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        p = np.full(n, factor, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Regions of the texts between ``offsets``: (text, start, strings, anchor, content hash).

    ``strings`` consecutive 100-byte strings start at ``start`` and have the same anchor."""
    n = len(data)
    strings = n - LENGTH + 1
    if strings <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    power, inverse = (p[:n + 1] for p in _powers(1 << max(23, int(n + 1).bit_length())))
    before = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power[:n], out=before[1:])
    grams = _mixed((before[KMER:] - before[:-KMER]) * inverse[:n - KMER + 1])
    # Hash in the high half, place in the low half: the minimum is the leftmost of the smallest.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - KMER + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:strings], least[wanted - width:][:strings])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(owner[:strings] == owner[LENGTH - 1:])  # strings within one text
    if not len(whole):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    place = place[whole]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    size = np.diff(np.r_[first, len(whole)])
    start = whole[first]
    content = _mixed((before[start + size + LENGTH - 1] - before[start]) * inverse[start] + size.astype(np.uint64))
    return owner[start], start - offsets[owner[start]], size, grams[place[first]], content


class RunIndex:
    """Suffix order of several strings with its Burrows-Wheeler transform held in runs.

    ``run_starts`` are the places in the order where the preceding byte changes; ``sampled`` are the
    match lengths there. Between them a match is one byte shorter than that of the text position
    before, so the samples determine all of them."""

    def __init__(self, strings: list[bytes]) -> None:
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        codes = data.astype(np.int64) + len(strings)
        codes[ends] = np.arange(len(strings))  # each end differs from all other bytes
        self.size, ranks, width = len(data), [codes], 1
        while width < max(map(len, strings)) + 1:
            later = np.zeros(self.size, np.int64)
            later[:-width] = ranks[-1][width:] + 1
            ranks.append(np.unique(ranks[-1] * (int(later.max()) + 1) + later, return_inverse=True)[1])
            width *= 2
        self.order = np.argsort(ranks[-1], kind="stable")
        preceding = codes[self.order - 1]
        self.run_starts = np.flatnonzero(np.r_[True, preceding[1:] != preceding[:-1]])
        a, b = self.order[self.run_starts - 1], self.order[self.run_starts]
        self.sampled = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            x, y = a + self.sampled, b + self.sampled
            inside = (x < self.size) & (y < self.size)
            same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
            self.sampled[same] += 1 << level
        self.sampled[0] = 0  # the first suffix has none before it

    def match_lengths(self) -> np.ndarray:
        """For each text position, how far its suffix agrees with the one before it in the order."""
        known = np.full(self.size, -1, np.int64)
        known[self.order[self.run_starts]] = self.sampled + self.order[self.run_starts]
        last = np.maximum.accumulate(np.where(known >= 0, np.arange(self.size), 0))
        return known[last] - np.arange(self.size)

    def repeated(self, length: int) -> np.ndarray:
        """Text positions whose next ``length`` bytes also start at an earlier position."""
        groups = np.flatnonzero(self.match_lengths()[self.order] < length)
        earliest = np.minimum.reduceat(self.order, groups)
        out = np.ones(self.size, bool)
        out[earliest] = False
        return out


def _text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _all_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions of each text. One that repeats another of the same slice is known to be repeated: it
    gets an anchor of its own, so that a common passage sends one row a slice to its anchor's task."""
    for batch in batches:
        for part in slices(batch, "text"):
            text, start, size, anchor, content = regions(*_bytes_of(part.column("text")))
            ids = part.column("id").to_numpy()[text]
            order = np.lexsort((start, ids, content, anchor))
            a, c, at = anchor[order], content[order], (ids[order], start[order])
            same = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
            # A repeated row has the same id and start; it is the same region, not a later one.
            first = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(a)), 0)) if len(a) else order
            known = np.zeros(len(a), bool)
            known[order] = (at[0] != at[0][first]) | (at[1] != at[1][first])
            own = _mixed(ids.astype(np.uint64) * np.uint64(FACTOR) + start.astype(np.uint64))
            anchor, content = np.where(known, own, anchor), np.where(known, own, content)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(known)],
                ["id", "start", "size", "anchor", "content", "known"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the regions listed beside each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = [(i, r["anchor"], r["start"], t[r["start"]:r["start"] + r["size"] + LENGTH - 1])
                    for i, t, listed in zip(*[part.column(c).to_pylist() for c in ("id", "text", "edges")], strict=True)
                    for r in listed]
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "anchor", "start", "bytes"), r, strict=True)) for r in rows],
                                             pa.schema([("id", pa.int64()), ("anchor", pa.int64()), ("start", pa.int32()),
                                                        ("bytes", pa.binary())]))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every 100-byte string of the regions listed beside each text, and where it starts."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = _bytes_of(part.column("text"))
            listed = [(i, r["anchor"], r["start"], r["size"]) for i, rs in enumerate(part.column("crowded").to_pylist()) for r in rs]
            text, anchor, start, size = np.array(listed, np.int64).reshape(-1, 4).T
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start, text = np.repeat(start, size) + inner, np.repeat(text, size)
            power, inverse = (p[:len(data) + 1] for p in _powers(1 << max(23, int(len(data) + 1).bit_length())))
            before = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_CODES[data] * power[:len(data)], out=before[1:])
            at = offsets[text] + start
            string = _mixed((before[at + LENGTH] - before[at]) * inverse[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("id").to_numpy()[text]), pa.array(np.repeat(anchor, size)), pa.array(string.view(np.int64)),
                 pa.array(start.astype(np.int32))], ["id", "anchor", "string", "start"])


def _crowded_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Repeated strings (id, start, size) of the regions in ``crowded``: all but the first of each.

    No task holds an anchor or a string: equal strings are reduced before they are shuffled, and
    only their first places return to the texts."""
    listed = marks.filter(F.size("crowded") > 0).select("id", "crowded")
    strings = texts.join(checked_broadcast(listed, MAX_BROADCAST_TEXTS), "id").mapInArrow(
        _strings, "id long, anchor long, string long, start int")
    first = strings.groupBy("anchor", "string").agg(F.min(F.struct("id", "start")).alias("at")).groupBy(
        F.col("at.id").alias("id")).agg(F.collect_list("at.start").alias("first"))
    places = F.flatten(F.transform("crowded", lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1)))
    return listed.join(first, "id", "left").select("id", F.explode(F.array_except(places, F.coalesce(
        "first", F.array().cast("array<int>")))).alias("start"), F.lit(1).alias("size"))


def _repeated_in(rows: list[tuple]) -> pa.RecordBatch:
    """Runs of repeated strings among regions (anchor, id, start, bytes) in corpus order."""
    marks = RunIndex([r[3] for r in rows]).repeated(LENGTH)
    out, at = [], 0
    for _, doc, start, text in rows:
        n = len(text) - LENGTH + 1
        flags = np.diff(np.r_[0, marks[at:at + n].astype(np.int8), 0])
        out += [(doc, start + int(a), int(b - a)) for a, b in zip(np.flatnonzero(flags > 0), np.flatnonzero(flags < 0), strict=True)]
        at += len(text) + 1
    ids, starts, sizes = zip(*out, strict=True) if out else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())],
                                      ["id", "start", "size"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index whole anchors together, about ``INDEX_BYTES`` at a time. Rows come sorted by anchor, id
    and start; a repeated row of the corpus brings its regions again, and they count once."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "id", "start", "bytes")], strict=True):
            if held and row[:3] == held[-1][:3]:
                continue
            if size > INDEX_BYTES and row[0] != held[-1][0]:
                yield _repeated_in(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield _repeated_in(held)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for i, text, *marks in zip(*[batch.column(c).to_pylist() for c in ("id", "text", "whole", "partial")], strict=True):
            change = np.zeros(len(text) + 1, np.int32)
            for m in (m for side in marks for m in side or ()):
                change[m["start"]] += 1
                change[m["start"] + m["size"] + LENGTH - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
            out.append((i, len(text), len(text) - len(kept), int((np.diff(np.r_[0, gone.astype(np.int8)]) > 0).sum()), kept))
        columns = list(zip(*out, strict=True)) if out else [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row: what stays of its text, as UTF-8 bytes.

    Earlier means a smaller id, or a smaller start in the same text; strings are judged on the
    input and never span two texts. Null texts are empty. Rows with a null id are kept whole and
    repeat nothing; rows that share both id and text count as one text. Ids are integers."""
    ship_package(docs.sparkSession)
    rows = _text_rows(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    texts = rows.filter("id is not null")
    found = texts.mapInArrow(_all_regions, "id long, start int, size int, anchor long, content long, known boolean")
    # Both windows lie in one partitioning by anchor.
    shared, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    placed = found.repartition("anchor").withColumn("earliest", F.min(F.struct("id", "start")).over(equal)).withColumn(
        "contested", F.min("content").over(shared) < F.max("content").over(shared))
    first = (F.struct("id", "start") == F.col("earliest")) & ~F.col("known")
    placed = placed.withColumn("crowded", F.sum(F.when(first, F.col("size") + LENGTH - 1)).over(shared) > INDEX_BYTES)
    region = F.struct("anchor", "start", "size")
    marks = cut(placed.filter(~first | F.col("contested")).groupBy("id").agg(
        F.collect_list(F.when(~first, F.struct("start", "size"))).alias("whole"),
        F.collect_list(F.when(first & ~F.col("crowded"), region)).alias("edges"),
        F.collect_list(F.when(first & F.col("crowded"), region)).alias("crowded")))
    edges = texts.join(marks.filter(F.size("edges") > 0).select("id", "edges"), "id").mapInArrow(
        _edges, "id long, anchor long, start int, bytes binary")
    partial = edges.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(
        _indexed, "id long, start int, size int")
    if not marks.filter(F.size("crowded") > 0).isEmpty():
        partial = partial.unionByName(_crowded_marks(texts, marks))
    partial = partial.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("partial"))
    all_marks = texts.join(marks.select("id", "whole"), "id", "left").join(partial, "id", "left")
    unnamed = rows.filter("id is null").select("id", "text", F.lit(None).cast(MARKS).alias("whole"),
                                               F.lit(None).cast(MARKS).alias("partial"))
    return all_marks.select("id", "text", "whole", "partial").unionByName(unnamed).mapInArrow(
        _cleaned, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and passages removed, and a digest of what stays."""
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))


def repeat_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages over the whole corpus."""
    return repeat_report(read(spark, folder, "documents"))
