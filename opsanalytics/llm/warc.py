"""Fixity audit of WARC archives with hash trees.

Every record is hashed. Records are grouped by ordered ranges of file offsets, a range is hashed from
its records, and ranges are combined by sixteen up to one root for each file. Two replicas agree if
their roots do. Where they differ, the audit compares only the branches below differing nodes, level
by level. There it matches records by their hashes, so that intact records which a missing or
truncated one has shifted are not taken for damaged. Contents are read once and never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut

RANGE_BYTES = 1 << 16  # of a file that one lowest node covers
FANOUT = 16
RECORDS_PER_FILE = 1000


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """A WARC 1.0 resource record, as bytes; null addresses and bodies count as empty."""
    content = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"),
                    F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
                    F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), content, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def archive_index(pages: DataFrame, id_col: str = "page_id", files: int | None = None) -> DataFrame:
    """Where each page's record lies in the archive, and its hash: (file, offset, length, digest).

    Pages are dealt to ``files`` files by a hash of their id, about a thousand to a file, and lie there
    in the order of their ids; pages that share an id lie in the order of their hashes. A replica must
    be indexed with the same number of files."""
    files = files or max(1, -(-pages.count() // RECORDS_PER_FILE))
    record = warc_record(F.col("url"), F.col("html"), F.col(id_col))
    rows = pages.select(F.col(id_col).alias("id"), record.alias("record")).select(
        "id", F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.xxhash64("record"))), F.lit(files)).alias("file"),
        F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def _combined(nodes: DataFrame, place: str, width: int) -> DataFrame:
    """Nodes (file, place, digest) one level up; a parent hashes its children in order."""
    children = F.sort_array(F.collect_list(F.struct(F.col(place).alias("at"), "digest")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])), "\n")
    return nodes.groupBy("file", F.floor(F.col(place) / width).alias("node")).agg(F.sha2(text, 256).alias("digest"))


def hash_tree(index: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level, the lowest first, the last with one root a file."""
    tree = [_combined(index, "offset", RANGE_BYTES)]
    for _ in range(levels - 1):
        tree.append(_combined(tree[-1], "node", FANOUT))
    return tree


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or that one side lacks: (file, place, expected, found)."""
    a = left.select("file", place, F.col("digest").alias("expected"))
    b = right.select("file", place, F.col("digest").alias("found"))
    return a.join(b, ["file", place], "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records at which a replica differs: (file, offset, expected, found), a digest null where that
    side has no record. Both sides are indexes (file, offset, length, digest). ``offset`` is that in the
    original, or in the replica for additional records. Intact records may lie anywhere in their file.

    Equal replicas, and two empty ones, give no rows. Repeated index rows count as they stand."""
    original, replica = cut(original), cut(replica)
    size = original.unionByName(replica).agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0]
    levels, covered = 1, RANGE_BYTES
    while covered <= size:
        levels, covered = levels + 1, covered * FANOUT
    trees = list(zip(hash_tree(original, levels), hash_tree(replica, levels), strict=True))
    bad = cut(_differing(*trees[-1], "node"))
    for left, right in reversed(trees[:-1]):
        bad = cut(_differing(*[_below(side, bad, "node", FANOUT) for side in (left, right)], "node"))
    return _unmatched(*[_below(side, bad, "offset", RANGE_BYTES) for side in (original, replica)])


def _unmatched(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records without an equal one in the same file of the other side: (file, offset, expected, found).

    Those that follow the same matched record are paired in their order; where some of several
    neighbours are missing, the last ones count as missing."""
    rows = original.select("file", "offset", "digest", F.lit(True).alias("ours")).unionByName(
        replica.select("file", "offset", "digest", F.lit(False).alias("ours")))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("file", "digest", "ours").orderBy("offset")))
    rows = rows.withColumn("matched", F.count("*").over(Window.partitionBy("file", "digest", "copy")) == 2)
    before = F.last(F.when(F.col("matched"), F.struct("digest", "copy")), ignorenulls=True)
    rows = rows.withColumn("after", before.over(Window.partitionBy("file", "ours").orderBy("offset"))).filter(~F.col("matched"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("file", "ours", "after").orderBy("offset")))
    return rows.groupBy("file", "after", "place").agg(
        F.coalesce(F.min(F.when(F.col("ours"), F.col("offset"))), F.min("offset")).alias("offset"),
        F.min(F.when(F.col("ours"), F.col("digest"))).alias("expected"),
        F.min(F.when(~F.col("ours"), F.col("digest"))).alias("found")).select("file", "offset", "expected", "found")


def _below(nodes: DataFrame, bad: DataFrame, place: str, width: int) -> DataFrame:
    """Those of ``nodes`` that lie under a differing parent."""
    parents = bad.select(F.col("file").alias("_file"), F.col("node").alias("_node"))
    return nodes.join(parents, (F.col("file") == F.col("_file")) & (F.floor(F.col(place) / width) == F.col("_node")),
                      "left_semi")
