"""URL filtering with lists that change over time.

List entries are dated: a pattern enters the list one day and leaves it another. They become
validity intervals, and each capture is judged by the entries that were active when it was fetched.
A pattern is a host with all its subdomains (``example.com``) or a path below a host
(``example.com/ads/``); of several active ones the longest decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsanalytics.llm.common import checked_broadcast, cut

MAX_BROADCAST_INTERVALS = 500_000
URL = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, verdict, since, until) from dated entries (pattern, listed_on, verdict).

    An entry holds from its day until the pattern's next entry, the last one for good; a null
    verdict takes the pattern off the list. Of several entries for one day the largest verdict
    counts, before a null. Entries without pattern or date are ignored. One row a day and pattern
    is left before patterns are grouped, so a pattern listed over and over stays small."""
    daily = entries.filter("pattern is not null and listed_on is not null").groupBy(
        F.lower(F.trim("pattern")).alias("pattern"), F.col("listed_on").cast("date").alias("since")).agg(
        F.max("verdict").alias("verdict"))
    after = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return daily.withColumn("until", after).filter("verdict is not null").select("pattern", "verdict", "since", "until")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: its host, the parents of the host, and each folder of its path."""
    clean = F.lower(F.trim(url))
    host = F.rtrim(F.regexp_extract(clean, URL, 1), F.lit("."))
    labels, folders = F.split(host, r"\."), F.split(F.regexp_extract(clean, URL, 2), "/")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(F.slice(folders, 2, F.size(folders)), lambda _, i: F.concat(
        host, F.array_join(F.slice(folders, 1, i + 1), "/"), F.lit("/")))
    return F.when(host != "", F.array_distinct(F.concat(parents, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at", max_broadcast: int = MAX_BROADCAST_INTERVALS) -> DataFrame:
    """(id, fetched_at, verdict, pattern, since) of every capture; the last three are null if no
    entry was active.

    Null or malformed addresses and null times match nothing. Repeated rows are judged one by one;
    other columns are ignored. No captures give no rows, and an empty list gives no verdicts. Only addresses
    are shuffled, never contents. Entries for whole top-level domains are few but cover most captures, so
    they are looked up apart, and a longer list is joined without a key that every address has."""
    intervals = cut(validity_intervals(entries))
    keys = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.col(time_col).alias("fetched_at"), url_patterns(F.col(url_col)).alias("keys"))
    active = (F.col("key") == F.col("pattern")) & (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    match = F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("size"), "pattern", "verdict", "since"))

    def top_level(name: Column) -> Column:
        return ~name.rlike("[./]")

    top, below = (checked_broadcast(intervals.filter(c), max_broadcast)
                  for c in (top_level(F.col("pattern")), ~top_level(F.col("pattern"))))
    widest = keys.withColumn("key", F.get(F.filter("keys", top_level), F.lit(0))).join(top, active, "left").select(
        "row", "id", "fetched_at", "keys", match.alias("widest"))
    probes = widest.select("row", "id", "fetched_at", "widest", F.explode_outer(F.filter("keys", lambda k: ~top_level(k))).alias("key"))
    return probes.join(below, active, "left").groupBy("row", "id", "fetched_at").agg(
        F.coalesce(F.max(match), F.max("widest")).alias("m")).select(
        F.col("id").alias(id_col), "fetched_at", "m.verdict", "m.pattern", "m.since")


def keep_allowed(captures: DataFrame, entries: DataFrame, blocked: str = "block") -> DataFrame:
    """(page_id, fetched_at) of the captures that no active entry blocked when they were fetched."""
    judged = judge_captures(captures, entries)
    return judged.filter(~F.col("verdict").eqNullSafe(F.lit(blocked))).select("page_id", "fetched_at")
