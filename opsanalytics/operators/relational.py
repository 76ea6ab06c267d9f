"""Relational helpers used by reports and change plans: list filters with a wildcard,
shell-style patterns, GUID validation, two-sided differences and fallback-key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def in_list(c: str | Column, values: list[str]) -> Column:
    """Membership test; a ``*`` in the list turns the filter off (resolved while planning)."""
    if "*" in values:
        return F.lit(True)
    x = F.col(c) if isinstance(c, str) else c
    return x.isin(values)


def wildcard_to_like(pattern: str) -> str:
    """Shell wildcard (``*``, ``?``) as a SQL LIKE pattern with ``%`` and ``_`` escaped."""
    out = []
    for ch in pattern:
        if ch in "%_\\":
            out.append("\\" + ch)
        elif ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        else:
            out.append(ch)
    return "".join(out)


def matches_wildcard(c: str | Column, pattern: str, case_sensitive: bool = False) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    like = wildcard_to_like(pattern)
    return x.like(like) if case_sensitive else x.ilike(like)


def split_valid_guids(df: DataFrame, c: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose trimmed ``c`` is a well-formed GUID (lower-cased), and the rejected rows."""
    trimmed = F.trim(F.col(c))
    ok = F.coalesce(trimmed.rlike(GUID), F.lit(False))
    return df.filter(ok).withColumn(c, F.lower(trimmed)), df.filter(~ok)


def two_sided_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys found on one side only, tagged ``left_only`` or ``right_only`` (one full outer join)."""
    l_ = left.select(F.col(key).alias("_k"), F.lit(True).alias("_l")).distinct()
    r_ = right.select(F.col(key).alias("_k"), F.lit(True).alias("_r")).distinct()
    both = l_.join(r_, "_k", "full_outer")
    return both.filter(F.col("_l").isNull() | F.col("_r").isNull()).select(
        F.col("_k").alias(key), F.when(F.col("_l").isNull(), "right_only").otherwise("left_only").alias("side"))


def lookup_with_fallback(wanted: DataFrame, directory: DataFrame, keys: list[tuple[str, str]],
                         payload: list[str]) -> DataFrame:
    """``wanted`` rows with ``payload`` columns of the directory row that the first key finding any leads to.

    ``keys``: [(wanted column, directory column), ...] in order of preference. They are compared trimmed and
    without regard to case; null and blank texts match nothing. Adds ``matched_on``, the directory column that
    found rows (null if none did), and ``matches``, their number; only a single match brings its payload.
    A later key never adds to what an earlier one found. Rows that match nothing stay."""
    out, found = wanted, []
    for i, (mine, theirs) in enumerate(keys):
        key = F.lower(F.trim(F.col(theirs)))
        side = directory.filter(key != "").groupBy(key.alias(f"_k{i}")).agg(
            F.struct(F.lit(theirs).alias("on"), F.count("*").alias("matches"), F.min(F.struct(*payload)).alias("row")).alias(f"_m{i}"))
        out = out.withColumn(f"_w{i}", F.lower(F.trim(F.col(mine)))).join(side, F.col(f"_w{i}") == F.col(f"_k{i}"), "left")
        found.append(F.col(f"_m{i}"))
    best = F.coalesce(*found)
    return out.select(*wanted.columns, best["on"].alias("matched_on"), F.coalesce(best["matches"], F.lit(0)).cast("long").alias("matches"),
                      *[F.when(best["matches"] == 1, best["row"][p]).alias(p) for p in payload])


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast only when it holds at most ``max_rows`` rows; beyond that it
    is returned unchanged and the join is planned as a shuffle join. The count runs once."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
