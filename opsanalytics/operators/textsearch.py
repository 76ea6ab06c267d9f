"""Finding many patterns in many texts at once.

Comparing every text with every pattern takes their product in time. Instead each pattern is filed
under one short piece of it, the one that the fewest patterns share, and each text looks up only the
pieces it holds. What a lookup finds is then compared in full.

With very many patterns, texts are first cut into words at the characters that no pattern holds. A pattern lies
within one word, and the markup and common words that texts share are looked up once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PIECE = 8  # characters: long enough that few of a million names share their rarest piece


def pieces(text: str | Column, size: int = PIECE) -> Column:
    """The different runs of ``size`` characters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def words(text: str | Column, patterns: DataFrame, pattern: str) -> Column:
    """The different parts of a text between the ASCII characters that no pattern holds."""
    letters = patterns.select(F.explode(F.array_distinct(F.split(pattern, ""))).alias("c")).filter("c < '\u0080'").distinct()
    held = {r[0] for r in letters.collect()}  # 128 at most
    gaps = "".join(f"\\x{i:02x}" for i in range(128) if chr(i) not in held)
    return F.array_distinct(F.split(text, f"[{gaps}]+")) if gaps else F.array(text)


def join_substring(texts: DataFrame, patterns: DataFrame, text: str, pattern: str, max_patterns: int = 200_000) -> DataFrame:
    """Rows of ``texts`` joined with the rows of ``patterns`` whose ``pattern`` occurs anywhere in ``text``.

    The comparison is exact, so fold the case of both columns first if it should not count. Null and
    empty patterns match nothing. The two sides share no column names. Up to ``max_patterns`` patterns are
    sent to every task and texts stay where they lie; with more, the different words of all texts are matched
    with patterns by a shuffle, and only texts that hold a matching word are read again."""
    wanted = patterns.filter(F.length(pattern) > 0)
    each = wanted.select(F.col(pattern).alias("_pattern")).distinct()
    sizes = sorted(r[0] for r in each.select(F.least(F.length("_pattern"), F.lit(PIECE))).distinct().collect())  # PIECE at most
    if not sizes:
        return texts.crossJoin(wanted.limit(0))
    own = F.coalesce(*[F.when(F.least(F.length("_pattern"), F.lit(PIECE)) == n, pieces("_pattern", n)) for n in sizes])
    filed = each.select("_pattern", F.explode(own).alias("_piece"))
    shared = filed.groupBy("_piece").agg(F.count("*").alias("_patterns"))
    filed = filed.join(shared, "_piece").groupBy("_pattern").agg(F.min(F.struct("_patterns", "_piece")).getField("_piece").alias("_piece"))

    def held(c: str) -> Column:
        return F.explode(F.array_distinct(F.concat(*[pieces(c, n) for n in sizes]))).alias("_piece")

    if each.limit(max_patterns + 1).count() <= max_patterns:
        by_piece = filed.join(wanted, F.col("_pattern") == F.col(pattern)).drop("_pattern")
        return texts.select("*", held(text)).join(F.broadcast(by_piece), "_piece").filter(
            F.contains(F.col(text), F.col(pattern))).drop("_piece")
    keyed = texts.withColumn("_key", F.xxhash64(text))
    worded = keyed.select("_key", F.explode(words(text, each, "_pattern")).alias("_word")).filter(F.length("_word") >= sizes[0])
    matched = worded.select("_word").distinct().select("_word", held("_word")).join(filed, "_piece").filter(
        F.contains(F.col("_word"), F.col("_pattern"))).select("_word", "_pattern").distinct()
    maybe = worded.join(matched, "_word").select("_key", "_pattern").distinct()
    return keyed.join(maybe, "_key").filter(F.contains(F.col(text), F.col("_pattern"))).join(
        wanted, F.col("_pattern") == F.col(pattern)).drop("_key", "_pattern")


def mentions(texts: DataFrame, names: DataFrame, text: str, name: str) -> DataFrame:
    """How often each name occurs in the texts, by their other columns, ignoring case: (name, ..., mentions).

    Equal texts are counted before the search, so a text that repeats is searched once."""
    by = [c for c in texts.columns if c != text]
    counted = texts.groupBy(*by, F.lower(text).alias("_text")).agg(F.count("*").alias("_rows"))
    listed = names.select(F.col(name).alias(f"_{name}"), F.lower(name).alias("_name")).distinct()
    found = join_substring(counted, listed, "_text", "_name")
    return found.groupBy(F.col(f"_{name}").alias(name), *by).agg(F.sum("_rows").alias("mentions"))
