"""Benchmark decontamination: find and remove test passages in training documents.

The normalised word windows of the benchmark form a hash set that is broadcast after its size
has been checked. Every window of every document is hashed where the document lies and probed
against the set; the words of each hit are then compared, so equal hashes alone never count.
A benchmark too large for that meets the hashes of the documents in a shuffle, which carries no words.
Only DataFrame functions are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import checked_broadcast, cut, drop_ids, let, read

# Words are digits, ASCII letters and every character beyond ASCII; all else becomes a space.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
WINDOW = 10
# Windows up to which the hash set is broadcast: about 100 MB of ten-word rows.
MAX_BROADCAST_WINDOWS = 300_000


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN_WORDS, LOWER + " " * len(BETWEEN_WORDS))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _window_hashes(tokens: Column, sizes: list[int]) -> Column:
    """For each size in turn, the hash of every run of that many words, by start.

    Runs of 2, 4, 8 ... words are hashed from two halves, so a window costs a few steps
    instead of one for each of its words."""

    def joined(left: Column, right: Column, skip: int) -> Column:
        """Hashes of the runs that ``left`` begins and ``right``, ``skip`` words later, ends."""
        return let(F.slice(right, F.lit(skip + 1), F.size(right)), lambda r: F.zip_with(
            F.slice(left, F.lit(1), F.size(r)), r, lambda a, b: F.xxhash64(a, b)))

    def runs(size: int, powers: dict[int, Column]) -> Column:
        out, length = None, 0
        for p in sorted((p for p in powers if p & size), reverse=True):
            out, length = (powers[p], p) if out is None else (joined(out, powers[p], length), length + p)
        return out

    def doubled(powers: dict[int, Column]) -> Column:
        top = max(powers)
        if 2 * top <= max(sizes):
            return let(joined(powers[top], powers[top], top), lambda d: doubled(powers | {2 * top: d}))
        return F.concat(*[runs(s, powers) for s in sizes])

    if not sizes:
        return F.array().cast("array<bigint>")
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda one: doubled({1: one}))


def window_hash(gram: Column, size: int) -> Column:
    """Hash of a window of ``size`` words, as :func:`_window_hashes` gives it."""
    return F.get(_window_hashes(gram, [size]), F.lit(0))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: (gram, size, hash, items).

    An item with fewer words than ``window``, but not none, is one window. ``items`` are the
    ids, as text, of the items that hold the window; null ids are left out."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - (window - 1), F.lit(1)))
    grams = items.filter(F.size("tokens") > 0).select("item", F.explode(
        F.transform(starts, lambda i: F.slice("tokens", i, F.lit(window)))).alias("gram"))
    hashes = F.coalesce(*[F.when(F.size("gram") == s, window_hash(F.col("gram"), s)) for s in range(1, window + 1)])
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).select(
        "gram", F.size("gram").alias("size"), hashes.alias("hash"), "items")


def _place(at: Column, n_words: Column, sizes: list[int]) -> Column:
    """(start, size) of the window whose hash is number ``at`` among those of a document with ``n_words`` words."""
    before, places = F.lit(0), [F.lit(None).cast("struct<start:int,size:int>")]
    for size in sizes:
        upto = before + F.greatest(n_words - (size - 1), F.lit(0))
        places.insert(-1, F.when(at <= upto, F.struct((at - before).alias("start"), F.lit(size).alias("size"))))
        before = upto
    return F.coalesce(*places)


def _known_spots(texts: DataFrame, grams: DataFrame, sizes: list[int], max_broadcast: int) -> DataFrame:
    """``texts`` with ``spots``: the (at, hash) of its windows whose hash the benchmark has.

    Only hashes are shuffled, and the few spots found come back to the texts."""
    key = F.xxhash64("text")  # texts that share it by chance get spots that the comparison of words refuses
    probes = texts.select(key.alias("key"), F.posexplode_outer(_window_hashes(words(F.col("text")), sizes)).alias("at", "hash"))
    seen = cut(probes.join(grams.select("hash"), "hash", "left_semi").distinct())
    found = seen.groupBy("key").agg(F.collect_list(F.struct((F.col("at") + 1).alias("at"), "hash")).alias("spots"))
    found = F.broadcast(found) if seen.count() <= max_broadcast else found
    return texts.join(found, key == found["key"], "left").drop("key")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = WINDOW, max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """What each document shares with the benchmark, one row per input row.

    Returns (id, n_words, hits, items): ``hits`` are the distinct (start, size) of the document's
    windows that occur in the benchmark, in order, starts counted in words from 1; ``items`` the
    ids of the items concerned, as sorted text. Null and empty texts have no words and no hits;
    repeated rows are judged one by one; other columns are ignored. An empty benchmark hits nothing.
    """
    grams = cut(benchmark_windows(benchmark, window=window))
    sizes = sorted(r[0] for r in grams.select("size").distinct().collect())  # at most ``window`` numbers
    small = grams.count() <= max_broadcast
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    if not small:
        texts = _known_spots(texts, grams, sizes, max_broadcast)
    tokens = texts.withColumn("tokens", words(F.col("text"))).withColumn("n_words", F.size("tokens"))
    # Spot 0 stands for the document itself, so that one without hits stays.
    itself, place = F.xxhash64("row"), _place(F.col("at"), F.col("n_words"), sizes)
    run = F.slice("tokens", F.greatest(place["start"], F.lit(1)), F.coalesce(place["size"], F.lit(0)))
    if small:
        hashed = tokens.withColumn("hashes", F.concat(F.array(itself), _window_hashes(F.col("tokens"), sizes)))
        probes = hashed.select("id", "row", "n_words", "tokens", F.posexplode_outer("hashes").alias("at", "hash"))
        found = probes.join(F.broadcast(grams.drop("size")), "hash", "left").filter(
            F.col("gram").isNotNull() | (F.col("at") == 0)).withColumn("run", run)
    else:
        spots = F.concat(F.array(F.struct(F.lit(0).alias("at"), itself.alias("hash"))), F.coalesce("spots", F.array()))
        probes = tokens.select("id", "row", "n_words", "tokens", F.inline_outer(spots))
        found = probes.withColumn("run", run).drop("tokens").join(grams.drop("size"), "hash", "left")
    same = F.col("gram").isNotNull() & (F.col("at") > 0) & (F.col("run") == F.col("gram"))
    hit = found.select("id", "row", "n_words", "at", place["start"].alias("start"), place["size"].alias("size"), "items",
                       F.coalesce(same, F.lit(False)).alias("same")).filter(F.col("same") | (F.col("at") == 0))
    return hit.groupBy("id", "row").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("same"), F.struct("start", "size")))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("same"), F.col("items")))))).alias("items"),
    ).drop("row")


def covered_words(hits: Column) -> Column:
    """Number of words within any of the sorted (start, size) ``hits``."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def step(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc["end"], hit["start"] + hit["size"] - 1)
        fresh = end - F.greatest(acc["end"], hit["start"] - 1)
        return F.struct((acc["n"] + fresh).alias("n"), end.alias("end"))

    return F.aggregate(hits, zero, step, lambda acc: acc["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: number of words, words hit, items concerned and a digest of their ids."""
    return find_contamination(docs, benchmark).select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long"), covered_words(F.col("hits")).cast("long").alias(
            "n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns and texts as they were.

    Documents that share an id are kept or dropped together."""
    hit = find_contamination(docs, benchmark, id_col).filter(F.size("hits") > 0)
    return drop_ids(docs, hit.withColumnRenamed("id", id_col), id_col)


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """``docs`` with the words of benchmark windows cut out of ``text_col``; other texts unchanged.

    What stands between the remaining words stays. Repeated rows stay as many as they are, but rows that share
    an id must share their text; rows with a null id stay unchanged. Texts are joined to their hits by id."""
    hit = find_contamination(docs, benchmark, id_col, text_col, window).filter(F.size("hits") > 0).dropDuplicates(["id"])
    hit = checked_broadcast(hit.select(F.col("id").alias("_hit_id"), F.col("hits").alias("_hits")),
                            MAX_BROADCAST_WINDOWS)
    gaps = F.split(F.col(text_col), r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1)
    parts = F.regexp_extract_all(F.col(text_col), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    kept = let(F.struct(gaps.alias("gaps"), F.concat(parts, F.array(F.lit(""))).alias("words")), lambda t: F.concat_ws(
        "", F.transform(t["gaps"], lambda gap, i: F.concat(gap, F.when(
            F.exists("_hits", lambda h: (h["start"] <= i + 1) & (i + 1 < h["start"] + h["size"])), "").otherwise(
            F.get(t["words"], i))))))
    out = docs.join(hit, docs[id_col] == hit["_hit_id"], "left")
    return out.select(*[F.when(F.col("_hit_id").isNull(), docs[c]).otherwise(kept).alias(c) if c == text_col
                        else docs[c] for c in docs.columns])


def contamination_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus against every benchmark item."""
    return contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
