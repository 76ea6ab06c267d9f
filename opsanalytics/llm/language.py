"""Language identification by Bayesian fusion of evidence.

Four sources speak about a text: its letters (a naive Bayes model of byte trigrams), the language its
markup declares, the suffix of its address, and what its host usually publishes. Host priors are
smoothed in steps: a host leans on its parent domain and that on the whole corpus, the more so the
fewer texts it has. Priors and the trust in declarations are estimated over all texts by grouped
aggregation. The trigram model alone is trained on a bounded sample of the texts of each declared
language, however rare it is. Beside the known languages stands a background in which all trigrams are
equally likely: it wins where a text is gibberish or in a language that no model covers. Texts are
scanned a bounded number of times and never shuffled, unless there are too many hosts to broadcast."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import checked_broadcast, cut, read, slices
from opsanalytics.session import ship_package

GRAMS = 1 << 14  # buckets that trigrams are hashed into
SAMPLE = 5_000  # texts of each declared language that the trigram model is trained on, at most
LEAST_TEXTS = 5  # that declare a language, for it to be known
SMOOTHING = 0.1  # occurrences of each trigram that a language has from the start
STRENGTH = 50.0  # trigrams overlap and repeat: a text counts as so many independent ones at most
PULL = 20.0  # texts that the next wider prior is worth
UNKNOWN = "und"
# Languages that the endings of addresses point to, and how often they are right.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en",
            "ie": "en", "nz": "en", "it": "it", "nl": "nl", "pt": "pt", "br": "pt", "pl": "pl"}
SUFFIX_TRUST = 0.8
MAX_BROADCAST_HOSTS = 200_000


def primary_language(tag: Column) -> Column:
    """Language of a declared tag without region or script: ``en`` for ``en-GB``; null for anything else.

    So there are never more languages than two or three letters can name, whatever the texts declare."""
    first = F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]{2,3})(?:[-_][a-z0-9]+)*$", 1)
    return F.when(~first.isin("", UNKNOWN), first)


def _byte_classes() -> np.ndarray:
    """ASCII letters in lower case, bytes of other characters as they are, all else a space."""
    table = np.full(256, 32, np.uint32)
    for c in range(256):
        if c >= 128 or chr(c).isalpha():
            table[c] = ord(chr(c).lower()) if c < 128 else c
    return table


CLASSES = _byte_classes()


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts, and where those of each text begin (one more at the end)."""
    texts = texts.fill_null("").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    codes = CLASSES[np.r_[data, np.zeros(2, np.uint8)]]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    grams = (mixed >> np.uint32(18)).astype(np.int32)
    inside = np.ones(len(grams), bool)  # not across the end of a text, and not within white space
    for k in (1, 2):
        inside[np.maximum(offsets[1:] - k, 0)] = False
    inside &= (codes[:-2] != 32) | (codes[1:-1] != 32)
    inside = inside[: len(data)]
    return grams[: len(data)][inside], np.r_[0, np.cumsum(inside)][offsets]


def train(docs: DataFrame, text_col: str, declared_col: str, id_col: str) -> tuple[list[str], np.ndarray]:
    """Known languages and the log probability of each trigram in each: [language, trigram].

    The last row, after those of the languages, is the background.

    Uses at most about ``SAMPLE`` texts of each language, chosen by a hash of their id."""
    ship_package(docs.sparkSession)
    told = docs.select(F.col(text_col).alias("text"), primary_language(F.col(declared_col)).alias("declared"),
                       F.xxhash64(F.col(id_col)).alias("pick")).filter("declared is not null")
    sizes = cut(told.groupBy("declared").agg(F.count("*").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS))
    sample = told.join(F.broadcast(sizes), "declared").filter(
        F.pmod("pick", F.lit(1 << 40)) < F.lit(float(SAMPLE << 40)) / F.col("texts"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                grams, starts = trigrams(part.column("text"))
                for i, name in enumerate(part.column("declared").to_pylist()):
                    total = sums.setdefault(name, np.zeros(GRAMS, np.int64))
                    total += np.bincount(grams[starts[i]:starts[i + 1]], minlength=GRAMS)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(total[seen])], ["language", "gram", "n"])

    counts = sample.select("text", "declared").mapInArrow(count, "language string, gram int, n long").groupBy(
        "language", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("language").combine_chunks().dictionary_encode()
    known = sorted(names.dictionary.to_pylist())
    places = np.array([known.index(k) for k in names.dictionary.to_pylist()], np.int64)
    table = np.full((len(known) + 1, GRAMS), SMOOTHING)
    table[places[names.indices.to_numpy()], counts.column("gram").to_numpy()] += counts.column("n").to_numpy()
    return known, np.log(table / table.sum(axis=1, keepdims=True))


def _log_likelihoods(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """[text, language], each text counted as at most ``STRENGTH`` trigrams; 0 for texts without any."""
    grams, starts = trigrams(texts)
    n = np.diff(starts)
    out = np.zeros((len(texts), len(model)))
    for i, weights in enumerate(model):
        out[:, i] = np.diff(np.r_[0, np.cumsum(weights[grams])][starts])
    return out * np.minimum(1, STRENGTH / np.maximum(n, 1))[:, None]


def _normalised(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of an array."""
    top = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(top, lambda x: x / F.aggregate(top, F.lit(0.0), lambda a, b: a + b))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
             host: Column | None = None) -> DataFrame:
    """``docs`` with a struct ``_language`` (language, confidence, from_text) added.

    ``language`` is ``und`` for texts without a letter (null, empty, numbers only) and for those that
    are more likely gibberish, or in some other language, than in a known one.
    A text that no known language fits has the language it declares if too few texts declare that one
    for it to be known; ``en-GB`` counts as ``en``. Of equally likely languages the first by name counts.
    ``from_text`` is the probability of the language by its letters alone. A null or malformed
    declaration, and a null host, say nothing. Without any declared language nothing can be judged:
    all is ``und``, with a null confidence. An empty table gives an empty result."""
    known, model = train(docs, text_col, declared_col, id_col)
    if not known:
        return docs.withColumn("_language", F.struct(F.lit(UNKNOWN).alias("language"), *[
            F.lit(None).cast("double").alias(c) for c in ("confidence", "from_text")]))
    names, columns = F.lit([*known, UNKNOWN]), docs.columns
    host = F.lower(host) if host is not None else F.lit(None).cast("string")
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), F.coalesce(
        docs[text_col], F.lit("")).alias("text"), primary_language(docs[declared_col]).alias("declared"), host.alias("host")).withColumn(
            "lettered", F.col("text").rlike(r"\p{L}"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                logs = _log_likelihoods(part.column("text"), model)
                kept = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(list(logs), pa.list_(pa.float64()))], [*kept, "logs"])

    def score(columns: list[str]) -> DataFrame:
        part = rows.select(*columns, "text")
        shape = ", ".join([f"{c} {part.schema[c].dataType.simpleString()}" for c in columns] + ["logs array<double>"])
        return part.mapInArrow(scored, shape).filter("logs is not null")

    # What the letters say, summed by host; then the hosts' parents and the whole corpus.
    # Texts without a trigram say nothing. Declarations are judged by texts in a known language.
    says = score(["declared", "host"]).filter(F.array_min("logs") < 0).withColumn("p", _normalised(F.col("logs")))
    is_told = F.array_contains(F.lit(known), F.col("declared"))
    told = F.when(is_told, F.element_at("p", F.array_position(names, F.col("declared")).cast("int")))
    classes = range(len(known) + 1)
    sums = [F.sum(F.get("p", F.lit(i))).alias(f"l{i}") for i in classes]
    hosts = cut(says.groupBy("host").agg(*sums, F.sum(told).alias("right"), F.sum(
        F.when(is_told, 1 - F.get("p", F.lit(len(known))))).alias("told")))
    right, n_told, *overall = hosts.agg(F.sum("right"), F.sum("told"), *[F.sum(f"l{i}") for i in classes]).first()
    trust = ((right or 0) + 1) / ((n_told or 0) + 2)
    total = sum(x or 0 for x in overall)
    prior = F.array(*[F.lit(((x or 0) + 1) / (total + len(classes))) for x in overall])
    own = F.array(*[F.col(f"l{i}") for i in classes])

    def leaning(counts: Column, on: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, on, lambda c, p: (c + PULL * p) / (size + PULL))

    parent = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    parents = hosts.groupBy(parent.alias("parent")).agg(*[F.sum(f"l{i}").alias(f"l{i}") for i in classes]).select(
        "parent", leaning(own, prior).alias("wider"))
    priors = cut(hosts.filter("host is not null").withColumn("parent", parent).join(parents, "parent").select(
        F.col("host").alias("of"), leaning(own, F.col("wider")).alias("prior")))

    found = score(["row", "declared", "host", "lettered"]).join(checked_broadcast(priors, MAX_BROADCAST_HOSTS),
                                                    F.col("host") == F.col("of"), "left")
    others = max(1, len(known) - 1)

    def evidence(language: Column, said: Column, right: float) -> Column:
        """Log likelihood of ``said`` if the text is in ``language``; in none, all are equally likely."""
        return F.when(F.array_contains(F.lit(known), said), F.when(language == said, math.log(right)).when(
            language == UNKNOWN, -math.log(len(known))).otherwise(math.log((1 - right) / others))).otherwise(0.0)

    ending = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])[F.regexp_extract("host", r"([^.]+)$", 1)]
    fused = F.zip_with(F.zip_with("logs", names, lambda x, name: x + evidence(name, F.col("declared"), trust) + evidence(
        name, F.col("ending"), SUFFIX_TRUST)), F.coalesce("prior", prior), lambda x, p: x + F.log(p))
    found = found.withColumn("ending", ending).withColumn("p", _normalised(fused)).withColumn("alone", _normalised(F.col("logs")))
    at = F.array_position("p", F.array_max("p")).cast("int")
    best, rare = F.element_at(names, at), ~F.array_contains(F.lit(known), F.col("declared"))
    best = F.when((best == UNKNOWN) & rare, F.col("declared")).otherwise(best)
    verdict = F.struct(F.when(F.col("lettered"), best).otherwise(UNKNOWN).alias("language"),
                       F.when(F.col("lettered"), F.array_max("p")).otherwise(0.0).alias("confidence"),
                       F.when(F.col("lettered"), F.element_at("alone", at)).otherwise(0.0).alias("from_text"))
    return found.select(*[F.col("row")[c].alias(c) for c in columns], verdict.alias("_language"))


def document_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, language, confidence, from_text) of every document; its source counts as its host."""
    return identify(docs, host=F.col("source")).select("doc_id", "_language.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no known language; all else as it was. Documents that declare a language too
    rare to be known stay.

    If no language is declared anywhere, nothing was judged and all documents stay."""
    judged = identify(docs, host=F.col("source"))
    return judged.filter((F.col("_language.language") != UNKNOWN) | F.col("_language.confidence").isNull()).select(*docs.columns)


def page_languages(pages: DataFrame) -> DataFrame:
    """(page_id, language, confidence, from_text) of every web page, by its visible text, the
    language its markup declares, and its address."""
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)
    plain = pages.select("page_id", visible.alias("text"), declared.alias("lang"),
                         F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1).alias("host"))
    return identify(plain, "page_id", host=F.col("host")).select("page_id", "_language.*")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the corpus."""
    return document_languages(read(spark, folder, "documents"))


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page."""
    return page_languages(read(spark, folder, "pages"))
