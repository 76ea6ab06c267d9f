"""Personal data in texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these spans
always count. Looser patterns propose further spans. Three labelers vote on every span: the strict
pattern, a gazetteer (name endings, dialling codes, card issuers, routable networks) and the
words before it. Expectation-maximisation over the counts of all vote combinations estimates how reliable
each labeler is, and the resulting probabilities train a logistic classifier of spans, which
decides on the proposed ones that both other labelers vote for: digits that merely look like a number
to call, such as dates and order numbers, stay. Spark counts the combinations over the whole corpus; there are at
most a few hundred, whatever its size, and the model is fitted to those counts. The model is then
an ordinary column expression: texts are scanned twice and never shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import let, read

KINDS = ["email", "ip", "card", "phone"]
# Starts are tied to the beginning of a run and runs are never given back, which finds the same
# leftmost matches as the plain pattern in time linear in the text. Patterns of numbers begin with
# the sign itself and look back after it, so that all other characters are passed over quickly.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Proposals: addresses with the signs spelled out, and national phone numbers.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"[(0](?<![0-9A-Za-z+.(-].)(?:(?<=\()[0-9]{2,5}\)|(?<=0)[0-9]{1,4})[ ./-]?[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}+(?![0-9])",
}
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|example)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|2[2-5][0-9]\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0)",
}
CUES = {
    "email": r"(?:e-?mail|mailto|contact|write to|schreib|contacto|courriel)",
    "ip": r"(?:\bip\b|address|host|server|adresse|login from)",
    "card": r"(?:card|visa|mastercard|amex|karte|carte|tarjeta|payment)",
    "phone": r"(?:phone|tel\b|tel\.|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono|whatsapp)",
}
OTHER_CUES = r"(?:version|isbn|order|invoice|ticket|serial|page|article|part no|bestellung|commande|pedido)"
CONTEXT = 40  # characters before a span in which cues count
# Probability from which a proposed span is accepted.
ACCEPT = 0.7
SPAN = "struct<kind:int,start:int,end:int,value:string,strict:boolean>"
VOTES = ["pattern", "gazetteer", "context"]


def _matches(text: Column, pattern: str, kind: int, strict: bool, possible: Column) -> Column:
    """Leftmost non-overlapping matches with their code point offsets, end exclusive.

    ``possible``: false where the text lacks a sign that every match has; the pattern is not tried there."""
    empty = F.array().cast(f"array<{SPAN}>")

    def add(acc: Column, piece: Column) -> Column:
        start = acc["end"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), F.lit(strict).alias("strict"))
        return F.struct(end.alias("end"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def located(values: Column) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        start = F.struct(F.lit(0).alias("end"), empty.alias("spans"))
        spans = F.aggregate(pieces, start, add, lambda acc: F.filter(acc["spans"], lambda s: s["value"].isNotNull()))
        return F.when(F.size(values) > 0, spans).otherwise(empty)

    return F.when(possible, let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Check sum of card numbers: from the right, every second digit doubled, digits summed."""
    digits = F.split(F.reverse(_digits(value)), "")

    def worth(digit: Column, i: Column) -> Column:
        d = digit.try_cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(digits, worth), F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return total % 10 == 0


def _valid(span: Column) -> Column:
    size = F.length(_digits(span["value"]))
    return F.when(span["kind"] == 1, span["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")).when(
        span["kind"] == 2, size.between(16, 19) & _passes_luhn(span["value"])).when(
        span["kind"] == 3, size.between(8, 15)).otherwise(True)


def find_spans(text: Column) -> Column:
    """All strict spans, then the proposed ones that overlap none of them; by kind, then start."""
    text = F.coalesce(text, F.lit(""))

    def spans(digits: Column) -> Column:
        signs = {"email": text.contains("@"), "ip": digits, "card": digits, "phone": text.contains("+")}
        loose_signs = {"email": text.contains("at)") | text.contains("at]"), "phone": digits}
        strict = F.filter(F.concat(*[_matches(text, STRICT[k], i, True, signs[k]) for i, k in enumerate(KINDS)]), _valid)
        loose = F.filter(F.concat(*[_matches(text, LOOSE[k], i, False, loose_signs[k]) for i, k in enumerate(KINDS) if k in LOOSE]), _valid)
        return let(strict, lambda sure: F.concat(sure, F.filter(
            loose, lambda x: ~F.exists(sure, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))))

    return let(text.rlike("[0-9]"), spans)


def _by_kind(span: Column, patterns: dict[str, str], text: Column) -> Column:
    return F.coalesce(*[F.when(span["kind"] == i, text.rlike(patterns[k])) for i, k in enumerate(KINDS)])


def _features(span: Column, text: Column) -> Column:
    """Votes (1 for, -1 against, 0 none) and the shape of a span."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                                 F.least(span["start"], F.lit(CONTEXT))))
    context = F.when(_by_kind(span, CUES, before), 1).when(before.rlike(OTHER_CUES), -1).otherwise(0)
    return F.struct(
        span["kind"].alias("kind"), F.when(span["strict"], 1).otherwise(-1).alias("pattern"),
        F.when(_by_kind(span, GAZETTEER, span["value"]), 1).otherwise(-1).alias("gazetteer"), context.alias("context"),
        F.when(span["value"].rlike("[ ()-]"), 1).otherwise(0).alias("parted"))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def label_model(cells: list[dict], rounds: int = 50) -> list[float]:
    """Probability that the spans of each cell are personal data, by expectation-maximisation.

    A labeler has one unknown, how often its votes are right; a kind has another, the share of
    its spans that are personal data. ``cells``: vote combinations with their counts ``n``."""
    right = dict.fromkeys(VOTES, 0.8)
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    belief = [0.5] * len(cells)
    for _ in range(rounds):
        for i, c in enumerate(cells):
            odds = math.log(share[c["kind"]] / (1 - share[c["kind"]]))
            odds += sum(c[v] * math.log(right[v] / (1 - right[v])) for v in VOTES)
            belief[i] = _sigmoid(odds)
        # One made-up right and wrong vote keep the estimates inside (0, 1).
        for v in VOTES:
            agreed = sum(c["n"] * (b if c[v] > 0 else 1 - b) for c, b in zip(cells, belief, strict=True) if c[v])
            right[v] = (agreed + 1) / (sum(c["n"] for c in cells if c[v]) + 2)
        for k in share:
            own = [(c["n"], b) for c, b in zip(cells, belief, strict=True) if c["kind"] == k]
            share[k] = (sum(n * b for n, b in own) + 1) / (sum(n for n, _ in own) + 2)
    return belief


def _inputs(cell) -> list:
    """What the classifier weighs; works on a cell's numbers and on a span's columns alike."""
    return [cell[v] for v in [*VOTES, "parted"]]


def train_classifier(cells: list[dict], steps: int = 300, rate: float = 0.5) -> list[float]:
    """Weights of a logistic classifier (intercept first) fitted to the label model's beliefs."""
    beliefs, total = label_model(cells), sum(c["n"] for c in cells) or 1
    weights = [0.0] * (len(VOTES) + 2)
    # Cells count by the root of their size, so that rare combinations are learned too.
    mass = [math.sqrt(c["n"] / total) for c in cells]
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for c, b, m in zip(cells, beliefs, mass, strict=True):
            x = [1, *_inputs(c)]
            gap = m * (_sigmoid(sum(w * y for w, y in zip(weights, x, strict=True))) - b)
            slope = [s + gap * y for s, y in zip(slope, x, strict=True)]
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _probability(weights: list[float], features: Column) -> Column:
    z = sum((w * x for w, x in zip(weights[1:], _inputs(features), strict=True)), F.lit(weights[0]))
    return 1 / (1 + F.exp(-z))


def fit(docs: DataFrame, text_col: str = "text") -> list[float]:
    """The span classifier for this corpus, from the vote counts over all of its texts."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("spans", find_spans(F.col("text")))
    votes = texts.select(F.explode_outer(F.transform("spans", lambda s: _features(s, F.col("text")))).alias("f"))
    counts = votes.filter("f is not null").groupBy("f").count().collect()  # a few hundred combinations at most
    return train_classifier([r["f"].asDict() | {"n": r["count"]} for r in sorted(counts, key=lambda r: tuple(r["f"]))])


def personal_spans(text: Column, weights: list[float]) -> Column:
    """Spans of personal data in ``text``, by kind and start: strict ones and accepted proposals."""
    text = F.coalesce(text, F.lit(""))

    def accepted(span: Column) -> Column:
        return let(_features(span, text), lambda f: (f["gazetteer"] > 0) & (f["context"] > 0) & (_probability(weights, f) >= ACCEPT))

    return F.sort_array(F.filter(find_spans(text), lambda s: s["strict"] | accepted(s)))


def _listed(spans: Column) -> Column:
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: strict spans counted by kind, a digest of them, and all spans as text.

    Null and empty texts have none; each input row gives one row, repeated rows too, and an empty table none.
    Texts are read whole, however long; other columns are ignored."""
    found = docs.select("doc_id", personal_spans(F.col("text"), fit(docs)).alias("found")).withColumn(
        "base", F.filter("found", lambda s: s["strict"]))
    counts = [F.size(_of_kind(F.col("base"), i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are one."""
    names = F.lit([f"[{k.upper()}]" for k in KINDS])

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, s["start"] - acc["end"])
        parts = F.when(s["start"] < acc["end"], acc["parts"]).otherwise(
            F.concat(acc["parts"], F.array(gap, F.get(names, s["kind"]))))
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"), parts.alias("parts"))

    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        a["kind"] - b["kind"]))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(by_start, start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` masked; rows, order and other columns stay."""
    weights = fit(docs, text_col)
    return docs.withColumn(text_col, let(personal_spans(F.col(text_col), weights), lambda s: mask(F.col(text_col), s)))


def personal_data_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data_report(read(spark, folder, "documents"))
