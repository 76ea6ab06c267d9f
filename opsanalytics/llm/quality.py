"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of the labelled texts. Every path from a root to a node is a
rule: a conjunction of simple comparisons. A logistic regression with an L1 penalty keeps the few
rules that matter, and the model is compiled into one Spark column expression over the statistics."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut, read

TREES, DEPTH, PENALTY, SEED = 12, 3, 0.001, 11
ACCEPT = 0.3  # score from which a text counts as good


def statistics(text: Column) -> dict[str, Column]:
    """What a score may depend on: shares and means over the whole text, all defined for empty ones."""
    text = F.coalesce(text, F.lit(""))
    size, tokens = F.greatest(F.length(text), F.lit(1)), F.split(text, " ")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    lines = F.split(text, "\n")
    return {
        "log_chars": F.log(size), "plain": share(r"[\p{L}\p{N}\s.,]+"), "capitals": share(r"\p{Lu}+"),
        "word_chars": size / F.size(tokens), "distinct_words": F.size(F.array_distinct(tokens)) / F.size(tokens),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "sentence_words": F.size(tokens) / (1 + F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))),
    }


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> set[Rule]:
    """The conjunctions that lead to each node below the root of a tree, as the tree prints itself:
    one line a branch, deeper branches further in."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(m[1])] + [(len(m[1]), (int(m[2]), m[3], float(m[4])))]
            rules.add(tuple(sorted(p[1] for p in path)))
    return rules


def _holds(rule: Rule, stats: list[Column]) -> Column:
    out = F.lit(True)
    for feature, sign, value in rule:
        out &= stats[feature] <= value if sign == "<=" else stats[feature] > value
    return out


def fit(rows: DataFrame, features: list[str], label: str) -> Callable[[list[Column]], Column]:
    """Score (0 to 1) as a function of the statistics, learned from the rows with a 0 or 1 in ``label``.

    Without labels the score is 0.5; with one kind of label only, that label."""
    rows = rows.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"),
                                                       F.array(*features).alias("stats"))
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low is None or low == high:
        constant = 0.5 if low is None else low
        return lambda stats: F.lit(constant)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector("stats").alias("features")))
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    held = F.array(*[_holds(r, [F.col("stats")[i] for i in range(len(features))]).cast("double") for r in rules])
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    kept = [(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]

    def score(stats: list[Column]) -> Column:
        z = sum((F.when(_holds(r, stats), w).otherwise(0.0) for r, w in kept), F.lit(float(model.intercept)))
        return 1 / (1 + F.exp(-z))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    A fifth of the ids, chosen by checksum, is held out: their labels are never learned. Null and
    empty texts are scored by their statistics like any other; rows with a null id are scored and
    count as not held out; repeated rows stay."""
    stats = statistics(F.col("text"))
    rows = cut(docs.select("doc_id", (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(1)) % 5 == 0).alias(
        "held_out"), *[c.cast("double").alias(n) for n, c in stats.items()]))
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("quality"))
    learned = cut(rows.filter(~F.col("held_out")).join(known, F.col("doc_id") == F.col("labelled")))
    score = fit(learned, list(stats), "quality")([F.col(n) for n in stats])
    return rows.select("doc_id", "held_out", score.cast("double").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the corpus, learned from its labelled part."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
