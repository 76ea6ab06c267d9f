"""Each text job against a plain Python version, on small made-up rows with odd cases."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsanalytics.llm import (
    components,
    contamination,
    fingerprints,
    language,
    neighbours,
    personal_data,
    pieces,
    quality,
    repeats,
    url_lists,
    warc,
)

SENTENCE = "the quick brown fox jumps over the lazy dog while seven bright stars watch from far above the quiet hill"


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Made-up texts: null, empty, one word, repeats, copies, other scripts, and a long one."""
    texts = [None, "", "word", SENTENCE, SENTENCE, SENTENCE.upper() + "!", "é" * 120, "Und " * 300, "日本語 😀 text",
             SENTENCE + " " + SENTENCE[:60], "x " * 20_000]
    rows = [(i, t, "en", "a", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash string")


def test_repeats_match_a_set_of_seen_strings(odd_texts):
    seen, expected = set(), {}
    for doc, text in [(r.doc_id, (r.text or "").encode()) for r in odd_texts.orderBy("doc_id").collect()]:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 99):
            if text[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(text[s:s + 100])
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[doc] = (len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.repeat_report(odd_texts).collect()}
    assert got == expected
    assert repeats.repeat_report(odd_texts.limit(0)).count() == 0


def test_repeated_rows_count_as_one_text(spark):
    # Made-up texts: two equal rows, and a later one that shares the first half and goes on differently.
    later = SENTENCE + " and then a wholly different ending follows"
    docs = spark.createDataFrame([(1, SENTENCE + " " + "0123456789" * 3), (1, SENTENCE + " " + "0123456789" * 3), (2, later)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in repeats.repeat_report(docs).collect())
    assert got == [(1, 0), (1, 0), (2, len(SENTENCE) + 1)]


def test_crowded_anchors_are_not_indexed_in_one_task(spark, monkeypatch):
    # Made-up texts: one passage that each continues in its own way, and one row that occurs twice.
    texts = [f"{i * 7919 % 1000} {SENTENCE} {SENTENCE[::-1]} {i * 104729 % 9973} ends here" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    expected = sorted(map(tuple, repeats.repeat_report(docs).collect()))
    assert expected[0][2] == expected[1][2] == 0 and all(r[2] >= 2 * len(SENTENCE) for r in expected[2:])
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    listed = []
    through = repeats._crowded_marks
    monkeypatch.setattr(repeats, "_crowded_marks", lambda *a: listed.append(a[1]) or through(*a))
    assert sorted(map(tuple, repeats.repeat_report(docs).collect())) == expected
    rows = [r for m in listed[0].select("edges").collect() for r in m.edges]
    sizes = {r.anchor: sum(x.size + repeats.LENGTH - 1 for x in rows if x.anchor == r.anchor) for r in rows}
    assert max(sizes.values(), default=0) <= 2000


def test_run_index_gives_match_lengths():
    index = repeats.RunIndex([b"abracadabra", b"cadabrac"])
    text = b"abracadabra\0cadabrac\0"
    assert sorted(index.order.tolist()) == list(range(len(text)))
    where = {p: i for i, p in enumerate(index.order.tolist())}
    for p, n in enumerate(index.match_lengths().tolist()):
        if where[p]:
            before = index.order[where[p] - 1]
            assert text[before:before + n] == text[p:p + n] and b"\0" not in text[p:p + n]


def test_contamination_and_removal(spark, odd_texts):
    items = spark.createDataFrame([(1, SENTENCE), (2, "Word!"), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination.contamination_report(odd_texts, items).collect()}
    n = len(SENTENCE.split())
    assert got[0] == (0, 0, 0) and got[2] == (1, 1, 1) and got[3] == got[5] == (n, n, 1) and got[10] == (20_000, 0, 0)
    kept = contamination.drop_contaminated(odd_texts, items)
    assert kept.columns == odd_texts.columns and {r.doc_id for r in kept.collect()} == {0, 1, 6, 7, 8, 10}
    cleaned = {r.doc_id: r.text for r in contamination.remove_passages(odd_texts, items).collect()}
    assert cleaned[2].strip() == "" and cleaned[8] == "日本語 😀 text" and "fox" not in cleaned[5].lower()
    assert not contamination.contamination_report(odd_texts, items.limit(0)).filter("contaminated").count()


def test_personal_data_spans_and_masking(spark):
    # All addresses and numbers are made up for the test.
    texts = ["mail a.b@c.example or +1 (234) 567-8901", "4111 1111 1111 1111 at 10.0.0.256 10.0.0.25", None, "a@b.com_x@d.e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert rows[0].spans == "email:5:18,phone:22:39" and rows[1].spans == "ip:34:43,card:0:19"
    assert rows[2].spans == "" and rows[3].n_email == 2
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["mail [EMAIL] or [PHONE]", "[CARD] at 10.0.0.256 [IP]", None, "[EMAIL][EMAIL]"]


def test_patterns_are_tried_only_on_texts_with_their_signs(spark):
    # All addresses and numbers are made up for the test.
    expected = {"no signs at all": [], "a+b (at) c.d": ["a+b (at) c.d"], "x@y and v1.2.3.4.5": ["1.2.3.4"], "@+.(0": [], "": [], None: [],
                "12(030) 12 34, (030) 12 34 56": ["(030) 12 34 56"], "é\n0301 234 567": ["0301 234 567"], "11.2.3.4 + 5.6.7.8.9": ["11.2.3.4", "5.6.7.8"]}
    found = spark.createDataFrame([(t,) for t in expected], "text string").select("text", personal_data.find_spans(F.col("text")).alias("spans"))
    assert {r.text: [s.value for s in r.spans] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    for pattern in [*personal_data.STRICT.values(), *personal_data.LOOSE.values()]:
        assert plan.count(pattern) == 2  # once for the matches, and where there are any, once for the gaps
    assert all(f", {sign})" in plan for sign in ["@", "+", "at)", "at]"])


def test_pieces_round_trip():
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " a  b ", "x\ny\0", "日本語 😀", SENTENCE, "a" * 3000]
    ids = pieces.encode(pa.array(texts), vocabulary)
    assert pieces.decode(ids, vocabulary).to_pylist() == texts
    assert len(ids[0]) == 0 and len(ids[4]) < len(SENTENCE) / 2


def test_neighbours_equal_vectors_and_unusable_ones(spark):
    rows = [(i, [1.0, 0.5, float(i % 3)]) for i in range(60)] + [(100, None), (150, [0.0] * 3), (200, [float("nan"), 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, v) for v in (3, 6, 9, 12, 15)] + [(50, v) for v in (2, 5, 8, 11, 14)]


def test_simhash_groups(odd_texts):
    rows = fingerprints.near_duplicates(odd_texts).collect()
    prints = {r.id: r.fingerprint % (1 << 64) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along the links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.id: r.component for r in rows} == group and group[1] == 0 and group[4] == 3


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_language_and_quality_held_out(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    found = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("language = lang").count() > 0.98 * docs.count()
    hidden = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    found = language.document_languages(docs.withColumn("lang", F.when(~hidden, F.col("lang")))).join(
        docs.filter(hidden).select("doc_id", "lang"), "doc_id")
    assert found.filter("language = lang").count() > 0.98 * docs.filter(hidden).count() > 0
    scores = quality.quality_scores(docs, labels)
    assert scores.count() == docs.count()
    held = scores.filter("held_out").join(labels, "doc_id")
    assert held.filter("predicted = quality").count() > 0.9 * held.count()


def test_gibberish_and_other_languages_are_dropped_and_clean_texts_stay(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    # Random letters, made up for the test; half of them claim to be English.
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz    "), (40, 400))
    noise = spark.createDataFrame([(-1 - i, "".join(t), "en" if i % 2 else None, "web", 400) for i, t in enumerate(letters)], docs.schema)
    kept = language.keep_identified(docs.unionByName(noise))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    other = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))  # nothing tells of Spanish
    kept = {r.doc_id for r in language.keep_identified(other).select("doc_id").collect()}
    spanish = {r.doc_id for r in docs.filter("lang = 'es'").select("doc_id").collect()}
    assert len(kept & spanish) < 0.1 * len(spanish) and len(kept - spanish) == docs.count() - len(spanish)


def test_rare_languages_are_known(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    rare = docs.filter("lang = 'es'").orderBy("doc_id").limit(8)
    many = docs.filter("lang != 'es'").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(1)))).withColumn(
        "doc_id", F.col("doc_id") + 1_000_000 * F.col("copy")).drop("copy")
    found = language.document_languages(many.unionByName(rare)).join(rare.select("doc_id"), "doc_id", "left_semi")
    assert [r.language for r in found.collect()] == ["es"] * 8


def test_documents_without_any_declaration_stay(odd_texts):
    for nothing in (None, " "):
        undeclared = odd_texts.withColumn("lang", F.lit(nothing).cast("string"))
        assert language.keep_identified(undeclared).count() == odd_texts.count()


def test_url_lists_by_date(spark):
    entries = spark.createDataFrame([("ads.example", "2026-01-02", "block"), ("ads.example", "2026-01-05", None),
                                     ("ads.example/ok/", "2026-01-01", "allow")], "pattern string, listed_on string, verdict string")
    captures = spark.createDataFrame(
        [(1, "http://x.ads.example/a", "2026-01-03"), (2, "http://ads.example/", "2026-01-06"), (3, "http://ads.example/ok/1", "2026-01-03"),
         (4, None, "2026-01-03"), (5, "http://bads.example/", None)], "page_id long, url string, day string").select(
        "page_id", "url", F.col("day").cast("timestamp").alias("fetched_at"))
    got = {r.page_id: r.verdict for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: "block", 2: None, 3: "allow", 4: None, 5: None}


def test_archive_audit_finds_the_damage(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
                                    F.repeat(F.col("id").cast("string"), 400).alias("html"))
    wrong = pages.withColumn("html", F.when(F.col("page_id") == 77, F.repeat(F.lit("78"), 400)).otherwise(F.col("html")))
    a, b = (warc.archive_index(p, files=2) for p in (pages, wrong))
    found = warc.audit(a, b).collect()
    assert len(found) == 1 and found[0].expected != found[0].found
    assert warc.audit(a, a).count() == 0 and re.fullmatch("[0-9a-f]{64}", found[0].expected)


def test_archive_audit_ignores_shifted_records(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
                                    F.repeat(F.col("id").cast("string"), 400).alias("html"))
    shorter = pages.withColumn("html", F.when(F.col("page_id") == 20, F.lit("20")).otherwise(F.col("html")))
    more = spark.createDataFrame([(250, "http://b.example/", "an additional record")], pages.schema)
    a, b = (warc.archive_index(p, files=1) for p in (pages, shorter.filter("page_id != 120").unionByName(more)))
    digests = [r.digest for r in a.orderBy("offset").collect()]
    found = warc.audit(a, b).orderBy("offset").collect()
    assert [r.expected for r in found] == [digests[20], digests[120], None]
    assert [r.found is None for r in found] == [False, True, False]
