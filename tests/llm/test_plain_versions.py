"""Text jobs against brute force: whole small tables, and made-up rows with nulls, ties, repeats and clashing columns."""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from opsanalytics.llm import contamination, fingerprints, neighbours, personal_data, pieces, quality, url_lists, warc


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_contamination_matches_a_scan_of_all_windows(spark, sf, odd):
    for folder in (sf, odd):
        split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        items = {}
        for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
            words = split.findall(lower(r.text or ""))
            for i in range(max(1, len(words) - 9) if words else 0):
                items.setdefault(tuple(words[i:i + 10]), set()).add(str(r.item_id))
        sizes = {len(w) for w in items}
        expected = {}
        for doc, text in texts_of(spark, folder).items():
            words, hit, found = split.findall(lower(text)), set(), set()
            for size in sizes:
                for i in range(len(words) - size + 1):
                    if (w := tuple(words[i:i + size])) in items:
                        hit.update(range(i, i + size))
                        found |= items[w]
            expected[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
        got = contamination.contamination_report_job(spark, folder).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in got} == expected and any(e[4] for e in expected.values())


def test_contamination_by_a_large_benchmark(spark, sf, odd):
    for folder in (sf, odd):
        docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        docs = docs.unionByName(docs.limit(3))
        small, shuffled = (Counter(map(str, contamination.find_contamination(docs, benchmark, max_broadcast=n).collect()))
                           for n in (10**6, 0))
        assert small == shuffled and any("start" in row for row in small)
    assert contamination.find_contamination(docs, benchmark.limit(0), max_broadcast=-1).filter("size(hits) = 0").count() == docs.count()


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_strict_personal_data_matches_plain_patterns(spark, sf):
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
             ("ip", r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9](?:[\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15)]
    got = {r.doc_id: r for r in personal_data.personal_data_report_job(spark, sf).collect()}
    for doc, text in texts_of(spark, sf).items():
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m[0], re.sub("[^0-9]", "", m[0]))]
                 for kind, pattern, good in rules]
        r = got[doc]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()


def test_fingerprints_match_plain_votes(spark, odd):
    got = {r.doc_id: r.fingerprint for r in fingerprints.near_duplicate_report_job(spark, odd).collect()}
    for doc, text in texts_of(spark, odd).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        votes = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        assert int(got[doc], 16) == sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.near_duplicate_report(empty).count() == 0 and fingerprints.keep_one_of_each(empty).count() == 0


def test_nearest_neighbours_recall_and_odd_tables(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").orderBy("vec_id").collect()
        ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        found = {}
        for r in neighbours.nearest_job(spark, f"{data_root}/{scale}").collect():
            found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        right = 0
        for q in np.flatnonzero(ids % 50 == 0):
            near = x @ x[q]
            near[q] = -2
            right += len(set(ids[np.argsort(-near)[:5]].tolist()) & set(found[int(ids[q])].values()))
        assert right >= 0.9 * 5 * len(found) > 0
    odd = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 2), (1, [1.0, 1.0], 3), (None, [1.0, 0.0], 4)],
                                "vec_id long, embedding array<double>, score int")
    assert [tuple(r)[:3] for r in neighbours.nearest(odd, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(odd.limit(0), F.col("vec_id") == 0).count() == 0


def test_url_lists_match_a_plain_search(spark):
    # Made-up entries and captures, with two entries for one day, a repeated row and a clashing column.
    entries = [("a.example", "2026-01-01", "block"), ("a.example", "2026-01-01", "allow"), ("a.example", "2026-01-10", None),
               ("x.a.example", "2026-01-05", "review"), ("a.example/ads/", "2026-01-03", "block"), ("example", "2026-01-20", "allow"),
               (None, "2026-01-01", "block"), ("b.example", None, "block"), ("a.example", "2026-01-01", "block")]
    urls = ["http://a.example/ads/x", "https://x.a.example/", "http://y.x.a.example:80/ads/", "http://b.example/", "a.example", None, "http://ba.example/"]
    captures = [(10 * u + d, url, f"2026-01-{d:02}", "clash") for u, url in enumerate(urls) for d in (1, 4, 6, 9, 10, 25)]
    held = {}
    for p, day, verdict in entries:
        if p and day:
            held.setdefault(p, {}).setdefault(day, []).append(verdict)

    def judged(url, day):
        host, path = re.match(r"https?://([^/:]+)(?::\d+)?(.*)", url or "").groups() if (url or "").startswith("http") else ("", "")
        found = []
        for p, days in held.items():
            name, _, folder = p.partition("/")
            covers = host == name and path.startswith("/" + folder) if folder else host == name or host.endswith("." + name)
            if host and covers and (past := [d for d in days if d <= day]):
                verdict = max((v for v in days[max(past)] if v), default=None)
                found += [(len(p), p, verdict)] if verdict else []
        return max(found)[2] if found else None

    frame = spark.createDataFrame([*captures, captures[0]], "page_id long, url string, day string, pattern string").withColumn(
        "fetched_at", F.col("day").cast("timestamp"))
    lists = spark.createDataFrame(entries, "pattern string, listed_on string, verdict string")
    for most in (1000, 0):  # intervals that may be broadcast
        got = Counter((r.page_id, r.verdict) for r in url_lists.judge_captures(frame, lists, max_broadcast=most).collect())
        assert got == Counter((i, judged(url, day)) for i, url, day, _ in [*captures, captures[0]])
    assert url_lists.judge_captures(frame.limit(0), lists).count() == 0
    assert url_lists.judge_captures(frame, lists.limit(0)).filter("verdict is not null").count() == 0


def test_quality_beats_a_constant_and_scores_every_row(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "x"), (-1, None)], "doc_id long, text string")
    scores = quality.quality_scores(docs.select("doc_id", "text").unionByName(odd), labels).cache()
    assert scores.count() == docs.count() + 4 and scores.filter("score between 0 and 1 and predicted = int(score >= 0.3)").count() == scores.count()
    held = scores.filter("held_out").join(labels.filter("quality in (0, 1)"), "doc_id")
    low, n = held.filter("quality = 0").count(), held.count()
    assert held.filter("predicted != quality").count() < 0.3 * low and n > 100
    assert quality.quality_scores(odd, labels.limit(0)).filter("score = 0.5").count() == 4


def test_archive_audit_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "http://a.example/", "x"), (2, "", "")], "page_id long, url string, html string")
    index = warc.archive_index(pages, files=1)
    assert index.count() == 4 and warc.audit(index, index).count() == 0
    assert warc.audit(index, warc.archive_index(pages.limit(0), files=1)).filter("found is null").count() == 4
    assert warc.archive_index(pages.limit(0)).count() == 0


def test_piece_table_round_trip(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: r for r in pieces.token_table(docs).collect()}
    for doc, text in texts_of(spark, sf).items():
        assert got[doc].decoded_sha256 == hashlib.sha256(text.replace("▁", " ").encode()).hexdigest()
        assert got[doc].n_tokens == len(got[doc].token_ids)
