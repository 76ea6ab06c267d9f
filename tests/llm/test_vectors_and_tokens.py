"""Clustering, hard negatives and byte pairs against plain versions, on small made-up rows with odd cases."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsanalytics.llm import byte_pairs, centroids, hard_negatives

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors: random ones of four labels, equal ones, and ones that cannot be used."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.2, 64).tolist(), int(i % 4), "clash") for i in range(330)]
    rows += [(i, rows[1][1], i % 3, "clash") for i in range(330, 420)]
    bad = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("-inf")], [1e30] * 64]
    rows += [(1000 + 100 * i, v, 1, "clash") for i, v in enumerate(bad)] + [(2000, rows[0][1], None, "clash"), (2100, [0.0] * 64, 1, "clash")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cluster string")


def whole(vector, scale):
    """Components as whole numbers, or None if the vector cannot be used."""
    if vector is None or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def test_clusters_match_plain_rounds(odd_vectors):
    usable = {r.vec_id: v for r in odd_vectors.collect() if (v := whole(r.embedding, 64)) and len(v) == 64}
    first = sorted(usable, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    ids, x, centers = list(usable), np.array(list(usable.values())), np.array([usable[i] for i in first])
    for last in (False, False, False, True):
        distance = ((x[:, None] - centers) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in [] if last else set(cluster.tolist()):
            centers[c] = [int(t) // int((cluster == c).sum()) for t in x[cluster == c].sum(axis=0)]
    near = distance.min(axis=1)
    expected = {(i, int(c), int(d), int(near[cluster == c].sum()), int(near.sum()),
                 hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for i, c, d in zip(ids, cluster, near, strict=True)}
    got = centroids.cluster_report(odd_vectors).collect()
    assert len(got) == len(ids) and set(map(tuple, got)) == expected


def test_few_or_no_vectors_make_few_or_no_clusters(odd_vectors):
    few = odd_vectors.filter("vec_id in (7, 330, 331)")
    rows = centroids.cluster_report(few.unionByName(few)).collect()
    assert len(rows) == 6 and {r.distance for r in rows} == {0} and len({r.cluster for r in rows}) == 2
    assert centroids.cluster_report(odd_vectors.limit(0)).count() == 0


def test_planes_give_exact_products():
    rng = np.random.default_rng(2)
    x, y = rng.integers(-(1 << 26), 1 << 26, (2, 50, 64))
    planes, other = centroids.pack(x, 27), centroids.pack(y, 27)
    assert (centroids.dot(planes, other, centroids.plane_weights(27)) == (x * y).sum(axis=1)).all()


def plain_negatives(rows, is_anchor):
    out = []
    for anchor, label, x in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i, other == label) for i, other, y in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2]][:5]:
            close = [(n, i) for n, i, same in ranked if not same and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(close[:5])]
    return sorted(out)


@pytest.mark.parametrize("block", [10_000, 37])
def test_hard_negatives_match_a_full_ranking(odd_vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    vectors = odd_vectors.filter("size(embedding) = 64 or embedding is null")
    rows = [(r.vec_id, r.label, v) for r in vectors.collect() if r.label is not None and (v := whole(r.embedding, 256))]
    got = hard_negatives.hard_negatives(vectors.unionByName(vectors.limit(50)), F.col("id") % 30 == 0)
    expected = plain_negatives(rows, lambda i: i % 30 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_no_hard_negatives_without_rows_or_positives(spark, odd_vectors):
    assert hard_negatives.hard_negatives(odd_vectors.limit(0), F.col("id") % 30 == 0).count() == 0
    apart = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0, 2.0]), (2, 3, None)], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.hard_negatives(apart, F.col("id") == 0).count() == 0


def test_hash_finds_every_token_and_nothing_else():
    vocabulary = byte_pairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert vocabulary.find(pa.array(vocabulary.ranks, pa.binary())).tolist() == list(vocabulary.ranks.values())
    others = [t + b"\0~" for t in vocabulary.ranks] + [b"x" * 5000]
    assert (vocabulary.find(pa.array(others, pa.binary())) == -1).all()
    with pytest.raises(ValueError):
        byte_pairs.build({b"a": 0})


def test_byte_pairs_match_the_common_library(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.load(path).ranks
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    random.seed(4)
    signs = "  \n\t''strevmldé12٣日😀.,- 　S"
    texts = ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 20_000, " " * 3000 + "x", "ab" * 5000, "'", "it's 'll we'LL", "<|endoftext|>", texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r.id: r for r in byte_pairs.encode_documents(docs, path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == plain.encode_ordinary(text or "") and rows[i].n_tokens == len(rows[i].token_ids)
        assert rows[i].decoded == (text or "").encode()
    for r in byte_pairs.token_digests(docs).collect():
        ids = np.array(rows[r.doc_id].token_ids, "<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256) == (rows[r.doc_id].n_tokens, hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_pairs.token_digests(docs.limit(0)).count() == 0
