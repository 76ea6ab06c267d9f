"""Byte-level BPE encoding and decoding, vectorised over Arrow batches.

Texts are split into words, numbers, punctuation and white space, and each distinct piece of a batch is
looked up once, in two tiers. A minimal perfect hash over the vocabulary finds pieces that are tokens as
they stand. The others are merged from their bytes: a heap yields the pair of neighbours with the lowest
rank, and neighbours are linked, so long pieces take no more than n log n steps. Decoding joins the
tokens' bytes."""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import default_tokenizer_dir, read, slices
from opsanalytics.session import ship_package

LETTER, NUMBER, SPACE, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")  # after an apostrophe
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
KEPT_MERGES = 50_000  # merged pieces a task remembers


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which characters of consecutive texts begin a piece; ``first`` marks the texts' first characters.

    A piece is an ending such as ``'s``; or a run of letters, of numbers or of other characters, with
    one space before it; or white space. Of white space before a run only the last character stands apart."""
    kinds = _classes()[codes]
    new_text = np.r_[first, True, True, True]  # the end counts as one, so that looking ahead is safe
    starts = first | np.r_[True, kinds[1:] != kinds[:-1]]
    blank = kinds == SPACE
    last_blank = np.flatnonzero(blank & ~new_text[1:len(codes) + 1] & ~np.r_[blank[1:], True])
    starts[last_blank] = True
    starts[last_blank[codes[last_blank] == 0x20] + 1] = False
    ahead = np.r_[codes, 0, 0, 0]
    mark = np.flatnonzero(starts & (codes == ord("'")))
    one, two = ahead[mark + 1], ahead[mark + 2]
    short = np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & ~new_text[mark + 1]
    long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in LONG_ENDINGS], axis=0) & ~new_text[mark + 1] & ~new_text[mark + 2]
    starts = np.r_[starts, True, True, True]
    starts[mark[short | long] + 1] = False
    starts[mark[long] + 2] = False
    starts[mark[short] + 2] = starts[mark[long] + 3] = True
    return starts[:len(codes)]


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word of a binary array without empty values."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset: words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    begin, length = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(length.max(), MULTIPLIER))
    place = np.arange(len(data)) - np.repeat(begin, length)
    return _mix(np.add.reduceat((data + np.uint64(1)) * powers[place], begin))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


@dataclass
class Vocabulary:
    """Tokens in the slots of a minimal perfect hash, and what merging and decoding need.

    A word's hash picks a bucket, and the bucket's ``shift`` turns the hash into a slot; negative shifts
    name the slot of a bucket with a single token."""

    shift: np.ndarray
    words: pa.Array  # token in each slot
    ids: np.ndarray  # its id
    longest: int
    ranks: dict[bytes, int]
    raw: pa.Array  # bytes of each id

    def slots(self, h: np.ndarray) -> np.ndarray:
        shift = self.shift[h % np.uint64(len(self.shift))]
        moved = _mix(h + np.abs(shift).astype(np.uint64) * MULTIPLIER) % np.uint64(len(self.ids))
        return np.where(shift < 0, -shift - 1, moved.astype(np.int64))

    def find(self, words: pa.Array) -> np.ndarray:
        """Id of each word that is a token as it stands, else -1."""
        out = np.full(len(words), -1, np.int32)
        short = np.flatnonzero(pc.less_equal(pc.binary_length(words), self.longest).to_numpy(zero_copy_only=False))
        if len(short):
            words = words.take(pa.array(short))
            slots = self.slots(_hashes(words))
            same = pc.equal(self.words.take(pa.array(slots)), words).to_numpy(zero_copy_only=False)
            out[short[same]] = self.ids[slots[same]]
        return out


def build(ranks: dict[bytes, int]) -> Vocabulary:
    """Vocabulary of tokens and their ranks, which are also their ids; all 256 single bytes must be there."""
    if any(bytes([b]) not in ranks for b in range(256)) or b"" in ranks:
        raise ValueError("a byte-level vocabulary needs every single byte as a token, and no empty token")
    tokens = list(ranks)
    h = _hashes(pa.array(tokens, pa.binary()))
    buckets = len(tokens) // 4 + 1
    bucket = (h % np.uint64(buckets)).astype(np.int64)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
    shift, slot_of = np.zeros(buckets, np.int64), np.zeros(len(tokens), np.int64)
    free = np.ones(len(tokens), bool)
    for b in sorted(range(buckets), key=lambda b: -len(members[b])):  # crowded buckets first
        own, tried = members[b], 0
        if len(own) < 2:
            break
        while True:  # the first shift that sends all its tokens to free slots
            moves = np.arange(tried, tried + 64, dtype=np.uint64)[:, None] * MULTIPLIER
            slots = np.sort((_mix(h[own] + moves) % np.uint64(len(tokens))).astype(np.int64), axis=1)
            fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if fits.any():
                break
            tried += 64
            if tried > 1 << 24:
                raise ValueError("two tokens share a hash")
        shift[b] = tried + int(fits.argmax())
        slot_of[own] = (_mix(h[own] + moves[fits.argmax()]) % np.uint64(len(tokens))).astype(np.int64)
        free[slot_of[own]] = False
    single = [b for b in range(buckets) if len(members[b]) == 1]
    for b, slot in zip(single, np.flatnonzero(free).tolist(), strict=True):
        shift[b], slot_of[members[b][0]] = -slot - 1, slot
    by_slot = np.argsort(slot_of)
    ids = np.array(list(ranks.values()), np.int32)
    raw = [b""] * (int(ids.max()) + 1)
    for token, i in ranks.items():
        raw[i] = token
    return Vocabulary(shift, pa.array([tokens[i] for i in by_slot], pa.binary()), ids[by_slot], max(map(len, tokens)),
                      ranks, pa.array(raw, pa.binary()))


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Vocabulary of a rank file: a line for each token, in base 64, with its rank."""
    with open(path, "rb") as lines:
        return build({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word, joining the neighbours of lowest rank, the leftmost first, while any pair has a rank."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n))  # of the token that begins at a place
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = after[at]
        if not 0 < middle < n or after[middle] != end:
            continue  # one of the two has been joined to another since
        after[at], after[middle], before[end] = end, 0, at
        for left, right in ((before[at], end), (at, after[end] if end < n else 0)):
            if left >= 0 and right and (rank := ranks.get(word[left:right])) is not None:
                heapq.heappush(heap, (rank, left, right))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Encodes and decodes with one vocabulary; remembers the pieces it merged last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._short = lru_cache(maxsize=KEPT_MERGES)(lambda word: merge(word, vocabulary.ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for null and empty texts."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        edges = np.r_[characters[piece_starts(codes, begins[characters])], len(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                       [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        found = self.vocabulary.find(pieces.dictionary)
        missed = np.flatnonzero(found < 0)
        merged = [self._short(w) if len(w) <= 64 else merge(w, self.vocabulary.ranks)
                  for w in pieces.dictionary.take(pa.array(missed)).to_pylist()]
        counts = np.ones(len(found), np.int64)
        counts[missed] = [len(m) for m in merged]
        flat = np.repeat(found, counts)
        flat[flat < 0] = [i for m in merged for i in m]
        ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(flat)).take(pieces.indices)
        before = np.r_[0, np.cumsum(counts[pieces.indices.to_numpy()])]
        return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(edges, offsets)].astype(np.int32)), ids.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.vocabulary.raw.take(ids.values)), b"")


def _as_bytes(ids: pa.ListArray) -> pa.Array:
    """Each list of ids as little-endian unsigned 32-bit numbers."""
    offsets = (ids.offsets.to_numpy().astype(np.int64) * 4).astype(np.int32)
    values = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     packed: bool = False) -> DataFrame:
    """(id, n_tokens, token_ids, decoded) of every row.

    ``token_ids`` is an array of numbers, or with ``packed`` their little-endian unsigned 32-bit form.
    ``decoded`` holds the bytes got back from the ids, equal to the text's. Null and empty texts have no
    ids and decode to no bytes; bytes that are not valid UTF-8 are replaced first. Repeated rows stay."""
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(load(rank_file))  # as large as the rank file, whatever the input

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pc.list_value_length(ids).cast(pa.int64()), _as_bytes(ids) if packed else ids, encoder.decode(ids)],
                    ["id", "n_tokens", "token_ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {kind}, n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded binary")


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes decoded from them."""
    rank_file = rank_file or os.path.join(default_tokenizer_dir(), "byte_bpe_50k.tiktoken")
    return encode_documents(docs, rank_file, packed=True).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    return token_digests(read(spark, folder, "documents"))
