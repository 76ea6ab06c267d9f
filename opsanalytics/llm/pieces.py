"""SentencePiece encoding and decoding with a unigram model, vectorised over Arrow batches.

A text is cut where no piece can span, mainly before each white-space marker. The distinct units of
a batch are then segmented together: step by step along their bytes, all units walk a double-array
trie of the pieces at once, and the segmentation of greatest summed log score is kept (Viterbi).
A character that no piece covers becomes its bytes. Decoding joins the pieces' bytes and turns
markers back into spaces. Each task holds the trie and one slice of text."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm.common import default_tokenizer_dir, read, slices
from opsanalytics.session import ship_package

MARKER = "▁".encode()  # stands for a space
UNKNOWN_PENALTY = 10.0  # below the worst piece, for a character spelled in bytes


@dataclass
class Vocabulary:
    """Pieces as a double-array trie with their log scores, and the tables decoding needs.

    From state ``s``, byte ``c`` leads to ``base[s] + c`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1
    score: np.ndarray  # by id
    byte_id: np.ndarray  # id of the piece that stands for a byte
    raw: pa.Array  # bytes of each piece, markers as spaces; empty for control pieces
    joint: np.ndarray  # [a, b]: some piece has byte b right after byte a
    marker_inside: bool  # some piece has a marker after another character


def build_trie(pieces: list[bytes], ids: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double array (base, check, piece) of ``pieces``: each state's children are placed at the
    first free offset that fits them all."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, i in zip(pieces, ids, strict=True):
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][c]
        ends[node] = i
    free, offset = np.ones(2 * len(children) + 1024, bool), np.zeros(len(children), np.int64)
    free[0] = False
    start, kids_before = 1, 0
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):  # the most children first
        codes = np.array(sorted(children[node]), np.int64)
        if not len(codes):
            break
        if len(codes) != kids_before:  # fewer children may fit further ahead
            start, kids_before = int(free.argmax()), len(codes)
        if len(codes) == 1:
            while not free[start] or start <= codes[0]:
                start += 1
            offset[node] = start - codes[0]
        else:
            while not (fits := free[np.arange(start, start + 256)[:, None] + codes].all(axis=1)).any():
                start += 256
                if start + 1024 > len(free):
                    free = np.r_[free, np.ones(len(free), bool)]
            start += int(fits.argmax())
            offset[node] = start
        free[offset[node] + codes] = False
    size = len(free) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    state = np.zeros(len(children), np.int64)
    for node, kids in enumerate(children):  # parents come before their children
        base[state[node]], piece[state[node]] = offset[node], ends[node]
        for c, kid in kids.items():
            state[kid] = offset[node] + c
            check[state[kid]] = state[node]
    return base, check, piece


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Vocabulary of a SentencePiece model file with byte fallback; its scores count as log scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(n)]
    byte_id, raw, normal = np.full(256, -1, np.int32), [b""] * n, []
    for i, name in enumerate(names):
        if model.is_byte(i):
            raw[i] = bytes([int(name[3:5], 16)])
            byte_id[raw[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            raw[i] = name.encode().replace(MARKER, b" ")
            normal.append(i)
    texts = [names[i].encode() for i in normal]
    joint = np.zeros((256, 256), bool)
    for text in texts:
        joint[list(text[:-1]), list(text[1:])] = True
    score = np.array([model.get_score(i) for i in range(n)])
    return Vocabulary(*build_trie(texts, normal), score, byte_id, pa.array(raw, pa.binary()), joint,
                      any("▁" in names[i].lstrip("▁") for i in normal))


def _segment(units: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each unit: all ids in order, and the number of ids of each unit."""
    offsets = np.frombuffer(units.buffers()[1], np.int32)[units.offset: units.offset + len(units) + 1].astype(np.int64)
    data = np.frombuffer(units.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    begin = offsets[:-1] - offsets[0] + np.arange(len(units))  # one more place than bytes: positions between them
    length = np.diff(offsets)
    text = np.zeros(len(data) + len(units) + 1, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(units)), length)] = data
    best = np.full(len(text), -np.inf)
    came = np.zeros(len(text), np.int64)
    by = np.full(len(text), -1, np.int32)
    best[begin] = 0
    end = begin + length
    lead = np.ones(256, np.int64)  # bytes of the character that a byte begins
    lead[0xC0:0xE0], lead[0xE0:0xF0], lead[0xF0:] = 2, 3, 4
    unknown = v.score.min() - UNKNOWN_PENALTY
    order = np.argsort(-length, kind="stable")
    begin, end, length = begin[order], end[order], length[order]
    for step in range(int(length[0]) if len(length) else 0):
        live = int(np.searchsorted(-length, -step))  # units longer than ``step``
        at = begin[:live] + step
        keep = best[at] > -np.inf
        start, stop = at[keep], end[:live][keep]
        one = np.minimum(start + lead[text[start]], stop)
        whole = np.zeros(len(start), bool)  # a piece of exactly one character was found
        pos, state, row = start, np.zeros(len(start), np.int64), np.arange(len(start))
        while len(pos):
            to = v.base[state] + text[pos]
            ok = (v.check[to] == state) & (pos < stop[row])
            pos, state, row = pos[ok] + 1, to[ok], row[ok]
            found = v.piece[state]
            got = np.flatnonzero(found >= 0)
            reached, source = pos[got], row[got]
            whole[source[reached == one[source]]] = True
            total = best[start[source]] + v.score[found[got]]
            better = total > best[reached]
            where = reached[better]
            best[where], came[where], by[where] = total[better], start[source[better]], found[got[better]]
        bare = np.flatnonzero(~whole)
        total = best[start[bare]] + unknown
        better = total > best[one[bare]]
        where = one[bare[better]]
        best[where], came[where], by[where] = total[better], start[bare[better]], -1
    # Walk back from the ends; a character without a piece yields its bytes.
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    first, pos = begin[inverse], end[inverse]
    last = np.zeros(len(text), bool)
    unit = np.flatnonzero(pos > first)
    pos = pos[unit]
    while len(unit):
        last[pos] = True
        pos = came[pos]
        more = pos > first[unit]
        unit, pos = unit[more], pos[more]
    ends = np.flatnonzero(last)
    width = np.where(by[ends] >= 0, 1, ends - came[ends])
    from_byte = np.repeat(came[ends], width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    ids = np.where(np.repeat(by[ends] >= 0, width), np.repeat(by[ends], width), v.byte_id[text[from_byte]])
    counts = np.bincount(np.searchsorted(first, ends, "right") - 1, weights=width, minlength=len(units)).astype(np.int64)
    return ids.astype(np.int32), counts


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for ``count`` places, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def encode(texts: pa.Array, v: Vocabulary) -> pa.ListArray:
    """Piece ids of each text; none for null and empty texts."""
    marked = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), " ", "▁")
    marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise("▁", marked, ""))
    marked = (marked.combine_chunks() if isinstance(marked, pa.ChunkedArray) else marked).cast(pa.binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset: marked.offset + len(marked) + 1].astype(np.int64)
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    follows = (data[1:] & 0xC0) == 0x80  # inside a character
    cuts[1:-1] |= ~v.joint[data[:-1], data[1:]] & ~follows
    if not v.marker_inside:
        mark = np.zeros(len(data), bool)
        mark[:-2] = (data[:-2] == MARKER[0]) & (data[1:-1] == MARKER[1]) & (data[2:] == MARKER[2])
        cuts[3:-1] |= mark[3:] & ~mark[:-3]
    edges = np.flatnonzero(cuts)
    units = pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                  [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    ids, counts = _segment(units.dictionary, v)
    of = units.indices.to_numpy()
    flat = ids[_ragged((np.cumsum(counts) - counts)[of], counts[of])]
    before = np.r_[0, np.cumsum(counts[of])]
    return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(edges, offsets)].astype(np.int32)), pa.array(flat))


def decode(ids: pa.ListArray, v: Vocabulary) -> pa.Array:
    """Texts of lists of piece ids, the space before the first word dropped; invalid bytes are replaced."""
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, v.raw.take(ids.flatten())), b"")
    return pa.array([t.removeprefix(b" ").decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def _model_on_executors(spark: SparkSession, path: str) -> str:
    """Send the model file to every executor; the name to open it by there."""
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids, n_tokens, decoded) of every row.

    ``decoded`` is the text got back from the ids, equal to the input but for the white-space marker ``▁``
    itself, which comes back as a space. Null
    and empty texts have no ids and decode to an empty text. Repeated rows stay."""
    name = _model_on_executors(docs.sparkSession, model_file)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encode(part.column("text"), vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), ids, pc.list_value_length(ids), decode(ids, vocabulary)],
                    ["id", "token_ids", "n_tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {kind}, token_ids array<int>, n_tokens int, decoded string")


def token_table(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, and a digest of the text decoded from them."""
    model_file = model_file or os.path.join(default_tokenizer_dir(), "piece_bpe_32k.model")
    return encode_documents(docs, model_file).select(
        F.col("id").alias("doc_id"), "token_ids", "n_tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of the corpus."""
    return token_table(read(spark, folder, "documents"))
