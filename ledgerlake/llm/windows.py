"""Finding fixed-length windows that recur anywhere in a corpus.

Documents are sequences of tokens, bytes or words. Every window of ``length``
tokens is represented by the least of the hashed shorter runs inside it, its
anchor, so equal windows always have equal anchors, wherever they stand. The
consecutive windows that share one anchor form a stretch. Only a few numbers
per stretch are shuffled:

1. anchors seen once in the corpus are dropped;
2. stretches equal as a whole are settled by counting;
3. where stretches share an anchor but differ (the edges of a repeated
   passage), one of each kind has its text compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, slices

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
BYTE_CODES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
PLACE = np.uint64((1 << 28) - 1)  # low bits of an anchor's key hold its place


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1)
            steps = lambda x: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, x)])
            self.up, self.down = steps(BASE), steps(INVERSE)


POWERS = Powers()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    POWERS.reach(len(codes) + 1)
    return np.r_[np.uint64(0), np.cumsum(codes * POWERS.up[:len(codes)], dtype=np.uint64)]


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of token runs that depend on their tokens alone."""
    return mix((sums[end] - sums[start]) * POWERS.down[start])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes; words are parted by space,
    tab, line feed, vertical tab, form feed and carriage return."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.r_[False, (raw != 32) & ((raw < 9) | (raw > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def byte_codes(data: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(data, np.uint8)]


def word_codes(data: bytes) -> np.ndarray:
    start, end = word_spans(data)
    return span_hashes(prefix_sums(byte_codes(data)), start, end)


def stretches(codes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """start, windows, repeats, anchor hash and content hash of each stretch.

    A stretch repeated back to back, as in text that repeats one word, is
    given once with its number of repeats.
    """
    if len(codes) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    sums = prefix_sums(codes)
    places = np.arange(len(codes) - anchor + 1)
    runs = span_hashes(sums, places, places + anchor)
    least = (runs & ~PLACE) | places.astype(np.uint64)
    width, span = length - anchor + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & PLACE).astype(np.int64)
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[start, len(at)])
    key, content = runs[at[start]], span_hashes(sums, start, start + count - 1 + length)
    new = np.flatnonzero(np.r_[True, (content[1:] != content[:-1]) | (count[1:] != count[:-1])])
    return (start[new], count[new], np.diff(np.r_[new, len(start)]), key[new].view(np.int64), content[new].view(np.int64))


def with_body(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """doc_id, body (UTF-8 bytes, empty for null) and uid, a key of both."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(F.col(id_column), body).alias("uid"),
                            body.cast("binary").alias("body"))


def _stretch_rows(bodies: DataFrame, codes: Callable[[bytes], np.ndarray], length: int, anchor: int) -> DataFrame:
    names = ["start", "windows", "repeats", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = [stretches(codes(b), length, anchor) for b in part.column(2).to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                columns = [np.concatenate([f[i] for f in found]) for i in range(5)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner),
                     *[pa.array(c.astype(np.int32)) for c in columns[:3]], *[pa.array(c) for c in columns[3:]]],
                    names=["doc_id", "uid", *names])
    kind = dict(bodies.dtypes)["doc_id"]
    return bodies.mapInArrow(run, f"doc_id {kind}, uid long, start int, windows int, repeats int, anchor long, content long")


def recurring_stretches(bodies: DataFrame, codes: Callable[[bytes], np.ndarray], length: int, anchor: int) -> DataFrame:
    """Stretches whose anchor recurs in the corpus.

    Adds ``copies`` (stretches with the same content), ``first`` (whether this
    is the first of them by doc_id and place) and ``mixed`` (whether others
    share the anchor but differ, so single windows may still recur).
    """
    rows = saved(_stretch_rows(bodies, codes, length, anchor), "stretches")
    anchors = rows.groupBy("anchor").agg(F.sum("repeats").alias("n"), F.min("content").alias("a"), F.max("content").alias("b")) \
        .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed"))
    hits = saved(rows.join(anchors, "anchor"), "recurring")
    kinds = hits.groupBy("anchor", "content").agg(
        F.sum("repeats").alias("copies"), F.min(F.struct("doc_id", "uid", "start")).alias("least"))
    return saved(hits.join(kinds, ["anchor", "content"]).select(
        "doc_id", "uid", "start", "windows", "repeats", "anchor", "mixed", "copies",
        F.struct("doc_id", "uid", "start").eqNullSafe(F.col("least")).alias("first")), "kinds")


def edge_texts(bodies: DataFrame, found: DataFrame, cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]) -> DataFrame:
    """The text of one stretch of every kind that shares its anchor with
    others, as (anchor, doc_id, uid, start, piece), sorted by anchor within
    partitions that hold whole anchors. ``cut`` takes a body, starts and
    window counts."""
    wanted = found.where("mixed and first").groupBy("uid").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("edges"))
    kind = dict(bodies.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                owner, starts, anchors, pieces = [], [], [], []
                for i, body in enumerate(part.column(2).to_pylist()):
                    edges = part.column(3)[i].values
                    start, count = edges.field("start").to_numpy(), edges.field("windows").to_numpy()
                    pieces += cut(body, start, count)
                    owner += [i] * len(start)
                    starts.append(start)
                    anchors.append(edges.field("anchor").to_numpy())
                if owner:
                    take = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(anchors)), part.column(0).take(take), part.column(1).take(take),
                         pa.array(np.concatenate(starts)), pa.array(pieces, pa.binary())],
                        names=["anchor", "doc_id", "uid", "start", "piece"])
    return (bodies.join(wanted, "uid").select("doc_id", "uid", "body", "edges")
            .mapInArrow(run, f"anchor long, doc_id {kind}, uid long, start int, piece binary")
            .repartition("anchor").sortWithinPartitions("anchor"))


def runs_of(uid: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Single windows joined to (uid, start, windows) runs."""
    order = np.lexsort((start, uid))
    uid, start = uid[order], start[order]
    new = np.flatnonzero(np.r_[True, (uid[1:] != uid[:-1]) | (start[1:] - start[:-1] > 1)]) if len(uid) else np.zeros(0, np.int64)
    last = np.r_[new[1:], len(uid)] - 1 if len(uid) else new
    return pa.RecordBatch.from_arrays(
        [pa.array(uid[new].astype(np.int64)), pa.array(start[new].astype(np.int32)),
         pa.array((start[last] - start[new] + 1).astype(np.int32))], names=["uid", "start", "windows"])


def covered(size: int, spans: list[tuple[int, int]], length: int) -> np.ndarray:
    """Mask of the tokens under the windows of (start, windows) spans."""
    change = np.zeros(size + 1, np.int64)
    if spans:
        at = np.array(spans, np.int64)
        np.add.at(change, at[:, 0], 1)
        np.add.at(change, at[:, 0] + at[:, 1] - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def with_spans(bodies: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the list of its (start, windows) spans."""
    lists = spans.groupBy("uid").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return bodies.join(lists, "uid", "left").select("doc_id", "body", "spans")
