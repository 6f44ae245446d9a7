"""Removal of word passages that occurred earlier in a corpus.

Recurring passages are confirmed by counting. Where copies agree only in part,
the confirmed windows of each shard are compiled into an Aho-Corasick
automaton, and the shard's text streams through it to locate every occurrence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import slices, table, whole_groups
from ledgerlake.llm.windows import covered, edge_texts, recurring_stretches, runs_of, with_body, with_spans, word_codes, word_spans


def _cut_words(length: int):
    def cut(body: bytes, start: np.ndarray, windows: np.ndarray) -> list[bytes]:
        first, last = word_spans(body)
        words = [body[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        return [b" ".join(words[s:s + n - 1 + length]) for s, n in zip(start.tolist(), windows.tolist(), strict=True)]
    return cut


def later_occurrences(pieces: list[str], places: list[tuple], length: int) -> list[tuple[int, int]]:
    """(piece, word) of every window of ``length`` words that also starts at an
    earlier place. A piece is words parted by one space; its place sorts it."""
    ends = []
    counts: Counter[str] = Counter()
    for piece in pieces:
        gaps = [-1, *(i for i, c in enumerate(piece) if c == " "), len(piece)]
        ends.append({end: i for i, end in enumerate(gaps[length:])})
        counts.update(piece[gaps[i] + 1:gaps[i + length]] for i in range(len(gaps) - length))
    automaton = ahocorasick.Automaton()
    confirmed = [phrase for phrase, n in counts.items() if n > 1]
    for i, phrase in enumerate(confirmed):
        automaton.add_word(f" {phrase} ", i)
    if not confirmed:
        return []
    automaton.make_automaton()
    found: list[list[tuple]] = [[] for _ in confirmed]
    for p, piece in enumerate(pieces):
        for end, phrase in automaton.iter(f" {piece} "):
            word = ends[p][end - 1]
            *document, start = places[p]
            found[phrase].append(((*document, start + word), p, word))
    return [(p, word) for occurrences in found for first in [min(o[0] for o in occurrences)]
            for place, p, word in occurrences if place > first]


def _edge_occurrences(edges: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor", 5000):
            ids, uid, start = group["doc_id"].to_pylist(), group["uid"].to_numpy(), group["start"].to_numpy()
            places = [((i is not None, i), u, s) for i, u, s in zip(ids, uid.tolist(), start.tolist(), strict=True)]
            late = later_occurrences([p.decode() for p in group["piece"].to_pylist()], places, length)
            if late:
                piece, word = np.array(late).T
                yield runs_of(uid[piece], start[piece] + word)
    return edges.mapInArrow(run, "uid long, start int, windows int")


def remove_repeated_phrases(documents: DataFrame, length: int = 20, anchor: int = 6, id_column: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Per document: n_words, n_removed and kept (the words left, joined by one
    space) after removing every word under a window of ``length`` words that
    also starts earlier: in a smaller doc_id, or before in the same document.

    A null text has no words and a null doc_id comes first. An exactly
    repeated row is the same document again and gets the same result. Other
    columns are not read.
    """
    bodies = with_body(documents, id_column, text)
    found = recurring_stretches(bodies, word_codes, length, anchor)
    # The first of equal stretches stays, but not what repeats right behind it.
    skip = F.when(F.col("first"), F.col("windows")).otherwise(0)
    whole = found.select("uid", (F.col("start") + skip).alias("start"),
                         (F.col("windows") * F.col("repeats") - skip).alias("windows")).where("windows > 0")
    edges = edge_texts(bodies, found, _cut_words(length))
    marked = with_spans(bodies, whole.unionByName(_edge_occurrences(edges, length)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for body, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    first, last = word_spans(body)
                    gone = covered(len(first), [(s["start"], s["windows"]) for s in spans or []], length)
                    kept = b" ".join([body[a:b] for a, b in zip(first[~gone].tolist(), last[~gone].tolist(), strict=True)])
                    rows.append((len(first), int(gone.sum()), kept))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, pa.int64()) for c in columns[:2]], pa.array(columns[2], pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])
    kind = dict(bodies.dtypes)["doc_id"]
    return marked.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string") \
        .withColumnRenamed("doc_id", id_column)


def document_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without its repeated 20-word passages, as counts and
    a digest of the words kept."""
    return remove_repeated_phrases(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
