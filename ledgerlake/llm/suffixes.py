"""Removal of byte strings that recur anywhere in a corpus.

Text near the edges of repeated passages is searched with a logarithmic family
of suffix arrays: every new batch gets a suffix array of its own, is
merge-scanned against the existing levels for long matches, and levels of
equal size merge, so each suffix is merged a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import slices, table, whole_groups
from ledgerlake.llm.windows import byte_codes, covered, edge_texts, recurring_stretches, runs_of, with_body, with_spans


class SuffixLevels:
    """Sorted suffixes, cut to ``length`` bytes, in levels of growing size.

    A suffix found again is kept once, so copies take no room.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels: list[list[np.ndarray]] = []  # suffixes, uid, start, already reported

    def add(self, pieces: list[bytes], uid: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index the suffixes of new pieces that are at least ``length`` long.
        Returns uid and start of every suffix now known to recur, old ones
        included, each reported once."""
        counts = np.array([len(p) - self.length + 1 for p in pieces])
        view = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(p, np.uint8), self.length) for p in pieces])
        suffix = np.ascontiguousarray(view).view(f"S{self.length}").ravel()
        uid = np.repeat(uid, counts)
        start = np.repeat(start, counts) + np.concatenate([np.arange(c) for c in counts])
        order = np.argsort(suffix, kind="stable")
        suffix, uid, start = suffix[order], uid[order], start[order]
        same = suffix[1:] == suffix[:-1]
        again = np.r_[False, same] | np.r_[same, False]
        found_uid, found_start = [], []
        for old, old_uid, old_start, reported in self.levels:
            at = np.minimum(np.searchsorted(old, suffix), len(old) - 1)
            hit = old[at] == suffix
            again |= hit
            fresh = np.unique(at[hit])
            fresh = fresh[~reported[fresh]]
            reported[fresh] = True
            found_uid.append(old_uid[fresh])
            found_start.append(old_start[fresh])
        found_uid.append(uid[again])
        found_start.append(start[again])
        kept = np.r_[True, ~same]
        self.levels.append([suffix[kept], uid[kept], start[kept], again[kept]])
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self._merge()
        return np.concatenate(found_uid), np.concatenate(found_start)

    def _merge(self) -> None:
        new, old = self.levels.pop(), self.levels.pop()
        both = [np.concatenate(x) for x in zip(old, new, strict=True)]
        order = np.argsort(both[0], kind="stable")
        both = [x[order] for x in both]
        kept = np.r_[True, both[0][1:] != both[0][:-1]]
        self.levels.append([x[kept] for x in both])


def _edge_matches(edges: DataFrame, length: int, batch_rows: int = 1000) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor", batch_rows):
            index = SuffixLevels(length)
            for at in range(0, group.num_rows, batch_rows):
                part = group.slice(at, batch_rows)
                yield runs_of(*index.add(part["piece"].to_pylist(), part["uid"].to_numpy(), part["start"].to_numpy()))
    return edges.mapInArrow(run, "uid long, start int, windows int")


def remove_recurring_bytes(documents: DataFrame, length: int = 200, anchor: int = 32, id_column: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans and kept (the bytes left)
    after removing every byte under a ``length``-byte string that also starts
    anywhere else, in this document or another.

    A null text is empty. A repeated row counts as another document, so its
    whole text goes if it is long enough. Other columns are not read.
    """
    bodies = with_body(documents, id_column, text)
    found = recurring_stretches(bodies, byte_codes, length, anchor)
    whole = found.where("copies > 1").select("uid", "start", (F.col("windows") * F.col("repeats")).alias("windows"))
    edges = edge_texts(bodies, found, lambda body, start, windows: [
        body[s:s + n - 1 + length] for s, n in zip(start.tolist(), windows.tolist(), strict=True)])
    marked = with_spans(bodies, whole.unionByName(_edge_matches(edges, length)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for body, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    gone = covered(len(body), [(s["start"], s["windows"]) for s in spans or []], length)
                    left = np.frombuffer(body, np.uint8)[~gone].tobytes() if spans else body
                    rows.append((len(body), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), left))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    kind = dict(bodies.dtypes)["doc_id"]
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("doc_id", id_column)


def document_recurring_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without its recurring 200-byte strings, as counts
    and a digest of the bytes kept."""
    return remove_recurring_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
