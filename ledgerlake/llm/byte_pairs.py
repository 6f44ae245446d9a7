"""Byte-level BPE encoding and decoding on Spark.

A text is first split as byte-pair vocabularies expect: contractions, runs of
letters, digits or signs with the space before them, and white space. The
split is a small automaton. Every character stands for a function from state to
state, and such functions compose associatively, so a prefix scan over arrays
finds the state at every character, and with it every cut, without a regular
expression. The slices are merged by rank, seen ones from a cache. Each token
keeps its byte offset, from which decoding writes all tokens at once.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import map_texts, table

# Kinds of characters. Some letters are kinds of their own, since an apostrophe
# that opens a token takes s, t, m, d, re, ve or ll with it.
BLANK, SPACE, LETTER, DIGIT, SIGN, QUOTE, SHORT, R, V, L, E, END = range(12)
LETTERS = {LETTER, SHORT, R, V, L, E}
# States: what the token that holds the last character is so far.
START, AFTER_BLANK, AFTER_SPACE, WORD, NUMBER, SIGNS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, CONTRACTED = range(11)
STATES = 11
# Whether a token starts at a character, by the state before it and its kind.
NEVER, ALWAYS, UNLESS_CONTRACTED, IF_LAST_SPACE = range(4)

WINDOW = 1 << 20  # characters split at a time
SCAN = 64  # functions composed one after the other before blocks are joined
CACHED_SLICE, CACHED_BYTES = 64, 32 << 20
LONG_SLICE = 200


def step(state: int, kind: int) -> int:
    """The state after a character."""
    if kind in (BLANK, SPACE, DIGIT, SIGN, END):
        return {BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, DIGIT: NUMBER, SIGN: SIGNS, END: START}[kind]
    if kind == QUOTE:
        return SIGNS if state in (AFTER_BLANK, SIGNS, QUOTED) else QUOTED
    if state == QUOTED:
        return {SHORT: CONTRACTED, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}.get(kind, WORD)
    done = (state in (QUOTED_R, QUOTED_V) and kind == E) or (state == QUOTED_L and kind == L)
    return CONTRACTED if done else WORD


def cut(state: int, kind: int) -> int:
    """Whether a token starts at a character."""
    if kind == END or state in (START, CONTRACTED):
        return ALWAYS
    if kind in (BLANK, SPACE):
        return IF_LAST_SPACE if state in (AFTER_BLANK, AFTER_SPACE) else ALWAYS
    if state == AFTER_BLANK:
        return NEVER
    if state == QUOTED and kind in (R, V, L):
        return UNLESS_CONTRACTED
    after = step(state, kind)
    joined = {WORD: kind in LETTERS, NUMBER: kind == DIGIT, SIGNS: after == SIGNS,
              QUOTED: after in (SIGNS, CONTRACTED), QUOTED_R: kind in LETTERS, QUOTED_V: kind in LETTERS,
              QUOTED_L: kind in LETTERS}
    return NEVER if joined.get(state, False) else ALWAYS


@lru_cache(1)
def functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions that texts can make of the states, numbered from 0 (which
    changes nothing): one per kind, each pair's composition, and the state that
    each gives from the start."""
    known = {tuple(range(STATES)): 0}
    of_kind = [tuple(step(s, kind) for s in range(STATES)) for kind in range(END + 1)]
    todo = list(known)
    while todo:
        first = todo.pop()
        for second in of_kind:
            both = tuple(second[s] for s in first)
            if both not in known:
                known[both] = len(known)
                todo.append(both)
    each = list(known)
    compose = np.array([[known[tuple(b[s] for s in a)] for b in each] for a in each], np.uint16)
    return np.array([known[f] for f in of_kind], np.uint16), compose, np.array([f[START] for f in each], np.uint8)


def scan(parts: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Compositions of all functions up to each place."""
    blocks = -(-len(parts) // SCAN)
    grid = np.zeros(blocks * SCAN, np.uint16)
    grid[:len(parts)] = parts
    grid = np.ascontiguousarray(grid.reshape(blocks, SCAN).T)
    for row in range(1, SCAN):
        grid[row] = compose[grid[row - 1], grid[row]]
    if blocks > 1:
        before = scan(grid[-1], compose)[:-1]
        grid[:, 1:] = compose[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:len(parts)]


def character_kinds() -> np.ndarray:
    """Kind of every code point. Which ones are letters or digits follows the
    tokenizer library's own Unicode tables, newer than Python's: in a vocabulary
    whose only merges join 'a' or '1' with the next byte, they take place just
    where both characters share a token."""
    import tiktoken
    kinds = np.full(0x110000, SIGN, np.uint8)
    others = [chr(c) for c in range(128, 0x110000) if not 0xD800 <= c < 0xE000]
    for kind, probe in ((LETTER, "a"), (DIGIT, "1")):
        kinds[[c for c in range(128) if chr(c).isalnum() and chr(c).isdigit() == (kind == DIGIT)]] = kind
        merges = {bytes([b]): b for b in range(256)} | {probe.encode() + bytes([b]): 128 + b for b in range(128, 256)}
        library = tiktoken.Encoding("kinds", pat_str=r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+", special_tokens={},
                                    mergeable_ranks=merges)
        tokens = np.array(library.encode_ordinary("".join(f"{probe}{c}\n" for c in others)))
        first = tokens[(tokens >= 256) | (tokens == ord(probe))]
        kinds[[ord(c) for c, joined in zip(others, first >= 256, strict=True) if joined]] = kind
    kinds[[ord(c) for c in others if c.isspace()] + [9, 10, 11, 12, 13]] = SPACE
    for text, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


def kind_runs() -> tuple[np.ndarray, np.ndarray]:
    """The kinds of all code points as run lengths and values, small enough to ship."""
    kinds = character_kinds()
    edges = np.r_[0, np.flatnonzero(np.diff(kinds)) + 1]
    return np.diff(np.r_[edges, len(kinds)]), kinds[edges]


def windows(text: str, size: int = WINDOW) -> Iterator[str]:
    """Parts of about ``size`` characters that split alike on their own: a
    space after a printed character always starts a token."""
    at = 0
    while len(text) - at > size:
        end = text.find(" ", at + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


class Splitter:
    """Finds where tokens may start. ``runs`` are the character kinds as run
    lengths and values."""

    def __init__(self, runs: tuple[np.ndarray, np.ndarray]):
        self.kinds = np.repeat(runs[1], runs[0])
        self.of_kind, self.compose, self.state = functions()
        self.cut = np.array([[cut(s, k) for k in range(END + 1)] for s in range(STATES)], np.uint8)

    def slices(self, texts: list[str]) -> tuple[list[bytes], np.ndarray]:
        """UTF-8 slices of all texts, and how many each text has."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds[ends] = END
        state = self.state[scan(self.of_kind[kinds], self.compose)]
        rule = self.cut[np.r_[np.uint8(START), state[:-1]], kinds]
        after = np.r_[kinds[1:], np.uint8(END)]
        begins = (rule == ALWAYS) | ((rule == UNLESS_CONTRACTED) & (np.r_[state[1:], np.uint8(START)] != CONTRACTED)) \
            | ((rule == IF_LAST_SPACE) & (after != BLANK) & (after != SPACE) & (after != END))
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        at = np.flatnonzero(begins)
        place = (np.cumsum(width) - width)[at]
        real = kinds[at[:-1]] != END
        data = joined.encode()
        parts = [data[a:b] for a, b in zip(place[:-1][real].tolist(), place[1:][real].tolist(), strict=True)]
        return parts, np.diff(np.searchsorted(at[:-1][real], ends), prepend=0)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a slice: the neighbours with the lowest joint rank merge first,
    the leftmost of equal ones."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_SLICE:
        bounds = merge_long(piece, ranks)
    else:
        never, rank = len(ranks), ranks.get
        bounds = list(range(len(piece) + 1))
        joint = [rank(piece[i:i + 2], never) for i in range(len(piece) - 1)]
        while joint and (least := min(joint)) < never:
            i = joint.index(least)
            del bounds[i + 1], joint[i]
            if i < len(joint):
                joint[i] = rank(piece[bounds[i]:bounds[i + 2]], never)
            if i:
                joint[i - 1] = rank(piece[bounds[i - 1]:bounds[i + 1]], never)
    return [ranks[piece[a:b]] for a, b in pairwise(bounds)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Bounds of the tokens of a long slice. A queue holds the possible merges,
    so time does not grow with the square of the length."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    alive = bytearray(b"\1") * size
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, stop = heapq.heappop(waiting)
        middle = end[i]
        # A neighbour that has merged since makes the entry void.
        if not alive[i] or middle >= stop or end[middle] != stop:
            continue
        alive[middle], end[i] = 0, stop
        if stop < size:
            before[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(waiting, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i]:stop])) is not None:
            heapq.heappush(waiting, (rank, before[i], stop))
    return [i for i in range(size) if alive[i]] + [size]


class PairCoder:
    """Encodes texts to ids with byte offsets, and back."""

    def __init__(self, ranks: dict[bytes, int], runs: tuple[np.ndarray, np.ndarray] | None = None):
        self.ranks, self.cache, self.held = ranks, {}, 0
        self.splitter = Splitter(runs) if runs else None
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.size[i] = len(token)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def coded(self, piece: bytes) -> bytes:
        ids = np.array(merge(piece, self.ranks), np.int32).tobytes()
        if len(piece) <= CACHED_SLICE:
            if self.held > CACHED_BYTES:
                self.cache.clear()
                self.held = 0
            self.cache[piece] = ids
            self.held += len(piece) + len(ids)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        parts = [(i, part) for i, text in enumerate(texts) for part in windows(text)]
        found: list[list[bytes]] = [[] for _ in texts]
        at = 0
        while at < len(parts):
            size, end = 0, at
            while end < len(parts) and (end == at or size + len(parts[end][1]) <= WINDOW):
                size += len(parts[end][1])
                end += 1
            pieces, counts = self.splitter.slices([part for _, part in parts[at:end]])
            cached = self.cache.get
            ids = [cached(p) or self.coded(p) for p in pieces]
            stops = np.cumsum(counts).tolist()
            for (i, _), start, stop in zip(parts[at:end], [0, *stops], stops, strict=False):
                found[i].append(b"".join(ids[start:stop]))
            at = end
        return [np.frombuffer(b"".join(f), np.int32) for f in found]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte at which each token starts in its text."""
        return np.cumsum(self.size[ids]) - self.size[ids]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes from the first given token to the end of the last."""
        if not len(ids):
            return b""
        size = self.size[ids]
        made = np.repeat(self.start[ids] - offsets, size)
        made += np.arange(offsets[0], offsets[0] + len(made))
        return self.bytes[made].tobytes()


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of base64 tokens and ranks."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _lists(rows: list[np.ndarray | None], kind) -> pa.Array:
    sizes = [0 if r is None else len(r) for r in rows]
    starts = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32), mask=np.array([r is None for r in rows] + [False]))
    filled = [r for r in rows if r is not None]
    return pa.ListArray.from_arrays(starts, pa.array(np.concatenate(filled).astype(kind) if filled else np.zeros(0, kind)))


def encode_pairs(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, with the byte at which each token starts.

    Returns the id column, ``token_ids`` and ``offsets``. An empty text has
    none; a null text has nulls. Repeated rows are coded each; other columns
    are not read. The driver reads the vocabulary and ships it, so executors
    need no file.
    """
    ranks, runs = load_ranks(rank_file), kind_runs()

    def make():
        coder = PairCoder(ranks, runs)

        def encode(texts):
            made = iter(coder.encode([t for t in texts if t is not None]))
            ids = [None if t is None else next(made) for t in texts]
            return [_lists(ids, np.int32), _lists([None if x is None else coder.offsets(x) for x in ids], np.int64)]
        return encode
    return map_texts(documents, text, [id_column], "token_ids array<int>, offsets array<long>", make)


def decode_pairs(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes of ``token_ids`` with their ``offsets``, as ``data`` beside
    all columns of ``encoded``. Consecutive tokens give that part of the text;
    null ids give null."""
    ranks = load_ranks(rank_file)
    schema = T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PairCoder(ranks)
        for batch in batches:
            ids, offsets = (batch.column(names.index(c)) for c in ("token_ids", "offsets"))
            flat, places = ids.values.to_numpy(), offsets.values.to_numpy()
            data = [coder.decode(flat[a:b], places[c:c + b - a]) if known else None for a, b, c, known in zip(
                ids.offsets[:-1].tolist(), ids.offsets[1:].tolist(), offsets.offsets[:-1].tolist(),
                ids.is_valid().tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=names)
    return encoded.mapInArrow(run, schema)


def token_digests(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text and decodes it again in the same pass, so ids do
    not travel: n_tokens, and digests of the ids (32-bit, little-endian) and of
    the decoded bytes, to compare runs and vocabularies. A null text has nulls."""
    ranks, runs = load_ranks(rank_file), kind_runs()

    def make():
        coder = PairCoder(ranks, runs)

        def digests(texts):
            made = iter(coder.encode([t for t in texts if t is not None]))
            rows = []
            for text in texts:
                if text is None:
                    rows.append((None, None, None))
                    continue
                ids = next(made)
                rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             sha256(coder.decode(ids, coder.offsets(ids))).hexdigest()))
            return list(zip(*rows, strict=True))
        return digests
    return map_texts(documents, text, [id_column], "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the documents table under the public vocabulary for many
    languages in the folder that TOKENIZER_DIR names. A null text counts as empty."""
    documents = table(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
