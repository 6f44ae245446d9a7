"""SentencePiece encoding and decoding on Spark.

An Aho-Corasick automaton over the pieces reads each chunk once; every piece
that ends at a position relaxes the best score there, so the scan itself is
the Viterbi search. In a vocabulary made by merges (BPE) a piece may only
follow one that merging would leave apart from it, which gives the ids that
the vocabulary's own tokenizer gives. No piece goes on past the last letter of a word, so the
best path of a chunk (spaces, signs, letters) never depends on its
neighbours, and chunks seen before are looked up.
"""

from __future__ import annotations

import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import map_texts, table

SPACE = "▁"
# Spaces, then other characters, then Latin letters: no piece crosses from such
# a letter to another character, or from any character to a space.
CHUNK = re.compile(r" *[A-Za-zÀ-ÖØ-öø-ɏ]+| *[^A-Za-zÀ-ÖØ-öø-ɏ \n]+[A-Za-zÀ-ÖØ-öø-ɏ]*| +|\n")


def load_pieces(model_file: str) -> list[tuple[str, float, str]]:
    """(piece, score, kind) by id; kind is piece, byte or control."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    kind = lambda i: ("byte" if model.is_byte(i) else
                      "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece")
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


class PieceCoder:
    """Encodes text to the best-scoring pieces and back without loss.

    Characters that no piece covers become byte pieces. A literal U+2581 in
    the text is kept apart from the space mark and also becomes bytes.
    """

    def __init__(self, pieces: list[tuple[str, float, str]], cache: int = 1_000_000):
        self.cache_size, self.cache = cache, {}
        self.plain = [p.replace(SPACE, " ") if kind == "piece" else "" for p, _, kind in pieces]
        self.scores = {t: s for t, (_, s, kind) in zip(self.plain, pieces, strict=True) if kind == "piece"}
        # Merged vocabularies score pieces by merge order, in whole numbers; others by log probability.
        self.by_merges = all(s <= 0 and s == int(s) for s in self.scores.values())
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        self.bytes = [0] * 256
        self.text = [b""] * len(pieces)
        self.single = set()
        for i, (piece, score, kind) in enumerate(pieces):
            if kind == "byte":
                self.bytes[int(piece[3:-1], 16)] = i
                self.text[i] = bytes([int(piece[3:-1], 16)])
            elif kind == "piece":
                plain = piece.replace(SPACE, " ")
                if CHUNK.findall(plain) != [plain]:
                    raise ValueError(f"piece {piece!r} spans more than one chunk")
                self.automaton.add_word(plain, (len(plain), score, i))
                self.text[i] = plain.encode()
                if len(plain) == 1:
                    self.single.add(plain)
        self.automaton.make_automaton()
        self.unknown = min(s for _, s, k in pieces if k == "piece") - 10

    def merged(self, text: str) -> list[str]:
        """Pieces left after merging neighbours, best score and leftmost first."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > -np.inf:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole and apart from the piece before it (-1: none)."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) > self.cache_size:
                self.pairs.clear()
            pair = [self.plain[i] for i in (before, piece) if i >= 0]
            joined = "".join(pair)
            known = (len(pair) == 1 or joined not in self.scores) and self.merged(joined) == pair
            self.pairs[before, piece] = known
        return known

    def merge_path(self, chunk: str) -> tuple[list[int], float]:
        """best_path for merged vocabularies: only pieces that stay apart follow each other."""
        best, back = [0.0] * (len(chunk) + 1), [(0, 0.0, -1)] * (len(chunk) + 1)
        done = 0
        for last, match in self.automaton.iter(chunk):
            end = last + 1
            while done < last:  # characters that no piece ends at
                done += 1
                back[done], best[done] = (1, self.unknown, -1), best[done - 1] + self.unknown
            # Just one piece that ends here can stay; the longest is tried first.
            if done < end and self.apart(back[end - match[0]][2], match[2]):
                done = end
                back[end], best[end] = match, best[end - match[0]] + match[1]
        for end in range(done + 1, len(chunk) + 1):
            back[end], best[end] = (1, self.unknown, -1), best[end - 1] + self.unknown
        return self._ids(chunk, back), best[-1]

    def best_path(self, chunk: str) -> tuple[list[int], float]:
        """Ids of the best path through a chunk, and its score."""
        if self.by_merges:
            return self.merge_path(chunk)
        size = len(chunk)
        best, back = [0.0] + [-np.inf] * size, [None] * (size + 1)
        if self.single.issuperset(chunk):
            for end, match in self.automaton.iter(chunk):
                score = best[end + 1 - match[0]] + match[1]
                if score > best[end + 1]:
                    best[end + 1], back[end + 1] = score, match
        else:
            ends = [[] for _ in chunk]
            for end, match in self.automaton.iter(chunk):
                ends[end].append(match)
            for end, matches in enumerate(ends):
                if chunk[end] not in self.single:
                    matches.append((1, self.unknown, -1))
                for match in matches:
                    score = best[end + 1 - match[0]] + match[1]
                    if score > best[end + 1]:
                        best[end + 1], back[end + 1] = score, match
        return self._ids(chunk, back), best[size]

    def _ids(self, chunk: str, back: list[tuple[int, float, int]]) -> list[int]:
        ids, at = [], len(chunk)
        while at:
            length, _, i = back[at]
            ids += [i] if i >= 0 else [self.bytes[b] for b in reversed(chunk[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        chunks = CHUNK.findall(" " + text)
        cache = self.cache
        try:
            return np.frombuffer(b"".join(map(cache.__getitem__, chunks)), dtype=np.int32)
        except KeyError:
            if len(cache) > self.cache_size:
                cache.clear()
            for chunk in {c for c in chunks if c not in cache}:
                cache[chunk] = array("i", self.best_path(chunk)[0]).tobytes()
        return np.frombuffer(b"".join(map(cache.__getitem__, chunks)), dtype=np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every text, with a check that decoding gives the text back.

    Returns the id column, ``piece_ids``, ``n_pieces`` and ``round_trip``. An
    empty text has the ids of the leading space mark; a null text has nulls.
    The driver reads the model and ships its pieces (bounded by the
    vocabulary), so executors need no file.
    """
    pieces = load_pieces(model_file)

    def make():
        coder = PieceCoder(pieces)

        def encode(texts):
            ids = [None if t is None else coder.encode(t) for t in texts]
            sizes = [0 if x is None else len(x) for x in ids]
            flat = [x for x in ids if x is not None]
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                               mask=np.array([x is None for x in ids] + [False]))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(flat) if flat else np.zeros(0, np.int32)))
            return [lists, [None if x is None else len(x) for x in ids],
                    [None if x is None else coder.decode(x.tolist()) == t for x, t in zip(ids, texts, strict=True)]]
        return encode
    return map_texts(documents, text, [id_column], "piece_ids array<int>, n_pieces long, round_trip boolean", make)


def decode_pieces(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids: str = "piece_ids") -> DataFrame:
    """Texts of piece ids, as ``text`` beside the id column; null ids give null."""
    pieces = load_pieces(model_file)

    def make():
        coder = PieceCoder(pieces, 0)
        return lambda rows: [[None if x is None else coder.decode(x) for x in rows]]
    return map_texts(encoded, ids, [id_column], "text string", make)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of the documents table under the 32k public vocabulary in the
    folder that TOKENIZER_DIR names."""
    return encode_pieces(table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
