"""Hard negatives for training an embedding: rows of another label that score
almost as high against an anchor as its positives do.

Every vector is turned by a random rotation and kept as one bit per dimension,
with its length and its alignment: the cosine between the vector and its bits.
Counting common bits with an anchor's quantised vector estimates the inner
product, and the Cauchy-Schwarz inequality over what the bits leave out gives an
interval that surely holds it. Only rows whose interval reaches what is asked
for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved
from ledgerlake.llm.topk import dot

PLANES = 6  # bits per dimension of an anchor
SLACK = 1e-9  # share of both lengths granted to rounding


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as 64-bit words."""
    filled = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    filled[..., :bits.shape[-1]] = bits
    return np.packbits(filled, axis=-1).view(np.uint64)


@dataclass
class Codes:
    """A block of vectors: ids, labels, whole-number terms, bits, lengths and alignments."""
    ids: np.ndarray
    labels: np.ndarray
    terms: np.ndarray
    bits: np.ndarray
    length: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, terms: np.ndarray) -> Codes:
        turned = terms @ rotation(terms.shape[1])
        length = np.sqrt((turned * turned).sum(1))
        alignment = np.abs(turned).sum(1) / np.sqrt(terms.shape[1]) / np.where(length > 0, length, 1)
        return cls(ids, labels, terms, packed(turned > 0), length, np.minimum(alignment, 1))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each anchor with each
        vector of the block."""
        size = anchors.shape[1]
        turned = anchors @ rotation(size)
        low = turned.min(1, keepdims=True)
        step = np.maximum(turned.max(1, keepdims=True) - low, 1e-300) / (2 ** PLANES - 1)
        level = np.rint((turned - low) / step).astype(np.int64)
        rough = low + step * level
        common = low * np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        for plane in range(PLANES):
            bits = packed((level >> plane) & 1 == 1)
            met = sum(np.bitwise_count(bits[:, None, w] & self.bits[None, :, w]).astype(np.int64) for w in range(bits.shape[1]))
            common = common + step * 2.0 ** plane * met
        along = (2 * common - rough.sum(1, keepdims=True)) / np.sqrt(size)
        across = np.sqrt(np.maximum((rough * rough).sum(1, keepdims=True) - along * along, 0))
        lost = np.sqrt(((turned - rough) ** 2).sum(1, keepdims=True)) + SLACK * np.sqrt((turned * turned).sum(1, keepdims=True))
        middle = self.alignment * along
        wide = np.sqrt(1 - self.alignment ** 2) * across + lost + SLACK * across
        return (middle - wide) * self.length, (middle + wide) * self.length


def coded(vectors: DataFrame, rows: int) -> DataFrame:
    """vectors (id, label, terms) as blocks of ``rows`` with their codes, rows
    of a label together."""
    names = ["ids", "labels", "terms", "bits", "length", "alignment"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(2))
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            order = np.lexsort((ids, labels, sizes))
            for size in np.unique(sizes):
                own = order[sizes[order] == size]
                for at in range(0, len(own), rows):
                    part = own[at:at + rows]
                    terms = batch.column(2).take(pa.array(part)).flatten().to_numpy().reshape(len(part), size)
                    codes = Codes.of(ids[part], labels[part], terms) if size else None
                    if codes:
                        yield pa.RecordBatch.from_pydict({"size": pa.array([int(size)], pa.int32())} | {
                            n: pa.array([np.ascontiguousarray(getattr(codes, n)).tobytes()], pa.binary()) for n in names})
    return vectors.select("id", "label", "terms").mapInArrow(run, "size int, " + ", ".join(f"{n} binary" for n in names))


def meet(blocks: DataFrame, anchors: DataFrame, pack_rows: int, parts: int,
         make: Callable[[], Callable[[Codes, pa.StructArray, str], pa.RecordBatch]], schema: str) -> DataFrame:
    """Gives every block to every pack of anchors, a bounded piece of each at a
    time. ``make()`` runs once per task; its result gets the codes, the anchors
    and the name of their pack. Blocks of a pack are dealt over ``parts`` tasks."""
    n_packs = max(1, -(-anchors.count() // pack_rows))
    packs = (anchors.groupBy(F.pmod("key", F.lit(n_packs)).alias("pack"), F.size("terms").alias("size"))
             .agg(F.sort_array(F.collect_list(F.struct("key", *[c for c in anchors.columns if c != "key"]))).alias("anchors"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    pairs = (blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
             .withColumn("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_packs - 1).cast("long"))))
             .join(packs, ["pack", "size", "part"])
             .select("pack", "size", "anchors", "ids", "labels", "terms", "bits", "length", "alignment"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for i in range(batch.num_rows):
                pack, size = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                ids, labels, terms, bits, length, alignment = (batch.column(c)[i].as_py() for c in range(3, 9))
                n = len(ids) // 8
                codes = Codes(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64),
                              np.frombuffer(terms).reshape(n, size), np.frombuffer(bits, np.uint64).reshape(n, -1),
                              np.frombuffer(length), np.frombuffer(alignment))
                yield work(codes, batch.column(2)[i].values, f"{pack}/{size}")
    return pairs.mapInArrow(run, schema)


def _matrix(anchors: pa.StructArray) -> np.ndarray:
    return anchors.field("terms").flatten().to_numpy().reshape(len(anchors), -1)


def _positives(blocks: DataFrame, anchors: DataFrame, k: int, pack_rows: int, parts: int) -> DataFrame:
    """The k best other rows of each anchor's label: (key, place, id, score)."""
    def make():
        floors: dict[str, np.ndarray] = {}

        def work(codes: Codes, asked: pa.StructArray, pack: str) -> pa.RecordBatch:
            queries = _matrix(asked)
            ids, labels = (asked.field(c).to_numpy() for c in ("id", "label"))
            floor = floors.setdefault(pack, np.full(len(queries), -np.inf))
            found: list[tuple[int, int, int]] = []
            asking = np.flatnonzero(np.isin(labels, codes.labels))
            low, high = codes.intervals(queries[asking])
            for row, least, most in zip(asking.tolist(), low, high, strict=True):
                fits = np.flatnonzero((codes.labels == labels[row]) & (codes.ids != ids[row]))
                if len(fits) >= k:
                    floor[row] = max(floor[row], np.partition(least[fits], -k)[-k])
                fits = fits[most[fits] >= floor[row]]
                scores = dot(queries[row:row + 1], codes.terms[fits])[0]
                best = np.lexsort((codes.ids[fits], -scores))[:k]
                if len(best) == k:
                    floor[row] = max(floor[row], float(scores[best[-1]]))
                found += [(row, int(codes.ids[fits[i]]), int(scores[i])) for i in best]
            return pa.RecordBatch.from_arrays(
                [asked.field("key").take(pa.array([r for r, _, _ in found], pa.int64())),
                 pa.array([i for _, i, _ in found], pa.int64()), pa.array([s for _, _, s in found], pa.int64())],
                names=["key", "id", "score"])
        return work
    found = meet(blocks, anchors, pack_rows, parts, make, "key long, id long, score long")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _negatives(blocks: DataFrame, anchors: DataFrame, k: int, least_share: tuple[int, int], pack_rows: int,
               parts: int) -> DataFrame:
    """The k best rows of other labels for every positive of every anchor."""
    share, whole = least_share

    def make():
        floors: dict[tuple[str, int, int], float] = {}

        def work(codes: Codes, asked: pa.StructArray, pack: str) -> pa.RecordBatch:
            queries = _matrix(asked)
            labels = asked.field("label").to_numpy()
            found: list[tuple[int, int, int, int]] = []
            low, high = codes.intervals(queries)
            for row, positives in enumerate(asked.field("positives").to_pylist()):
                aims = [(p["place"], p["score"], max(share * p["score"] / whole, floors.get((pack, row, p["place"]), -np.inf)))
                        for p in positives if p["score"] >= 0]
                if not aims:
                    continue
                reach = min(least for _, _, least in aims), max(most for _, most, _ in aims)
                spare = 1e-9 * max(map(abs, reach))
                fits = np.flatnonzero((high[row] >= reach[0] - spare) & (low[row] <= reach[1] + spare)
                                      & (codes.labels != labels[row]))
                scores = dot(queries[row:row + 1], codes.terms[fits])[0]
                order = np.lexsort((codes.ids[fits], -scores))
                fits, scores = fits[order], scores[order]
                for place, most, least in aims:
                    best = np.flatnonzero((share * most <= whole * scores) & (scores <= most) & (scores >= least))[:k]
                    if len(best) == k:
                        floors[pack, row, place] = float(scores[best[-1]])
                    found += [(row, place, int(codes.ids[fits[i]]), int(scores[i])) for i in best]
            return pa.RecordBatch.from_arrays(
                [asked.field("key").take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int32()),
                 pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())],
                names=["key", "place", "id", "score"])
        return work
    found = meet(blocks, anchors, pack_rows, parts, make, "key long, place int, id long, score long")
    order = Window.partitionBy("key", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_share: tuple[int, int] = (4, 5), block_rows: int = 2048, pack_rows: int = 1024,
                   parts: int = 32) -> DataFrame:
    """vectors, anchors: (id long, label, terms array<double> of whole numbers).

    An anchor's positives are the rows of its label with the highest inner
    product, rows with its own id left out; for each one the best rows of other
    labels follow whose score is at most the positive's and at least
    ``least_share`` (4/5) of it. Ties go to the smaller id. Returns anchor_id,
    positive_id, rank (among those returned), negative_id, positive_score and
    negative_score.

    A repeated row among ``vectors`` is a row of its own, one among ``anchors``
    is answered once. Rows with a null id, label, vector or term take no part,
    and vectors of another length than the anchor's are no candidates. Other
    columns are not read.
    """
    def known(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "terms") \
            .where("id is not null and label is not null and terms is not null and not exists(terms, t -> t is null)")
    blocks = saved(coded(known(vectors), block_rows), "codes")
    asked = saved(known(anchors).select(F.xxhash64("id", "label", "terms").alias("key"), "*").dropDuplicates(["key"]), "anchors")
    best = saved(_positives(blocks, asked, positives, pack_rows, parts), "positives")
    aims = best.groupBy("key").agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    found = _negatives(blocks, asked.join(aims, "key"), negatives, least_share, pack_rows, parts)
    return (found.join(best.select("key", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                       ["key", "place"])
            .join(asked.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
