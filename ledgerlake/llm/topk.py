"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are packed into ranges of blocks, each with its forward index (the
vectors themselves) and the least and greatest value of every term. For a
query, the terms' best products with those bounds sum to a limit on any score
in the block. Blocks are scored from the highest limit down until the limit
falls below the query's k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table

BLOCK = 256
EXACT = 2.0 ** 53
LOWEST = -2 ** 63


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, terms) to ranges: ids and term matrix as bytes."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        terms = batch.column(1)
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            picked = np.flatnonzero(sizes == size)
            flat = terms.take(pa.array(picked)).flatten().to_numpy(zero_copy_only=False).reshape(len(picked), size)
            order = np.argsort(ids[picked], kind="stable")
            for at in range(0, len(picked), rows):
                part = order[at:at + rows]
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([int(size)], pa.int32()),
                    "ids": pa.array([ids[picked][part].astype(np.int64).tobytes()], pa.binary()),
                    "terms": pa.array([flat[part].astype(np.float64).tobytes()], pa.binary())})


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    return vectors.mapInArrow(lambda b: _pack(b, rows), "size int, ids binary, terms binary")


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows: doubles where they suffice."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
        return whole(a) @ whole(b).T
    return a @ b.T


def search_range(ids: np.ndarray, terms: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 floor: np.ndarray) -> list[tuple[int, int, int]]:
    """(query row, id, score) of the k best of a range for each query, ties to
    the smaller id; ``floor`` holds k-th scores known so far and is raised."""
    starts = range(0, len(ids), BLOCK)
    low = np.array([terms[s:s + BLOCK].min(0) for s in starts])
    high = np.array([terms[s:s + BLOCK].max(0) for s in starts])
    limit = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    limit += np.abs(limit) * 1e-12  # sums past 2**53 may be rounded down
    order = np.argsort(-limit, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    live = np.arange(len(query_ids))
    for step in range(len(starts)):
        block = order[live, step]
        live = live[limit[live, block] >= floor[live]]
        if not live.size:
            break
        block = order[live, step]
        for b in np.unique(block):
            rows = live[block == b]
            part = slice(b * BLOCK, (b + 1) * BLOCK)
            scores = dot(queries[rows], terms[part])
            for row, found in zip(rows.tolist(), scores, strict=True):
                own = ids[part] != query_ids[row]
                picked = np.flatnonzero(own & (found >= floor[row]))
                if len(picked) > k:
                    edge = np.sort(found[picked])[-k]
                    picked = picked[found[picked] >= edge]
                merged = best[row] + [(-int(found[i]), int(ids[part][i])) for i in picked]
                best[row] = sorted(merged)[:k]
                if len(best[row]) == k:
                    floor[row] = max(floor[row], float(-best[row][-1][0]))
    return [(row, i, -s) for row, found in enumerate(best) for s, i in found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, range_rows: int = 8192,
          query_rows: int = 1024, parts: int = 32) -> DataFrame:
    """vectors, queries: (id long, terms array<double> of whole numbers).

    Returns query_id, rank, vec_id and score: the k vectors with the highest
    inner product, ties to the smaller id, vectors with the query's own id
    left out. Scores beyond a long are given as its limit. Vectors of another
    length than the query are no candidates. A repeated query row has results
    of its own. Every range meets every pack of queries, a bounded piece of
    each at a time; the ranges of a pack are dealt over ``parts`` tasks.
    """
    n_packs = max(1, -(-queries.count() // query_rows))
    numbered = queries.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(n_packs)))
    packs = (numbered.groupBy("pack", F.size("terms").alias("size"))
             .agg(F.collect_list(F.struct("id", "terms")).alias("queries"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    ranges = (saved(pack(vectors, range_rows), "ranges")
              .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
              .withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(n_packs - 1)))))
    pairs = (ranges.withColumn("pack", F.col("pack").cast("long"))
             .join(packs, ["pack", "size", "part"]).select("pack", "size", "ids", "terms", "queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                pack_id, size, ids, terms = (batch.column(c)[i].as_py() for c in range(4))
                asked = batch.column(4)[i].values
                query_ids = asked.field("id").to_numpy()
                matrix = asked.field("terms").flatten().to_numpy().reshape(len(query_ids), size)
                floor = floors.setdefault((pack_id, size), np.full(len(query_ids), -np.inf))
                found = search_range(np.frombuffer(ids, np.int64), np.frombuffer(terms).reshape(-1, size),
                                     query_ids, matrix, k, floor)
                rows = [r for r, _, _ in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(query_ids[rows], pa.int64()),
                    "query_row": pa.array([f"{pack_id}/{size}/{r}" for r in rows], pa.string()),
                    "vec_id": pa.array([v for _, v, _ in found], pa.int64()),
                    "score": pa.array([min(max(s, LOWEST), -LOWEST - 1) for _, _, s in found], pa.int64())})
    found = pairs.mapInArrow(run, "query_id long, query_row string, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_terms(vectors: DataFrame, id_column: str, vector: str, scale: int, *others: str) -> DataFrame:
    """(id, terms) with terms floor(scale * x), and ``others`` as they are; rows
    without an id or vector, or with a null or non-finite component, are left out."""
    terms = F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull()).where(~bad) \
        .select(F.col(id_column).cast("long").alias("id"), terms.alias("terms"), *others)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, over the whole embeddings table, of every vector
    whose id is divisible by 50."""
    vectors = whole_terms(table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0))
