"""Whitening of embeddings whose vectors repeat.

Equal vectors are grouped first. The covariance is a centred matrix product
over the distinct vectors, each weighted by the number of its rows (or by one,
so that copies count once). Every distinct vector is whitened once, and the
result is joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table

BLOCK = 4096  # vectors in one matrix product
COMMON = 1000  # vectors held by over a thousandth of all rows: fewer than this
FLAT = 1e-12  # share of the largest eigenvalue below which a component holds no spread
MOST_LONG = 2 ** 63 - 1


@dataclass
class Whitening:
    """Fit over vectors of one length: their weight, exact sums, and the
    components with their eigenvalues, from the largest down."""
    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean. The mean's whole part goes first, in exact numbers."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole).astype(float) - np.array([s % self.n / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - sum)**2, at most the largest long."""
        sums = np.array(self.sums, object)
        if self.n * max(np.abs(x).max(initial=0), 1) < 2 ** 62:
            apart = self.n * x - np.array(self.sums, np.int64)
            if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2 ** 62:
                return (apart * apart).sum(1).tolist()
        return [min(int(((self.n * row.astype(object) - sums) ** 2).sum()), MOST_LONG) for row in x]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose first column is a vector, with equally long ones as a matrix."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            picked = np.flatnonzero(sizes == size)
            for at in range(0, len(picked), BLOCK):
                part = batch.take(pa.array(picked[at:at + BLOCK]))
                yield part, part.column(0).flatten().to_numpy().reshape(part.num_rows, size)


def _summed(parts: DataFrame) -> dict[tuple[int, int], list]:
    """Sums of equally placed rows by (size, row). Only matrices as large as a
    vector is long reach the driver."""
    value = F.posexplode("row").alias("place", "value")
    sums = parts.select("size", "at", value).groupBy("size", "at", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("size", "at").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("row")).collect()
    return {(r["size"], r["at"]): [v["value"] for v in r["row"]] for r in rows}


def _products(distinct: DataFrame, centre, width) -> dict[int, np.ndarray]:
    """Weighted products of the centred vectors, one matrix per vector length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch, x in _blocks(batches):
            size = x.shape[1]
            if size and width(size):
                apart = centre(size, x)
                weight = batch.column(1).to_numpy()
                held[size] = held.get(size, 0) + (apart * weight[:, None]).T @ apart
        for size, matrix in held.items():
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(matrix), pa.int32()),
                                              "at": pa.array(range(len(matrix)), pa.int32()),
                                              "row": pa.array(list(matrix), pa.list_(pa.float64()))})
    found = _summed(distinct.select("x", "weight").mapInArrow(run, "size int, at int, row array<double>"))
    return {size: np.array([found[size, i] for i in range(width(size))]) for size in {s for s, _ in found}}


def fit_whitening(distinct: DataFrame) -> dict[int, Whitening]:
    """distinct: (x array<long>, weight long). One fit per vector length."""
    places = distinct.select(F.size("x").alias("size"), "weight", F.posexplode("x").alias("place", "value"))
    sums: dict[int, dict[int, int]] = {}
    n: dict[int, int] = {}
    weighted = F.sum(F.col("value").cast("decimal(20,0)") * F.col("weight").cast("decimal(18,0)"))
    for r in places.groupBy("size", "place").agg(weighted.alias("sum"), F.sum("weight").alias("n")).collect():
        sums.setdefault(r["size"], {})[r["place"]] = int(r["sum"])
        n[r["size"]] = r["n"]
    fits = {size: Whitening(n[size], [s[i] for i in range(size)], np.zeros((size, 0)), np.zeros(0), 0.0)
            for size, s in sums.items()}
    for size, product in _products(distinct, lambda size, x: fits[size].centred(x), lambda size: size).items():
        values, vectors = np.linalg.eigh((product + product.T) / 2 / n[size])
        keep = np.flatnonzero(values > max(values[-1], 0) * FLAT)[::-1]
        fits[size].components, fits[size].values, fits[size].total = vectors[:, keep], values[keep], float(np.trace(product) / n[size])
    return fits


def whiten(vectors: DataFrame, components: int = 8, by_copies: bool = True) -> DataFrame:
    """vectors: (vec_id, x array<long>). One row per vector and component:
    vec_id, component, n, deviation, whitened, explained and identity_error.

    ``by_copies`` weights each distinct vector by its rows in the fit;
    otherwise each counts once. Components are numbered from 1 by falling
    spread; those without any spread are left out, so equal vectors alone give
    no rows. Vectors of different lengths are fitted apart. ``deviation`` is
    the exact sum of (n * x - sum)**2, ``explained`` the component's share of
    all spread, ``identity_error`` how far the whitened vectors' covariance is
    from the identity. A repeated row has results of its own; null vectors and
    those with a null part are left out. Other columns are not read.
    """
    rows = vectors.select("vec_id", "x").where("x is not null and not exists(x, v -> v is null)")
    distinct = saved(rows.groupBy("x").agg(F.count("*").alias("copies"))
                     .withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")), "distinct")
    fits = fit_whitening(distinct)
    for fit in fits.values():
        fit.components, fit.values = fit.components[:, :components], fit.values[:components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            if not x.shape[1]:
                continue
            fit = fits[x.shape[1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(fit.deviations(x), pa.int64()), pa.array(list(fit.apply(x)), pa.list_(pa.float64()))],
                names=["x", "copies", "weight", "deviation", "whitened"])
    done = saved(distinct.select("x", "copies", "weight").mapInArrow(
        run, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened")
    # Whitened vectors are centred already: their product is their covariance.
    errors = {size: float(np.abs(product / fits[size].n - np.eye(len(product))).max()) for size, product in _products(
        distinct, lambda size, x: fits[size].apply(x), lambda size: len(fits[size].values)).items()}

    facts = F.create_map(*[v for size, fit in fits.items() if len(fit.values) for v in (F.lit(size), F.struct(
        F.lit(fit.n).cast("long").alias("n"), F.lit((fit.values / fit.total).tolist()).alias("explained"),
        F.lit(errors[size]).alias("error")))]) if errors else None
    if facts is None:
        return rows.sparkSession.createDataFrame([], rows.select("vec_id").schema).selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    # A vector that many rows hold would fill one task of the join. There are
    # fewer than COMMON of them, whatever the size of the table.
    total = distinct.agg(F.sum("copies")).first()[0]
    is_common = F.col("copies") > total / COMMON
    wanted = done.select("x", "deviation", "whitened", is_common.alias("common"))
    common = F.broadcast(wanted.where("common"))
    joined = (rows.join(common, "x").unionByName(
        rows.join(common.select("x"), "x", "left_anti").join(wanted.where("not common"), "x")))
    fact = facts[F.size("x")]
    return (joined.select("vec_id", "deviation", fact.alias("fact"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "fact.n", "deviation", "whitened",
                    F.col("fact.explained")[F.col("place")].alias("explained"), F.col("fact.error").alias("identity_error")))


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """(vec_id, x): components as whole numbers, floor(scale * c) + shift. Rows
    whose vector is null or has a null or non-finite component are left out."""
    known = F.col(vector)
    bad = F.exists(known, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(known.isNotNull()).where(~bad).select("vec_id", F.transform(
        known, lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("long") + F.lit(shift)).alias("x"))


def document_vectors_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The whole embeddings table on its eight main components."""
    return whiten(whole_vectors(table(spark, folder, "embeddings")))
