"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.store import fresh_folder

# Characters that part words: space, tab, line feed, vertical tab, form feed
# and carriage return. Every other character belongs to a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a new folder in the cluster's shared folder and read it
    back, so later steps neither recompute it nor depend on one executor."""
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(df: DataFrame, text: str, keep: list[str], fields: str,
              make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Columns computed from whole texts, in Arrow batches.

    ``make()`` runs once per task and returns a function from a list of texts
    to a list of Arrow arrays or value lists, one per column in ``fields`` (a
    DDL string). The ``keep`` columns pass through untouched, so ids keep
    their exact values and nulls.
    """
    new = _fields(df.sparkSession, fields)
    source = df.select(*keep, F.col(text).alias("__text"))
    schema = source.select(*keep).schema
    for field in new:
        schema = schema.add(field)
    names = [f.name for f in schema]
    from pyspark.sql.pandas.types import to_arrow_schema
    types = [t.type for t in to_arrow_schema(schema)][len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("__text")):
                made = work(part.column(len(keep)).to_pylist())
                arrays = [a if isinstance(a, pa.Array) else pa.array(a, type=t)
                          for a, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *arrays], names=names)

    return source.mapInArrow(run, schema)


def _fields(spark: SparkSession, ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl).fields


def slices(batch: pa.RecordBatch, text: int, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text, at least a row each."""
    sizes = np.diff(np.frombuffer(batch.column(text).buffers()[1], dtype=_offset(batch.column(text)))
                    [batch.column(text).offset:][:batch.num_rows + 1]) if batch.num_rows else np.zeros(0)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _offset(array: pa.Array):
    return np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is split between two.

    Each table holds about ``rows`` rows, more only where one key has more.
    """
    held: list[pa.RecordBatch] = []
    count, last = 0, None
    for batch in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
        values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        if count >= rows and (changed := np.flatnonzero(values != last)).size:
            cut = int(changed[0])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, count, batch = [], 0, batch.slice(cut)
        held.append(batch)
        count, last = count + batch.num_rows, values[-1]
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph of long ids.

    edges: (a, b). Returns (id, root), root being the smallest id of the
    component, for every id that has an edge. In each round whole components
    join the neighbouring one with the smallest root, so few rounds suffice.
    """
    both = saved(edges.select("a", "b").where("a <> b")
                 .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a <> b"))
                 .distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near")))
        # A hook from an old root to the smaller root found beside it moves
        # every member of the old component at once.
        met = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("next"))
        hooks = met.groupBy(F.col("root").alias("old")).agg(F.min("next").alias("new"))
        moved = saved(met.join(hooks, met.root == hooks.old)
                      .select("id", F.col("new").alias("root"), (F.col("new") < F.col("root")).alias("moved")), "roots")
        roots = moved.select("id", "root")
        if not moved.where("moved").limit(1).count():
            return roots
