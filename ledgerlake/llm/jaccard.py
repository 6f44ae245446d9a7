"""Similarity join of documents by shared word n-grams, by chosen paths.

Each document is the set of its n-grams. A run starts with all sets in one
node and splits recursively: a node samples one or two places of a minhash
vector, and a set moves on to the child named by the n-gram it holds there, so
similar sets keep meeting while others part. The small buckets at the ends of
the paths are searched by brute force, and independent runs repeat until the
recall aimed for. What the buckets link is gathered once per group and checked
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import components, saved, slices, table, whole_groups
from ledgerlake.llm.windows import mix, prefix_sums, span_hashes, with_body, word_codes

PLACES = 128  # of the minhash vector
DEPTH = 5
GROUP_BLOCK = 2048


def ngram_set(body: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of words; a shorter text with any
    words has one, made of all of them."""
    codes = word_codes(body)
    if not len(codes):
        return np.zeros(0, np.uint64)
    at = np.arange(max(1, len(codes) - n + 1))
    return np.unique(span_hashes(prefix_sums(codes), at, np.minimum(at + n, len(codes))))


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The least hash in each of PLACES equal ranges; an empty range borrows
    the next one's, marked by the distance."""
    place = (grams >> np.uint64(57)).astype(np.int64)
    filled, first = np.unique(place, return_index=True)
    at = np.searchsorted(filled, np.arange(PLACES))
    source = filled[at % len(filled)]
    return mix(grams[first[at % len(filled)]] + ((source - np.arange(PLACES)) % PLACES).astype(np.uint64))


def chosen_paths(vectors: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, path) at the end of every path. Each node picks one place, and a
    second one a quarter of the time, from the path alone, so that sets at the
    0.8 similarity aimed for keep about one shared child."""
    row = np.repeat(np.arange(len(vectors)), runs)
    path = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(vectors))
    for _ in range(DEPTH):
        first, second = mix(path ^ np.uint64(1)), mix(path ^ np.uint64(2))
        more = (second >> np.uint64(62)) == 0
        place = np.r_[first, second[more]] % np.uint64(PLACES)
        row, path = np.r_[row, row[more]], np.r_[path, path[more]]
        path = mix(path * np.uint64(31) + vectors[row, place.astype(np.int64)] + place)
    return row, path


def missed_share(runs: int, similarity: float) -> float:
    """Chance that a pair of this similarity never meets."""
    meets = 1.0
    for _ in range(DEPTH):
        meets = 1 - (1 - similarity * meets) * (1 - similarity * meets / 4)
    return (1 - meets) ** runs


def runs_for(recall: float, similarity: float) -> int:
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed_share(1, similarity))))


def link_buckets(path: np.ndarray, sketch: np.ndarray, size: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the probably similar rows of each bucket: every row
    with the first of its set. Rows come sorted by path and text, so the buckets
    of a large set of similar texts mostly name the same first one, and their
    pairs repeat instead of adding up."""
    root = np.arange(len(path))
    slack = 4 * np.sqrt(similarity * (1 - similarity) / np.minimum(size, PLACES))
    rows = np.arange(len(path))
    for step in range(1, len(path)):
        rows = rows[rows + step < len(path)]
        rows = rows[path[rows] == path[rows + step]]
        if not len(rows):
            break
        a = rows[root[rows] != root[rows + step]]
        b = a + step
        fits = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b])
        a, b = a[fits], b[fits]
        for at in range(0, len(a), 100_000):
            x, y = a[at:at + 100_000], b[at:at + 100_000]
            near = (sketch[x] == sketch[y]).mean(1) >= similarity - slack[x]
            for i, j in zip(x[near].tolist(), y[near].tolist(), strict=True):
                while root[i] != i:
                    i = root[i]
                while root[j] != j:
                    j = root[j]
                if i != j:
                    root[max(i, j)] = min(i, j)
        while (root[root] != root).any():
            root = root[root]
    member = np.flatnonzero(root != np.arange(len(path)))
    return root[member], member


def exact_links(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every set to the others, and a common label for linked sets.
    With ``right``, only links between the two lists count."""
    sets = left + (right or [])
    grams = np.concatenate(sets)
    size = np.array([len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], np.repeat(np.arange(len(sets)), size)[order]
    links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i, own in enumerate(left):
        low, high = np.searchsorted(grams, own), np.searchsorted(grams, own, "right")
        count = high - low
        at = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        near = shared >= similarity * (size + len(own) - shared) - 1e-9
        near[i] = False
        if right is not None:
            near[:len(left)] = False
            links[near] += 1
        links[i] += near.sum()
        if near.any():
            met = np.unique(np.r_[label[near], label[i]])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    return links, label


def _profiles(bodies: DataFrame, n: int, runs: int) -> DataFrame:
    """doc_id, uid, content (a hash of the set; null if empty), size, sketch, paths."""
    kind = dict(bodies.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                sets = [ngram_set(b, n) for b in part.column(2).to_pylist()]
                some = [i for i, s in enumerate(sets) if len(s)]
                vectors = np.array([minhashes(sets[i]) for i in some], np.uint64).reshape(-1, PLACES)
                row, path = chosen_paths(vectors, runs)
                paths = [None] * len(sets)
                order = np.argsort(row, kind="stable")
                for i, p in zip(some, np.split(path[order], np.cumsum(np.bincount(row, minlength=len(some)))[:-1]), strict=False):
                    paths[i] = np.unique(p).view(np.int64)
                sketches = [None] * len(sets)
                for i, v in zip(some, vectors, strict=True):
                    sketches[i] = v.astype(np.uint8).tobytes()
                content = [int(mix(np.cumsum(mix(s + np.uint64(7)))[-1:] + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None
                           for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(content, pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                     pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                    names=["doc_id", "uid", "content", "size", "sketch", "paths"])
    return bodies.mapInArrow(run, f"doc_id {kind}, uid long, content long, size int, sketch binary, paths array<long>")


def _candidate_links(texts: DataFrame, similarity: float) -> DataFrame:
    stops = texts.select("content", F.explode("paths").alias("path"))
    shared = stops.groupBy("path").agg(F.count("*").alias("n")).where("n > 1").select("path")
    met = stops.join(shared, "path").join(texts.select("content", "size", "sketch"), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "path"):
            sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
            a, b = link_buckets(group["path"].to_numpy(), sketch, group["size"].to_numpy(), similarity)
            content = group["content"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(content[a]), pa.array(content[b])], names=["a", "b"])
    found = (met.select("path", "content", "size", "sketch").repartition("path").sortWithinPartitions("path", "content")
             .mapInArrow(run, "a long, b long"))
    # A text meets at most one first per bucket. It keeps its link to the least of
    # them, which takes over those to the others: texts of a large set share these.
    firsts = found.groupBy("b").agg(F.array_sort(F.collect_set("a")).alias("firsts"))
    others = F.concat(F.slice("firsts", F.lit(2), F.size("firsts")), F.array("b"))
    return firsts.select(F.col("firsts")[0].alias("a"), F.explode(others).alias("b")).distinct()


def _compared(bodies: DataFrame, placed: DataFrame, n: int, similarity: float, across: bool) -> DataFrame:
    """Exact links between the texts of each cell: (a, b, links).

    placed: uid, content, cell, right and label. Within one block a row tells a
    text's links and a text of the same kind, b. ``across`` two blocks only
    links between them count; there a row tells either a text's links (b null)
    or two labels that some link joins, so rows do not grow with a group's square.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [ngram_set(b, n).tobytes() for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], names=["uid", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell", 1000):
            cell = group["cell"].to_numpy()
            edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part = group.slice(start, end - start)
                content, known = part["content"].to_numpy(), part["label"].to_numpy()
                grams = [np.frombuffer(g, np.uint64) for g in part["grams"].to_pylist()]
                split = int((~part["right"].to_numpy()).sum())
                links, label = exact_links(grams[:split], grams[split:] if across else None, similarity)
                other = pa.array(content[label])
                if across:
                    met = np.unique(np.stack([known, known[label]], 1)[known != known[label]], axis=0)
                    other = pa.concat_arrays([pa.nulls(len(content), pa.int64()), pa.array(met[:, 1])])
                    content, links = np.r_[content, met[:, 0]], np.r_[links, np.zeros(len(met), np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(content), other, pa.array(links)], names=["a", "b", "links"])
    members = bodies.join(placed.select("uid"), "uid", "left_semi").dropDuplicates(["uid"]).select("uid", "body")
    return (placed.join(members.mapInArrow(sets, "uid long, grams binary"), "uid")
            .select("cell", "right", "content", "label", "grams")
            .repartition("cell").sortWithinPartitions("cell", "right").mapInArrow(compare, "a long, b long, links long"))


def _exact(bodies: DataFrame, groups: DataFrame, n: int, similarity: float) -> DataFrame:
    """Exact links within groups, see _compared. A large group is cut into
    blocks of bounded size, which are compared in pairs."""
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    placed = groups.join(blocks, "root").select("uid", "content", "root", "blocks", own.alias("own"))
    within = saved(_compared(bodies, placed.select(
        "uid", "content", F.xxhash64("root", "own").alias("cell"), F.lit(False).alias("right"),
        F.col("content").alias("label")), n, similarity, False), "links-within")
    pairs = (placed.where("blocks > 1").join(within.select(F.col("a").alias("content"), F.col("b").alias("label")), "content")
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).where("own <> other")
             .select("uid", "content", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     (F.col("own") > F.col("other")).alias("right"), "label"))
    return within.unionByName(_compared(bodies, pairs, n, similarity, True))


def _classes(documents: DataFrame, n: int, similarity: float, recall: float, id_column: str, text: str) -> DataFrame:
    bodies = with_body(documents, id_column, text)
    profiles = saved(_profiles(bodies, n, runs_for(recall, similarity)), "profiles")
    texts = saved(profiles.where("content is not null").dropDuplicates(["content"]), "texts")
    groups = components(_candidate_links(texts, similarity)).withColumnRenamed("id", "content")
    exact = saved(_exact(bodies, groups.join(texts.select("content", "uid"), "content"), n, similarity), "links")
    classes = components(exact)
    links = exact.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("n_links"))
    copies = (profiles.where("content is not null").groupBy("content")
              .agg(F.min(F.struct("doc_id", "uid")).alias("least"), F.count("*").alias("n_copies"))
              .join(links, "content", "left").join(classes.withColumnRenamed("id", "content"), "content", "left")
              .withColumn("root", F.coalesce("root", "content")))
    names = copies.groupBy("root").agg(F.min("least").alias("head"))
    found = copies.join(names, "root").select("content", "head", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return profiles.select("doc_id", "uid", "content").join(found, "content", "left").select(
        "doc_id", "uid", F.coalesce("head", F.struct("doc_id", "uid")).alias("head"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def similar_documents(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: class_id, n_links and n_copies.

    Two texts are linked if their n-gram sets have at least this Jaccard
    similarity. A class is all that links connect, named by its smallest id (a
    null id comes first). n_links counts the different n-gram sets linked with
    the document's own, n_copies the documents that share its set, itself
    included. A text without words, or null, is a class of its own. A repeated
    row is one more copy. Other columns are not read.
    """
    return _classes(documents, n, similarity, recall, id_column, text).select(
        F.col("doc_id").alias(id_column), F.col("head.doc_id").alias("class_id"), "n_links", "n_copies")


def one_of_each_class(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document of every class, with all its columns; one row where
    rows repeat."""
    heads = _classes(documents, n, similarity, recall, id_column, text).where("uid = head.uid").select("uid").distinct()
    key = F.xxhash64(F.col(id_column), F.coalesce(F.col(text).cast("string"), F.lit("")))
    rows = documents.select(key.alias("uid"), F.struct("*").alias("row")).join(heads, "uid")
    place = F.row_number().over(Window.partitionBy("uid").orderBy("uid"))
    return rows.withColumn("place", place).where("place = 1").select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates in the documents table: five-word n-grams at
    a similarity of 0.8 or more."""
    return similar_documents(table(spark, folder, "documents"))
