"""Quality rules: fixed limits and robust multivariate outliers.

Every document gets a vector of transformed text statistics. For each language
and source, a minimum-covariance-determinant estimate finds the centre and
spread of the densest part of those vectors by concentration steps, and
documents too far from it by Mahalanobis distance are rejected. All of it is
built-in column functions; only grouped aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30

# Least spread taken for each statistic, in its own unit. Most documents of a
# clean source have no symbols or repeats at all, so the spread found there
# can be zero, and a single such line must not make an outlier.
SPREAD_FLOOR = {"x_length": 1.0, "x_word": 0.7, "x_symbol": 0.5, "x_line": 0.7, "x_repeat": 0.7}
STATS = list(SPREAD_FLOOR)
CHI2_MEDIAN = 4.351  # of as many degrees of freedom as there are statistics


def let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words covered by windows of ``size`` words found twice or more."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.transform(
            F.filter(F.transform(p, lambda x, i: F.struct(
                x["i"].alias("at"),
                (F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["at"]))
        return let(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))),
            F.lit(0), lambda a, b: a + b))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    def windows(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (size - 1)),
                           lambda i: F.xxhash64(F.slice(codes, i, size)))
    return F.when(F.size(words) < size + 1, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: let(windows(codes), count))).cast("long")


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with word, symbol, repeated-line and repeated-word counts.

    A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))
    return documents.withColumn("__s", let(words_of(F.col(text)), counts)).select(*documents.columns, "__s.*")


def _vectors(stats: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return stats.withColumns({
        "x_length": F.log1p("n_words"),
        "x_word": F.col("word_chars") / n,
        "x_symbol": F.log1p(100 * F.col("n_symbols") / n),
        "x_line": F.log1p("n_dup_lines"),
        "x_repeat": F.log1p(100 * F.col("n_repeat_words") / n)})


def _whitening(moments: DataFrame) -> DataFrame:
    """cell, centre m_i and the inverse Cholesky factor w_i_j of each spread."""
    p = range(len(STATS))
    out = moments
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j
                                 else rest / F.col(f"l_{j}_{j}"))
    for i in p:
        for j in range(i + 1):
            made = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w_{i}_{j}", made / F.col(f"l_{i}_{i}"))
    return out.select("cell", *[f"m_{i}" for i in p], *[f"w_{i}_{j}" for i in p for j in range(i + 1)])


def _distance(vectors: DataFrame, shapes: DataFrame) -> DataFrame:
    p = range(len(STATS))
    parts = [sum((F.col(f"w_{i}_{j}") * (F.col(STATS[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0)) for i in p]
    return vectors.join(shapes, "cell").select(*vectors.columns, sum((x * x for x in parts), F.lit(0.0)).alias("d2"))


def _entries(name: str) -> list[str]:
    return [f"{name}_{i}_{j}" for i in range(len(STATS)) for j in range(i + 1)]


def robust_shapes(vectors: DataFrame, core: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant centre m_i and spread c_i_j of each cell.

    Starts at the medians and repeats concentration steps: keep the ``core``
    share of rows nearest to the centre, and estimate centre and covariance
    from them. The last spread is scaled so that the median distance is that
    of a normal distribution.
    """
    p = range(len(STATS))
    median = [F.percentile_approx(c, 0.5, 1000).alias(f"m_{i}") for i, c in enumerate(STATS)]
    floor = [F.lit(v * v) for v in SPREAD_FLOOR.values()]
    shapes = saved(vectors.groupBy("cell").agg(*median).select(
        "*", *[(floor[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)]), "shapes")
    for _ in range(steps):
        far = _distance(vectors, _whitening(shapes))
        # Written first: one row per cell, so a cell of all documents isn't shuffled to meet it.
        edge = saved(far.groupBy("cell").agg(F.percentile_approx("d2", core, 1000).alias("edge")), "edges")
        moments = far.join(edge, "cell").where("d2 <= edge").groupBy("cell").agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(STATS)],
            *[F.covar_pop(STATS[i], STATS[j]).alias(f"v_{i}_{j}") for i in p for j in range(i + 1)])
        shapes = saved(moments.select("cell", *[f"m_{i}" for i in p], *[
            (F.col(f"v_{i}_{j}") + (floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
            for i in p for j in range(i + 1)]), "shapes")
    scale = _distance(vectors, _whitening(shapes)).groupBy("cell").agg(
        F.greatest(F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return shapes.join(scale, "cell").select(
        "cell", *[f"m_{i}" for i in p], *[(F.col(c) * F.col("scale")).alias(c) for c in _entries("c")])


def blended(cells: DataFrame, shapes: DataFrame, wider: DataFrame, prior: float) -> DataFrame:
    """Shapes of cells (cell, wide, n) drawn towards those of the wider cells
    that hold them, as if ``prior`` documents of the wider cell were added."""
    p = range(len(STATS))
    around = wider.select(F.col("cell").alias("wide"), *[F.col(c).alias(f"w{c}") for c in [f"m_{i}" for i in p] + _entries("c")])
    own = F.col("n") / (F.col("n") + prior)
    mixed = lambda c: own * F.col(c) + (1 - own) * F.col(f"w{c}")
    apart = [F.col(f"m_{i}") - F.col(f"wm_{i}") for i in p]
    return cells.join(shapes, "cell").join(around, "wide").select(
        "cell", *[mixed(f"m_{i}").alias(f"m_{i}") for i in p],
        *[(mixed(f"c_{i}_{j}") + own * (1 - own) * apart[i] * apart[j]).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)])


def quality_rules(documents: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
                  source: str = "source", prior: float = 200.0, max_distance: float = 40.0) -> DataFrame:
    """One row per document: its statistics, base_failed, distance and kept.

    base_failed: under MIN_WORDS words, or over MAX_REPEAT_PCT percent of the
    words in repeated windows. Other documents are kept unless their squared
    distance from the cell of their language and source passes
    ``max_distance``. Each cell's estimate is blended with its language's, and
    that with the one of all documents, by their sizes: ``prior`` documents
    weigh as much as the wider estimate. Null languages and sources are cells
    of their own. Repeated rows count as often as they occur.
    """
    stats = saved(text_statistics(documents.select(
        F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.col(language).alias("lang"),
        F.col(source).alias("source"))).drop("text"), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    everywhere, of_language = F.lit("[]"), F.to_json(F.array("lang"))
    vectors = _vectors(stats.withColumn("base_failed", failed)).withColumns({
        "lang": F.coalesce("lang", F.lit("\0")), "source": F.coalesce("source", F.lit("\0"))}) \
        .withColumn("cell", F.to_json(F.array("lang", "source")))
    passed = vectors.where("not base_failed")
    members = saved(passed.select(F.explode(F.array("cell", of_language, everywhere)).alias("cell"), *STATS), "vectors")
    shapes = saved(robust_shapes(members), "shapes")
    sizes = passed.groupBy("lang", "cell").agg(F.count("*").alias("n"))
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n")).select(of_language.alias("cell"), everywhere.alias("wide"), "n")
    wider = blended(languages, shapes, shapes, prior)
    # Written first, so that its size decides how it meets the documents.
    cells = saved(_whitening(blended(sizes.select("cell", of_language.alias("wide"), "n"), shapes, wider, prior)), "cells")
    judged = _distance(passed, cells).withColumnRenamed("d2", "distance")
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (judged.select(*out, (F.col("distance") <= max_distance).alias("kept"), "distance")
            .unionByName(vectors.where("base_failed").select(
                *out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
            .withColumnRenamed("doc_id", id_column))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the documents table."""
    return quality_rules(table(spark, folder, "documents"))
