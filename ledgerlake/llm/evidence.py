"""Class evidence for documents, learned from a table of labelled ones.

Documents are clean, low (poor quality) or toxic. The evidence is a short
vector of style measures and of the strongest telling word stem, all built-in
column functions; a softmax model over it is fitted on the driver from a
bounded sample of labelled rows, and applied as column arithmetic.

Stems rather than words, because inflected languages spread one insult over
many forms, each of them rare.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.rules import let, words_of

CLASSES = ("clean", "low", "toxic")
N_FEATURES = 6

# Stems are the first letters of a word, of each of these lengths.
STEM_LENGTHS = range(3, 9)
# A stem may tell only once several words of a document begin with it.
TIMES = 3
# All that parts words for stems: ASCII and Latin-1 signs, so that quotes,
# brackets and elisions do not hide a word.
SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF]+"


def class_of(quality: Column, toxic: Column) -> Column:
    """Toxic wins over quality; a row without either label has no class."""
    return F.when(toxic == 1, "toxic").when(quality == 0, "low").when(quality == 1, "clean")


@dataclass
class Lexicon:
    """Telling stems (hashed) and, for low and toxic, their log odds when one,
    two, and up to TIMES words begin with them. ``heads`` holds the first
    letters of the words that have such a stem, so that all other words are
    passed over at once."""

    stems: list[int]
    odds: dict[str, list[list[float]]]
    heads: list[str]

    def strongest(self, text: Column) -> Column:
        """The highest log odds found in a text for low and for toxic."""
        if not self.stems:
            return F.array(F.lit(0.0), F.lit(0.0))
        stems = F.array(*[F.lit(h) for h in self.stems])

        def best(found: Column, name: str) -> Column:
            odds = F.array(*[F.lit(float(x)) for row in self.odds[name] for x in row])
            times = lambda h: F.least(F.size(F.filter(found, lambda g: g == h)), F.lit(TIMES))
            at = lambda h: (F.array_position(stems, h) - 1) * TIMES + times(h)
            return F.coalesce(F.array_max(F.transform(
                F.array_distinct(found), lambda h: F.element_at(odds, at(h).cast("int")))), F.lit(0.0))
        words = F.filter(stem_words(text), lambda w: head_of(w).isin(self.heads))
        return let(F.filter(stems_of(words), lambda h: h.isin(self.stems)),
                   lambda found: F.array(best(found, "low"), best(found, "toxic")))


@dataclass
class ClassModel:
    """lexicon: telling stems; weights: one row per class over the
    standardized features and a constant."""

    lexicon: Lexicon
    mean: list[float]
    scale: list[float]
    weights: list[list[float]]

    def posteriors(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """The same rows with n_words and p_<class> columns that sum to 1."""
        found = documents.withColumn("__f", features(F.col(text), self.lexicon))
        scaled = [(F.col("__f.x")[i] - m) / s for i, (m, s) in enumerate(zip(self.mean, self.scale, strict=True))]
        scores = F.array(*[sum((x * w for x, w in zip(scaled, row, strict=False)), F.lit(row[-1])) for row in self.weights])
        shares = let(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return (found.withColumn("__p", shares)
                .select(*documents.columns, F.col("__f.n_words").alias("n_words"),
                        *[(F.col("__p")[i] / (F.col("__p")[0] + F.col("__p")[1] + F.col("__p")[2])).alias(f"p_{c}")
                          for i, c in enumerate(CLASSES)]))


def stem_words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SIGNS)


def head_of(word: Column) -> Column:
    """The letters that all stems of a word begin with."""
    return F.substring(word, 1, STEM_LENGTHS[0])


def stem_of(word: Column, size: int) -> Column:
    """The length is hashed too: a shorter word is then a stem of its own,
    which only the whole word matches."""
    return F.xxhash64(F.substring(word, 1, size), F.lit(size))


def stems_of(words: Column) -> Column:
    """Hashed stems of the distinct words, one of each length for every word."""
    def of_length(distinct: Column, size: int) -> Column:
        return F.transform(distinct, lambda w: stem_of(w, size))
    return let(F.array_distinct(words), lambda distinct: F.concat(*[of_length(distinct, k) for k in STEM_LENGTHS]))


def _heads(texts: DataFrame, stems: list[int]) -> list[str]:
    """First letters of the words with one of these stems, at most one a stem."""
    if not stems:
        return []
    telling = F.filter(F.array_distinct(stem_words(F.col("text"))),
                       lambda w: reduce(or_, [stem_of(w, k).isin(stems) for k in STEM_LENGTHS]))
    return sorted(r[0] for r in texts.select(F.explode(F.transform(telling, head_of))).distinct().collect())


def features(text: Column, lexicon: Lexicon) -> Column:
    """n_words and the evidence vector of a text; a null text has no words."""
    body = F.coalesce(text, F.lit(""))

    def measure(all_words: Column) -> Column:
        n = F.greatest(F.size(all_words), F.lit(1))
        return F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            F.concat(F.array(F.log1p(F.size(all_words)),
                             F.log1p(F.size(all_words)) - F.log1p(F.size(F.array_distinct(all_words))),
                             F.log1p(20 * F.regexp_count(body, F.lit(r"[#$%*&|!<>]")) / n),
                             F.log1p(F.length(body) / n)),
                     lexicon.strongest(text)).alias("x"))
    return let(words_of(text), measure)


def _first_of_copies(labelled: DataFrame) -> DataFrame:
    """One document of each group of near copies: those that share the
    smallest hash of three words in a row. Copies would pass off any stem of
    theirs as found again and again."""
    def smallest(words: Column) -> Column:
        return F.array_min(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
                                       lambda i: F.xxhash64(F.slice(words, i, 3))))
    first = (labelled.select("doc_id", let(stem_words(F.col("text")), smallest).alias("copy"))
             .groupBy("copy").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    return labelled.join(F.broadcast(first), "doc_id")


def telling_stems(labelled: DataFrame) -> Lexicon:
    """Stems found in more documents of a class than chance would give to any
    of all the stems tried, however many documents are labelled, and mostly in
    that class."""
    def counted(stems: Column) -> Column:
        # Equal stems are neighbours in order; the first TIMES of them count.
        def times(h: Column, i: Column) -> Column:
            count = F.lit(TIMES + 1)
            for back in range(TIMES, 0, -1):
                count = F.when(F.get(stems, i - back) == h, count).otherwise(F.lit(back))
            return count
        return F.transform(stems, lambda h, i: F.struct(h.alias("stem"), times(h, i).alias("times")))

    texts = _first_of_copies(labelled).persist()
    tried = None
    try:
        totals = {r["class"]: r["count"] for r in texts.groupBy("class").count().collect()}
        size = max(1, sum(totals.values()))
        each = (texts.select("class", F.inline(let(F.sort_array(stems_of(stem_words(F.col("text")))), counted)))
                .where(F.col("times") <= TIMES))
        # Most stems are rare; only those that can tell are counted in all classes.
        tried = (each.where("class <> 'clean'").groupBy("stem", "times")
                 .agg(*[F.count_if(F.col("class") == c).alias(c) for c in CLASSES[1:]])
                 .where(F.greatest(*CLASSES[1:]) >= 3).persist())
        n_tried = max(1, tried.count())
        counts = (each.join(F.broadcast(tried.select("stem", "times")), ["stem", "times"]).groupBy("stem", "times")
                  .agg(F.count("*").alias("n"), *[F.count_if(F.col("class") == c).alias(c) for c in CLASSES[1:]]))
        share = {c: totals.get(c, 0) / size for c in CLASSES[1:]}
        odds = {c: F.when((2 * F.col(c) >= F.col("n")) & (_surprise(F.col(c), F.col("n"), share[c]) > float(np.log(n_tried))),
                          F.log((F.col(c) + share[c]) / (F.col("n") - F.col(c) + 1 - share[c])) - float(np.log(share[c] / (1 - share[c]))))
                for c in CLASSES[1:] if 0 < share[c] < 1}
        rows = counts.select("stem", "times", *[odds.get(c, F.lit(None).cast("double")).alias(c) for c in CLASSES[1:]]) \
            .where(F.coalesce(*CLASSES[1:]).isNotNull()).collect()
        stems = sorted({r["stem"] for r in rows})
        heads = _heads(texts, stems)
    finally:
        texts.unpersist()
        if tried is not None:
            tried.unpersist()
    found = {(r["stem"], r["times"]): r for r in rows}
    value = lambda h, t, c: (found[h, t][c] or 0.0) if (h, t) in found else 0.0
    return Lexicon(stems, {c: [[max(value(h, u, c) for u in range(1, t + 1)) for t in range(1, TIMES + 1)] for h in stems]
                           for c in CLASSES[1:]}, heads)


def _surprise(hits: Column, n: Column, share: float) -> Column:
    """Bound on -log of the chance that ``hits`` or more of n documents are of
    a class that holds ``share`` of all; 0 where there are fewer than expected."""
    rest = n - hits
    return F.when(hits > n * share, hits * F.log(hits / (n * share))
                  + F.when(rest > 0, rest * F.log(rest / (n * (1 - share)))).otherwise(0.0)).otherwise(0.0)


def fit_classes(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ClassModel:
    """Fit on at most ``max_rows`` labelled documents, spread by a hash of
    their id; only their short feature vectors reach the driver."""
    known = (labels.select("doc_id", class_of(F.col("quality"), F.col("toxic")).alias("class"))
             .where("class is not null and doc_id is not null").dropDuplicates(["doc_id"]))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows ids and classes, so no text needs to be shuffled.
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        lexicon = telling_stems(labelled)
        rows = labelled.select("class", features(F.col("text"), lexicon)["x"].alias("x")).collect()
    finally:
        labelled.unpersist()
    if not rows:
        return ClassModel(lexicon, [0.0] * N_FEATURES, [1.0] * N_FEATURES,
                          [[0.0] * N_FEATURES + [b] for b in (5.0, 0.0, 0.0)])
    x = np.array([r["x"] for r in rows])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = np.c_[(x - mean) / scale, np.ones(len(x))]
    y = np.array([[r["class"] == c for c in CLASSES] for r in rows], dtype=float)
    weights = softmax_fit(x, y)
    return ClassModel(lexicon, mean.tolist(), scale.tolist(), weights.tolist())


def softmax_fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 2000) -> np.ndarray:
    """Ridge-penalized softmax weights (class x feature) by Newton steps on a
    bound of the curvature."""
    n, d = x.shape
    k = y.shape[1]
    bound = np.linalg.inv(0.5 * x.T @ x + ridge * np.eye(d))
    w = np.zeros((k, d))
    for _ in range(steps):
        p = np.exp((s := x @ w.T) - s.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        step = ((y - p).T @ x - ridge * w) @ bound
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w
