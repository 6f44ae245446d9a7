"""Mixing towards target domain weights with soft membership.

A classifier trained on the labels table gives every document a posterior over
the domains. Projected-gradient least squares then fits a nonnegative rate for
every document so that the expected tokens of each domain and of each source
match their target. Each step sums a few numbers per source over all documents;
the rates stay a column expression of the posteriors and the source.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table
from ledgerlake.llm.evidence import CLASSES, ClassModel, fit_classes

log = logging.getLogger(__name__)

# Tokens wanted of each domain, in parts of the clean tokens at hand.
TARGETS = {"clean": 1.0, "low": 0.05, "toxic": 0.05}
MOST_COPIES = 4  # text repeated more often adds little
SHARES = [f"p_{c}" for c in CLASSES]


@dataclass
class Rates:
    """What each domain and each source takes off the rate of one. ``missed``
    holds what each target lacks, as a share of it, where that is more than the
    tolerance; ``limited`` the sources that the most copies keep from theirs."""

    by_class: np.ndarray
    by_source: dict[str | None, float]
    missed: dict[str, float] = field(default_factory=dict)
    limited: list[str | None] = field(default_factory=list)

    def add_to(self, members: DataFrame) -> DataFrame:
        """members with a column rate, >= 0."""
        rows = F.from_json(F.lit(json.dumps([{"s": s, "y": y} for s, y in self.by_source.items()])),
                           "array<struct<s: string, y: double>>")
        moves = members.sparkSession.range(1).select(F.inline(rows).alias("__s", "__y"))
        taken = sum((F.col(p) * float(x) for p, x in zip(SHARES, self.by_class, strict=True)), F.coalesce("__y", F.lit(0.0)))
        return (members.join(F.broadcast(moves), F.col("source").eqNullSafe(F.col("__s")), "left")
                .withColumn("rate", F.greatest(F.lit(0.0), 1 - taken)).drop("__s", "__y"))


def source_targets(tokens: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """Tokens wanted of each source, as many in all as there are: in
    proportion to the square root of its own, so that no large source drowns
    the others, but no source more than ``most`` times over."""
    low, high = 0.0, most * float(np.sqrt(tokens.max(initial=0.0)))
    for _ in range(60):
        middle = (low + high) / 2
        if np.minimum(most * tokens, middle * np.sqrt(tokens)).sum() < tokens.sum():
            low = middle
        else:
            high = middle
    return np.minimum(most * tokens, high * np.sqrt(tokens))


def fit_rates(members: DataFrame, targets: dict[str, float], steps: int = 40, tolerance: float = 1e-3,
              most_copies: float = MOST_COPIES) -> Rates:
    """members: source, n_words and a posterior per domain. A domain without a
    target is left as the others make it.

    Starts at one copy of every document. The steps against the gradient of
    the misses, scaled by their curvature, are added up before they are
    projected to rates of zero or more; a step that overshoots is halved.
    Targets that stay out of reach are told by the result and in the log.
    """
    weight = F.col("n_words")
    k = range(len(CLASSES))
    rates, wanted, best = Rates(np.zeros(len(CLASSES)), {}), None, np.inf
    found = rates
    for _ in range(steps):
        moving = F.when(F.col("rate") > 0, weight).otherwise(0)
        rows = rates.add_to(members).groupBy("source").agg(
            F.sum(F.col("rate") * F.col("rate") * weight).alias("square"),
            *[F.sum(weight * F.col(s)).alias(f"all_{i}") for i, s in enumerate(SHARES)],
            *[F.sum(F.col("rate") * weight * F.col(s)).alias(f"t_{i}") for i, s in enumerate(SHARES)],
            *[F.sum(moving * F.col(SHARES[i]) * F.col(SHARES[j])).alias(f"g_{i}_{j}") for i in k for j in range(i + 1)]).collect()
        rows.sort(key=lambda r: (r["source"] is not None, r["source"] or ""))
        there = np.array([[r[f"all_{i}"] for i in k] for r in rows], dtype=float).reshape(-1, len(CLASSES))
        clean = there[:, 0].sum()
        if not clean:
            break
        if wanted is None:
            wanted = np.array([targets[c] * clean if c in targets else there[:, i].sum() for i, c in enumerate(CLASSES)])
            of_source = source_targets(there[:, 0], most_copies) * wanted.sum() / clean
            held_to = np.array([c in targets for c in CLASSES])
            ridge = 1e-7 * clean
            at, at_source = np.zeros(len(CLASSES)), np.zeros(len(rows))
        value = (sum(r["square"] for r in rows) / 2 + at @ wanted + at_source @ of_source
                 + ridge * (at @ at + at_source @ at_source) / 2)
        if value > best + 1e-9 * abs(best):
            size /= 2
        else:
            held = np.array([[r[f"t_{i}"] for i in k] for r in rows])
            miss = (held.sum(0) - wanted - ridge * at) * held_to
            source_miss = held.sum(1) - of_source - ridge * at_source
            edge = tolerance * wanted.max()
            # The ridge settles even what can't be met, so the plain differences tell what is missed.
            lacks = [(c, w - h, w) for c, h, w, told in zip(CLASSES, held.sum(0), wanted, held_to, strict=True) if told] + [
                (f"source {r['source']}", w - h, w) for r, h, w in zip(rows, held.sum(1), of_source, strict=True)]
            most = there[:, 0] * most_copies * wanted.sum() / clean
            found = replace(rates, missed={name: float(lack / max(w, 1)) for name, lack, w in lacks if abs(lack) > 2 * edge},
                            limited=[r["source"] for r, w, m in zip(rows, of_source, most, strict=True) if w >= m > 0])
            if max(np.abs(miss).max(), np.abs(source_miss).max()) <= edge:
                break
            each = np.array([[[r[f"g_{max(i, j)}_{min(i, j)}"] for j in k] for i in k] for r in rows])
            cross = each.sum(2) * held_to
            # Sources do not overlap, so their part of the curvature is
            # diagonal and is eliminated first.
            own = each.sum((1, 2)) + ridge
            curve = each.sum(0) * np.outer(held_to, held_to) + np.diag(np.where(held_to, ridge, 1.0))
            step = np.linalg.solve(curve - cross.T @ (cross / own[:, None]), miss - cross.T @ (source_miss / own))
            source_step = (source_miss - cross @ step) / own
            best, start, source_start, size = value, at, at_source, 1.0
        at, at_source = start + size * step, source_start + size * source_step
        rates = Rates(at, {r["source"]: float(y) for r, y in zip(rows, at_source, strict=True)})
    if found.missed or found.limited:
        log.warning("mixing misses targets by these shares: %s; sources held to %s copies: %s",
                    found.missed, most_copies, found.limited)
    return found


def _members(documents: DataFrame, model: ClassModel, text: str, source: str, *keep: Column) -> DataFrame:
    return model.posteriors(documents.select(
        *keep, F.col(source).cast("string").alias("source"), F.col(text).alias("text"))).drop("text")


def mixing_rates(documents: DataFrame, model: ClassModel, targets: dict[str, float] = TARGETS,
                 id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: n_words, posteriors and rate, the copies expected.

    A document without words adds nothing to any domain and takes the rate
    that its posterior and source give. Repeated rows are documents of their
    own, and null is a source of its own. Other columns are not read.
    """
    members = saved(_members(documents, model, text, source, F.col(id_column)), "members")
    return fit_rates(members, targets).add_to(members).drop("source")


def mixed_documents(documents: DataFrame, model: ClassModel, targets: dict[str, float] = TARGETS,
                    id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents drawn at their rates, rounded to hundredths: a rate of 2.3
    gives two copies and, for three documents in ten, a third. The draw follows
    from id and text, so repeated runs agree."""
    weights = saved(_members(documents, model, text, source).select("source", "n_words", *SHARES), "members")
    draw = F.pmod(F.xxhash64(F.col(id_column), F.col(text)), F.lit(1_000_003)) / 1_000_003
    drawn = fit_rates(weights, targets).add_to(
        _members(documents, model, text, source, F.struct("*").alias("row"), draw.alias("draw"))) \
        .withColumn("copies", F.floor(F.round("rate", 2) + F.col("draw")).cast("int"))
    return drawn.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing rates of the documents table, trained on its labels."""
    documents = table(spark, folder, "documents")
    return mixing_rates(documents, fit_classes(documents, table(spark, folder, "labels")))
