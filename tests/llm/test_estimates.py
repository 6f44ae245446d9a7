"""Robust outliers and mixing rates against plain numpy."""

import math

import numpy as np
import pytest

from ledgerlake.llm.evidence import CLASSES
from ledgerlake.llm.mixing import fit_rates
from ledgerlake.llm.rules import CHI2_MEDIAN, SPREAD_FLOOR, STATS, quality_rules

FLOOR = np.diag([v * v for v in SPREAD_FLOOR.values()])


def least(values, share):
    return np.sort(values)[math.ceil(share * len(values)) - 1]


def distances(x, centre, spread):
    return np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(spread), x - centre)


def shape(x):
    """Centre and spread of the densest part of the rows."""
    centre, spread = np.array([least(c, 0.5) for c in x.T]), FLOOR
    for _ in range(3):
        far = distances(x, centre, spread)
        near = x[far <= least(far, 0.75)]
        centre, spread = near.mean(0), np.cov(near.T, bias=True).reshape(len(STATS), -1) + FLOOR
    return centre, spread * max(least(distances(x, centre, spread), 0.5) / CHI2_MEDIAN, 1)


def blend(own, n, wider, prior=200):
    share, apart = n / (n + prior), own[0] - wider[0]
    return (share * own[0] + (1 - share) * wider[0],
            share * own[1] + (1 - share) * wider[1] + share * (1 - share) * np.outer(apart, apart))


def test_distances_of_large_and_tiny_cells(spark):
    rng = np.random.default_rng(2)
    cells = [("en", "a", 150), ("en", None, 40), ("de", "a", 3), ("fr", "b", 1)]
    rows = [(f"{lang}{source}{i}", " ".join("x" * int(k) for k in rng.integers(1, 9, rng.integers(20, 200))), lang, source)
            for lang, source, n in cells for i in range(n)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")).collect()}
    vectors = {}
    for name, text, lang, source in rows:
        r = found[name]
        assert not r.base_failed
        vectors[name] = np.array([np.log1p(r.n_words), r.word_chars / r.n_words, 0, 0, np.log1p(100 * r.n_repeat_words / r.n_words)])
    pick = lambda test: np.array([vectors[n] for n, _, lang, source in rows if test(lang, source)])
    whole = shape(pick(lambda *_: True))
    for lang, source, n in cells:
        of_lang = pick(lambda a, b: a == lang)
        own = pick(lambda a, b: (a, b) == (lang, source))
        wanted = distances(own, *blend(shape(own), n, blend(shape(of_lang), len(of_lang), whole)))
        names = [r[0] for r in rows if r[2:] == (lang, source)]
        assert [found[name].distance for name in names] == pytest.approx(wanted.tolist(), rel=1e-6)


def members(spark, shares, words, sources):
    rows = [(s, int(w), *map(float, p)) for s, w, p in zip(sources, words, shares, strict=True)]
    return spark.createDataFrame(rows, "source string, n_words int, " + ", ".join(f"p_{c} double" for c in CLASSES))


def test_rates_meet_targets_and_misses_are_told(spark, caplog):
    rng = np.random.default_rng(4)
    shares, words = rng.dirichlet([2, 1, 1], 200), rng.integers(20, 500, 200)
    table = members(spark, shares, words, rng.choice(["a", "b"], 200, p=[0.7, 0.3]).tolist())
    clean = words @ shares[:, 0]
    fit = fit_rates(table, {"clean": 1.0, "low": 0.3, "toxic": 0.2})
    rows = fit.add_to(table).collect()
    held = sum(np.array([r[f"p_{c}"] for c in CLASSES]) * r.rate * r.n_words for r in rows)
    assert not fit.missed and min(r.rate for r in rows) >= 0
    assert held == pytest.approx(np.array([1.0, 0.3, 0.2]) * clean, abs=2e-3 * clean)
    # Every document is half clean and half toxic, so these shares can't be had together.
    far = fit_rates(members(spark, [[0.5, 0.0, 0.5]] * 5, [100] * 5, ["a"] * 5), {"clean": 1.0, "toxic": 0.1})
    assert set(far.missed) >= {"toxic"} and "misses targets" in caplog.text
    small = members(spark, [[1.0, 0.0, 0.0]] * 101, [100] * 101, ["big"] * 100 + [None])
    assert fit_rates(small, {"clean": 1.0}, most_copies=2).limited == [None]
