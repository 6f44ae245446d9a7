"""Whitening and hard negatives against brute force."""

from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm.negatives import Codes, hard_negatives
from ledgerlake.llm.whitening import document_vectors_whitened, whiten, whole_vectors


def vectors(rng, n, size=6, copies=0):
    made = np.floor(rng.standard_normal((n, size)) @ rng.standard_normal((size, size)) * 100).astype(int).tolist()
    return made + [made[0]] * copies


def test_whitening_matches_plain_covariance(spark):
    rows = vectors(np.random.default_rng(1), 60, copies=40)
    table = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(rows)] + [(0, rows[0], ""), (500, None, ""), (501, [1, None], "")],
                                  "vec_id long, x array<long>, whitened string")
    x = np.array([*rows, rows[0]], float)
    for by_copies, fit in ((True, x), (False, np.unique(x, axis=0))):
        n, mean = len(fit), fit.mean(0)
        values = np.linalg.eigvalsh((fit - mean).T @ (fit - mean) / n)[::-1]
        found = whiten(table, 4, by_copies).collect()
        assert Counter(r.vec_id for r in found) == {i: 8 if i == 0 else 4 for i in range(100)}
        for r in found:
            own = np.array(rows[r.vec_id])
            assert r.n == n and r.deviation == int(((n * own - np.array([int(s) for s in fit.sum(0)])) ** 2).sum())
            assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        by = {(r.vec_id, r.component): r.whitened for r in found}
        white = np.array([[by[i, c] for c in range(1, 5)] for i in range(100)])
        # Distances do not depend on the sign of a component.
        basis = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
        plain = ((np.array(rows) - mean) @ basis[1][:, ::-1] / np.sqrt(basis[0][::-1]))[:, :4]
        assert np.allclose(np.abs(white), np.abs(plain), atol=1e-8)


def test_whitening_of_odd_tables(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [])]
    for name, kept, wanted in (("equal", rows, []), ("empty", [], []), ("two", [*rows, (8, [1.5, 1.0]), (9, [3.0])], [1, 2, 8])):
        spark.createDataFrame(kept, schema).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = document_vectors_whitened(spark, str(tmp_path / name)).collect()
        assert sorted(r.vec_id for r in found) == wanted
    assert {round(abs(r.whitened), 9) for r in found} == {0.707106781, 1.414213562}
    huge = spark.createDataFrame([(1, [2 ** 40]), (2, [0])], "vec_id long, x array<long>")
    assert {r.deviation for r in whiten(huge).collect()} == {2 ** 63 - 1}
    assert whole_vectors(spark.createDataFrame([(1, [-0.5])], schema)).first().x == [99_488]


def brute(rows, anchors, k=5):
    """Every anchor's negatives, by scoring all rows."""
    found = set()
    for a, label, q in anchors:
        scored = sorted((-int(np.dot(q, v)), i, l) for i, l, v in rows if len(v) == len(q))
        for s, positive, _ in [r for r in scored if r[2] == label and r[1] != a][:k]:
            fits = [(i, -t) for t, i, l in scored if l != label and 80 * -s <= 100 * -t <= 100 * -s]
            found |= {(a, positive, rank, i, -s, t) for rank, (i, t) in enumerate(fits[:k], 1)}
    return found


@pytest.mark.parametrize("size,spread", [(5, 1.0), (64, 0.3), (70, 0.5)])
def test_hard_negatives_match_brute_force(spark, size, spread):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((4, size))
    rows = [(i, int(rng.integers(3)), np.floor(256 * (centres[i % 4] + spread * rng.standard_normal(size))).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 2, rows[3][2]) for i in range(30)] + [(2000, 1, [0.0] * size), (2001, 1, [1.0, 2.0])]
    odd = [(None, 1, rows[0][2]), (3000, None, rows[0][2]), (3001, 1, None), (3002, 1, [None] * size)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "id long, label int, terms array<double>, key string")
    anchors = table.where("id % 20 = 0")
    found = hard_negatives(table, anchors.unionByName(anchors), block_rows=64, pack_rows=16, parts=3).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute(rows, [r for r in rows if r[0] % 20 == 0])
    assert hard_negatives(table.limit(0), anchors.limit(0)).collect() == []
    assert hard_negatives(table.limit(0), anchors).collect() == []


def test_intervals_hold_the_product():
    rng = np.random.default_rng(3)
    terms = np.r_[np.floor(rng.standard_normal((300, 70)) * 50), np.zeros((1, 70)), np.full((1, 70), 1e6)]
    codes = Codes.of(np.arange(302), np.zeros(302, int), terms)
    low, high = codes.intervals(terms)
    exact = terms @ terms.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high < exact.max(1, keepdims=True)).mean() > 0.3
