"""Recurring bytes, repeated phrases and near duplicates against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jaccard as jaccard_module
from ledgerlake.llm.jaccard import missed_share, one_of_each_class, runs_for, similar_documents
from ledgerlake.llm.phrases import remove_repeated_phrases
from ledgerlake.llm.suffixes import SuffixLevels, remove_recurring_bytes

WORDS = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, exact and near copies, periodic,
    short, empty, null and very long texts, and a row given twice."""
    rng = random.Random(3)
    words = lambda n: [f"{rng.choice('abcdefé')}{rng.randrange(900)}" for _ in range(n)]
    passage, base = words(70), words(160)
    rows = [(i, " ".join(words(40) + passage[rng.randrange(20):rng.randrange(45, 70)] + words(30))) for i in range(12)]
    rows += [(20 + i, " ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:])) for i in range(8)]
    rows += [(30, " ".join(base)), (31, " ".join(base)), (32, "again " * 300), (33, "ab " * 20), (34, ""), (35, None),
             (36, "\n\t "), (37, "one two"), (38, " ".join(words(20_000))), (39, "same\x00byte" * 60), (40, rows[0][1])]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", -1) for i, t in texts], "doc_id long, text string, kept string, windows int").repartition(3)


def test_recurring_bytes(documents, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[p:p + 200] for _, b in data for p in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        want[i, len(b), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_recurring_bytes(documents).collect())
    assert got == want


def test_suffix_levels_report_each_match_once():
    index = SuffixLevels(4)
    import numpy as np
    found = Counter()
    for uid, piece in enumerate([b"abcdef", b"xxbcde", b"qrstuv", b"bcdexx", b"zqrst"]):
        found.update(zip(*(x.tolist() for x in index.add([piece], np.array([uid]), np.array([0]))), strict=True))
    assert found == {(0, 1): 1, (1, 2): 1, (3, 0): 1, (2, 0): 1, (4, 1): 1}
    assert len(index.levels) < 4


def test_repeated_phrases(documents, texts):
    seen, want = set(), {}
    for i, t in sorted(set(texts), key=lambda x: x[0]):
        words = re.findall(WORDS, t or "")
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            if window in seen:
                gone[p:p + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    rows = remove_repeated_phrases(documents).collect()
    assert len(rows) == len(texts)
    assert all((r.n_words, r.n_removed, r.kept) == want[r.doc_id] for r in rows)


def test_similar_documents(documents, texts):
    sets = {}
    for i, t in texts:
        w = re.findall(WORDS, t or "")
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else None
    links = {i: {s for s in sets.values() if s and s != own and len(s & own) >= 0.8 * len(s | own)} if own else set()
             for i, own in sets.items()}
    got = {r.doc_id: r for r in similar_documents(documents).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    near = {20, 21, 22, 23, 24, 25, 26, 27, 30, 31}
    assert {got[i].class_id for i in near} == {20}
    assert got[40].class_id == 0 and got[3].n_copies == 2
    assert all(r.class_id == i for i, r in got.items() if i not in near | {40})
    kept = one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(sets) - near - {40} | {20})


def jaccard(a, b):
    return len(a & b) / len(a | b)


def grams(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def varied(rng, words, n, changes):
    """Copies of a text, each with its own changed words."""
    made = []
    for _ in range(n):
        copy = list(words)
        for at in rng.sample(range(len(words)), changes):
            copy[at] = f"new{rng.randrange(10**9)}"
        made.append(" ".join(copy))
    return made


def test_groups_larger_than_a_block(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = varied(rng, words, 70, 3) + varied(rng, words, 30, 6) + varied(rng, [f"v{i}" for i in range(90)], 20, 1)
    sets = [grams(t) for t in texts]
    near = [[i != j and jaccard(a, b) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    monkeypatch.setattr(jaccard_module, "GROUP_BLOCK", 8)
    rows = {r.doc_id: r for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == [sum(n) for n in near]
    classes = list(range(len(texts)))
    for i, row in enumerate(near):
        for j in np.flatnonzero(row).tolist():
            old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
            classes = [new if c == old else c for c in classes]
    assert [rows[i].class_id for i in range(len(texts))] == classes


def test_recall_just_above_the_threshold(spark):
    rng, texts = random.Random(9), []
    while len(texts) < 1600:
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((50, 60, 100, 400)))]
        first, second = " ".join(words), varied(rng, words, 1, max(1, len(words) // 46))[0]
        if 0.8 <= jaccard(grams(first), grams(second)) < 0.84:
            texts += [first, second]
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = sum(r.n_links for r in rows) / len(rows)
    assert found >= 0.99


def test_recall_of_runs():
    assert missed_share(runs_for(0.999, 0.8), 0.8) <= 0.001


def test_empty_tables(documents):
    none = documents.where(F.lit(False))
    for find in (remove_recurring_bytes, remove_repeated_phrases, similar_documents, one_of_each_class):
        assert find(none).count() == 0


def test_digest_of_no_bytes(documents):
    empty = remove_recurring_bytes(documents).where("doc_id = 35").select(F.sha2("kept", 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()


def test_links_of_a_large_set_do_not_add_up_over_buckets(spark):
    # Made-up near copies: each changes a few words of the same text.
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(3):
            words[rng.randrange(300)] = f"x{i}"
        rows.append((i, " ".join(words)))
    bodies = jaccard_module.with_body(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    texts = jaccard_module._profiles(bodies, 5, runs_for(0.999, 0.8)).localCheckpoint()
    links = jaccard_module._candidate_links(texts, 0.8).collect()
    assert len({x for link in links for x in link}) == 120
    assert len(links) < 2 * 120
