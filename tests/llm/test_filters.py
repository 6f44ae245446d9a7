"""Secrets, pieces, rules, classifier, mixing, search and WARC derivatives."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.evidence import fit_classes
from ledgerlake.llm.mixing import mixed_documents, mixing_rates
from ledgerlake.llm.pieces import PieceCoder, decode_pieces, encode_pieces, load_pieces
from ledgerlake.llm.rules import quality_rules
from ledgerlake.llm.secrets import redact, scan_secrets
from ledgerlake.llm.sites import good_documents, site_quality
from ledgerlake.llm.topk import top_k
from ledgerlake.llm.warc import derivative_records, warc_bytes

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Credentials made up for these tests.
KEY_ID = "AKIA" + "Q7" * 8


def test_weak_parts_count_only_together(spark):
    weak = "zR4t" * 6
    texts = [f'password = "{weak}"', f"see {weak} here", f"user: alice\nkey {weak}", f"user: alice\n\n\nkey {weak}",
             f"id {KEY_ID} at https://db.example.com with {weak}", "token: short", "Pässword é token=" + "a1" * 5, None, ""]
    rows = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    kinds = {i: [s.split(":")[0] for s in r.spans.split(",") if s] for i, r in rows.items()}
    assert kinds == {0: ["assign"], 1: [], 2: ["identifier", "key"], 3: [], 4: ["access", "endpoint", "key"], 5: [],
                     6: ["assign"], 7: [], 8: []}
    assert rows[6].spans == "assign:11:27"
    assert redact(texts[0]) == '[assign]"' and redact(None) is None


def test_pieces_round_trip_and_best_score(spark):
    texts = ["Hello  World\n x", "", None, "▁ mark", " \n\n ", "日本語 text²and½ 12.5%", "é" * 5000, "\x00\t tab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    coded = encode_pieces(docs, MODEL)
    assert {r.round_trip for r in coded.where("doc_id <> 2").collect()} == {True}
    assert {r.doc_id: r.text for r in decode_pieces(coded, MODEL).collect()} == dict(enumerate(texts))


def test_ids_are_those_of_the_vocabulary(labelled):
    from sentencepiece import SentencePieceProcessor
    library, coder = SentencePieceProcessor(model_file=MODEL), PieceCoder(load_pieces(MODEL))
    rng = random.Random(2)
    texts = [r.text for r in labelled[0].where("text is not null").select("text").collect()]
    texts += ["".join(rng.choices("aabehtinsr  .-=0é日\n", k=40)) + rng.choice("ae-=0 ") * rng.randrange(50) for _ in range(2000)]
    assert all(coder.encode(t).tolist() == library.encode(t) for t in texts)


def test_best_score_among_log_probabilities():
    rng = random.Random(4)
    pieces = [(p, -rng.uniform(1, 9), "piece") for p in ("▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "abc", "ca", "bca")]
    coder, score = PieceCoder(pieces), {p.replace("▁", " "): s for p, s, _ in pieces}
    for _ in range(300):
        word = " " + "".join(rng.choices("abc", k=rng.randrange(1, 15)))
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[a] + score[word[a:end]] for a in range(end) if word[a:end] in score))
        ids, found = coder.best_path(word)
        assert found == best[-1] and "".join(pieces[i][0] for i in ids).replace("▁", " ") == word


def test_rules_count_and_reject_outliers(spark):
    rng = random.Random(1)
    clean = lambda: " ".join(rng.choice("alpha beta gamma delta epsilon of the and".split()) + str(rng.randrange(99)) for _ in range(120))
    texts = [clean() for _ in range(300)] + ["## ** ## $$ " + clean().replace(" ", " ## "), "a b c d e f g h " * 9, None, "x\n \nx\ny"]
    docs = spark.createDataFrame([(i, t, "en", "s" if i % 3 else None, 1) for i, t in enumerate(texts)],
                                 "doc_id int, text string, lang string, source string, n_words int")
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeats = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(repeats))
    assert rows[303].n_dup_lines == 1
    assert [i for i, r in rows.items() if r.kept] == [i for i in rows if i < 300]


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_classifier_on_held_out_labels(labelled):
    documents, labels = labelled
    model = fit_classes(documents, labels.where("doc_id % 4 <> 0"))
    judged = site_quality(documents, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = judged.agg(F.avg((F.col("keep") == ((F.col("quality") == 1) & (F.col("toxic") == 0))).cast("int"))).first()[0]
    assert right > 0.85
    assert good_documents(documents, model).columns == documents.columns


def test_toxic_text_is_found_in_every_language(spark, data_root):
    documents, labels = [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]
    model = fit_classes(documents, labels.where("doc_id % 4 <> 0"))
    held_out = documents.join(labels.where("doc_id % 4 = 0"), "doc_id")
    found = F.avg((F.col("p_toxic") > 0.5).cast("int"))
    rates = {(r.lang, r.toxic): r.found for r in model.posteriors(held_out).groupBy("lang", "toxic").agg(found.alias("found")).collect()}
    assert all(rates[lang, 1] > 0.9 and rates[lang, 0] < 0.03 for lang in ("de", "en", "es", "fr")), rates


def test_mixing_meets_targets(labelled):
    documents, labels = labelled
    model = fit_classes(documents, labels)
    rates = mixing_rates(documents, model).selectExpr(
        "sum(rate * n_words * p_low) / sum(n_words * p_clean)", "min(rate)", "sum(rate * n_words * p_clean) / sum(n_words * p_clean)").first()
    assert rates[0] == pytest.approx(0.05, abs=0.003) and rates[1] >= 0 and rates[2] == pytest.approx(1, abs=0.01)
    none = documents.where("false")
    assert mixed_documents(none, model).count() == 0 and good_documents(none, model).count() == 0


def test_mixing_changes_shares_of_good_documents(labelled):
    documents, labels = labelled
    model = fit_classes(documents, labels)
    good = good_documents(documents, model).withColumn("source", F.expr("if(doc_id % 2 = 0, 'large', source)"))
    size = F.sum(F.size(F.split("text", " ")))
    tokens = lambda df: {r.source: r.n for r in df.groupBy("source").agg(size.alias("n")).collect()}
    before, after = tokens(good), tokens(mixed_documents(good, model, corpus_pipeline.MIX))
    assert after["large"] / sum(after.values()) < 0.6 * before["large"] / sum(before.values())
    assert sum(after.values()) == pytest.approx(sum(before.values()), rel=0.1)


def test_scarce_domain_is_raised_to_its_target(labelled):
    documents, labels = labelled
    few = documents.join(labels.where("toxic = 0 and (quality = 1 or doc_id % 5 = 0)").select("doc_id"), "doc_id")
    share = mixing_rates(few, fit_classes(documents, labels), {"clean": 1.0, "low": 0.05}).selectExpr(
        "sum(n_words * p_low) / sum(n_words * p_clean)", "sum(rate * n_words * p_low) / sum(n_words * p_clean)").first()
    assert share[0] < 0.04 and share[1] == pytest.approx(0.05, abs=0.003)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(700)] + [(900, [2.0 ** 55] * 6), (901, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, terms array<double>")
    got = {}
    for r in top_k(vectors, vectors.where("id % 50 = 0"), range_rows=300, query_rows=4).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    same = [(i, [int(x) for x in v]) for i, v in rows if len(v) == 6]
    for q, v in same:
        if q % 50 == 0 and q < 900:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in same if i != q)[:5]
            assert got[q] == [(i, -s) for s, i in scores]


def test_warc_derivatives(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T &amp; U</title><script>x</script><p>caf\xe9<br>a <a href='/b'>b</a>"
    rows = [("<r1>", "http://a/", "2024", page), ("<r2>", None, None, None), ("<r3>", "http://c/", "2024", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")]
    found = derivative_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")).collect()
    by = {(r.refers_to, r.warc_type): r for r in found}
    assert set(by) == {("<r1>", "metadata"), ("<r1>", "conversion"), ("<r2>", "metadata"), ("<r2>", "conversion"), ("<r3>", "metadata")}
    assert by["<r1>", "conversion"].block == "T & U\ncafé\na b"
    assert "title: T & U\r\noutlink: /b\r\n" in by["<r1>", "metadata"].block
    assert warc_bytes(by["<r1>", "conversion"]).startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n")
    assert by["<r1>", "conversion"].content_length == len("T & U\ncafé\na b".encode())
