"""Byte-level BPE coding against the tokenizer library, and exact round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlake.llm import byte_pairs
from ledgerlake.llm.byte_pairs import decode_pairs, document_tokens, encode_pairs, load_ranks, merge

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})


def coded(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("token_ids", F.lit("clash"))
    return encode_pairs(docs, RANKS)


def test_odd_texts_get_the_library_ids_and_decode_exactly(spark, library):
    texts = ["", None, " ", "\n", "don't 'real 'redo ''s 'S 's's", "a  b\t\n c \n", "x½² 12.5%…", "日本語 é   ᲊ",
             "same", "same", "<|endoftext|>", "word " * 400_000, "ab" * 5000, " " * 5000 + "x"]
    rows = decode_pairs(coded(spark, texts), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        if text is None:
            assert row.token_ids is None and row.data is None
        else:
            assert row.token_ids == library.encode_ordinary(text) and row.data.decode() == text


def test_random_texts_and_small_windows(library):
    coder = byte_pairs.PairCoder(load_ranks(RANKS), byte_pairs.kind_runs())
    rng = random.Random(5)
    texts = ["".join(rng.choices("'''srevlltdmx1½!é日 \n\t \x1ć", k=rng.randrange(40))) for _ in range(20_000)]
    assert [x.tolist() for x in coder.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    long = " \n".join(texts[:500])
    parts = list(byte_pairs.windows(long, 50))
    assert len(parts) > 50 and "".join(parts) == long
    assert [i for x in coder.encode(parts) for i in x.tolist()] == library.encode_ordinary(long)


def test_long_slices_merge_alike(monkeypatch):
    ranks, rng = load_ranks(RANKS), random.Random(6)
    pieces = ["".join(rng.choices("abeinst", k=150)).encode() for _ in range(200)]
    short = [merge(p, ranks) for p in pieces]
    monkeypatch.setattr(byte_pairs, "LONG_SLICE", 0)
    assert [merge(p, ranks) for p in pieces] == short


def test_part_of_a_text_decodes_alone(spark):
    part = coded(spark, ["Größe of the parcel"]).withColumn("token_ids", F.slice("token_ids", 3, 2)) \
        .withColumn("offsets", F.slice("offsets", 3, 2))
    row, whole = decode_pairs(part, RANKS).first(), "Größe of the parcel".encode()
    assert row.data and whole[row.offsets[0]:].startswith(row.data)


def test_documents_and_empty_table(spark, tmp_path, library):
    import hashlib
    import struct
    docs = spark.createDataFrame([(1, "It's 5 o'clock"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_tokens(spark, str(tmp_path)).collect()}
    ids = library.encode_ordinary("It's 5 o'clock")
    assert rows[1].n_tokens == len(ids) and rows[2].n_tokens == 0
    assert rows[1].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"It's 5 o'clock").hexdigest()
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_tokens(spark, str(tmp_path / "none")).collect() == []
