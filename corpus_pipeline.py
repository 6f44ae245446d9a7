"""A text corpus from raw documents to piece ids.

Good documents are kept, one of each group of near duplicates stays, secrets
are masked, sources are mixed to their target weights and the rest is encoded.
Each stage takes (spark, docs, sf_dir) and returns the rows it keeps; all but
the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table
from ledgerlake.llm.evidence import ClassModel, fit_classes
from ledgerlake.llm.jaccard import one_of_each_class
from ledgerlake.llm.mixing import mixed_documents
from ledgerlake.llm.pieces import encode_pieces
from ledgerlake.llm.secrets import redact_secrets
from ledgerlake.llm.sites import good_documents


# Little low or toxic text is left to mix, and a target would add some.
MIX = {"clean": 1.0}


def _model(spark: SparkSession, sf_dir: str) -> ClassModel:
    """Trained on the labelled rows of the raw documents: later stages no
    longer hold the documents that were rejected."""
    return fit_classes(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, _model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, _model(spark, sf_dir), MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
