"""Prepare a text corpus for training: from raw documents to token ids.

Each stage reads all documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import bpe, exact_dedup, languages, mixture, near_dedup
from lotwise.llm.tables import kept, read

#: How well a text must fit its language's profile, from 0 to 1.  Prose of a
#: known language reaches 0.4; other scripts and languages stay far below.
LEAST_FIT = 0.2
WEIGHTS = (5.0, 2.0, 1.0)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's labelled languages.

    Drops NULL texts, texts without a letter and texts that fit no profile.
    """
    found = languages.language(F.col("text"), languages.learn(docs))
    return docs.filter(found["score"] >= LEAST_FIT)


def different_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each different text: of equal ones, that with the largest id."""
    return exact_dedup.drop_exact_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them, up to three times.

    Where the mix takes part of a document, the document is kept whole if that
    is at least half of it.
    """
    words = mixture.word_count(F.col("text"))
    sizes = kept(docs.select("doc_id", "source", words.alias("size")), "sizes")
    uses = mixture.Mixture(sizes, WEIGHTS).taken().join(sizes.select("doc_id", "size"), "doc_id")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return docs.join(uses.select(F.explode(F.array_repeat("doc_id", times)).alias("doc_id")), "doc_id").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids): ids are packed little-endian unsigned 32-bit integers."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", different_texts),
    ("near copies", different_documents),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`; each one's result is stored for the next."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
