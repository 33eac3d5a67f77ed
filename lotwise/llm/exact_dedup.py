"""Exact duplicates by sorting whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.sorted_groups import sorted_groups
from lotwise.llm.tables import read


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of `docs`, which row of its group of identical texts stays.

    Texts are compared whole and unchanged; NULL counts as empty.  The row
    with the largest id stays.  Returns id, text_sha256, keep_id, group_size;
    rows that repeat an id count each, and all of them share the decision.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.col(id).alias("doc_id"))
    return sorted_groups(texts, "text", "doc_id", F.sha2("value", 256).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each different text, all columns kept.

    Needs ids that are unique; of rows that repeat an id, all or none stay, and
    rows without an id always do.
    """
    groups = exact_groups(docs, id, text)
    copies = groups.filter(F.col("id") != F.col("keep_id")).select(F.col("id").alias(id))
    return docs.join(copies, id, "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    groups = exact_groups(read(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
