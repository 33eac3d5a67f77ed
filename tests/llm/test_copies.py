import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import documents, words
from lotwise.llm import exact_dedup, near_dedup
from lotwise.llm.components import components


def test_exact_groups_over_many_partitions(spark):
    texts = ["same"] * 40 + ["Same", "other", None, "", "x" * 300_000, "x" * 300_000, "other"] + [f"text {k}" for k in range(60)]
    docs = documents(spark, texts).withColumn("value", F.lit(1)).withColumn("keep_id", F.lit(2))
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    found = exact_dedup.exact_groups(docs).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    assert len(found) == len(texts)
    for row in found:
        group = groups[texts[row["id"]] or ""]
        assert (row["keep_id"], row["group_size"]) == (max(group), len(group))
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {max(g) for g in groups.values()}


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(201, 200), (5, 5)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


def brute_force(texts):
    """Links at a similarity of 0.8 on runs of five words."""
    sets = []
    for text in texts:
        parts = (text or "").split()
        sets.append({tuple(parts[k:k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set())
    return [
        sum(k != other and bool(a and b) and len(a & b) >= 0.8 * len(a | b) for other, b in enumerate(sets)) for k, a in enumerate(sets)
    ]


@pytest.mark.parametrize("block_docs", [500, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    texts = [words(k, 120) for k in range(12)]
    for k in range(25):   # near copies with one to three words changed
        parts = texts[k % 3].split()
        for place in range(k % 3 + 1):
            parts[(k * 7 + place * 31) % 120] = f"new{k}"
        texts.append(" ".join(parts))
    texts += [texts[0], None, "", "two words", "two  words", " ", "one"]
    docs = documents(spark, texts).withColumn("class_id", F.lit("x"))
    found = {r["doc_id"]: r for r in near_dedup.similar_documents(docs).collect()}
    assert [found[k]["n_links"] for k in range(len(texts))] == brute_force(texts)
    sizes = defaultdict(int)
    for row in found.values():
        sizes[row["class_id"]] += 1
    assert all(sizes[r["class_id"]] == r["class_size"] for r in found.values())
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(sizes)


def test_prefixes_shorten_until_the_target(spark):
    assert near_dedup.prefix_length(0.8) == 7
    assert near_dedup.prefix_length(0.95) > near_dedup.prefix_length(0.8) > near_dedup.prefix_length(0.5)
