"""Near duplicates by n-gram Jaccard similarity, found with a MinHash LSH forest.

A document is the set of its runs of five words; two documents are linked when
their sets' Jaccard similarity reaches 0.8.

1. Every document gets a MinHash signature for each tree of the forest.  Equal
   sets are put together first; one document stands for all of them.
2. A tree is the sorted list of signatures.  Documents below one node share a
   signature prefix and lie side by side.  Matched prefixes are shortened, from
   the whole signature, until a pair at the threshold would be found in some
   tree with the target probability.
3. Documents that share a prefix somewhere, directly or through others, form a
   candidate group.  No pair of similar documents lies across two groups.
4. Inside a group all pairs are compared exactly.  A large group is cut into
   blocks and each pair of blocks is a task of its own, which returns one row
   for each document and never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.components import components, paired_blocks
from lotwise.llm.shingles import MinHash, shingles
from lotwise.llm.sorted_groups import sorted_groups
from lotwise.llm.tables import kept, likely_in, read
from lotwise.session import ship_package

WORDS = 5
THRESHOLD = 0.8
TREES = 32
#: MinHash values in a whole signature, the depth of a tree.
DEPTH = 12
TARGET_RECALL = 0.999
#: Shingles in a block of a candidate group, about, and documents at most, about.
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 500


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, target: float = TARGET_RECALL) -> int:
    """The longest prefix by which a pair at `threshold` meets in some tree with probability `target`."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < target:
        depth -= 1
    return depth


def signatures(docs: DataFrame, words: int, trees: int, depth: int) -> DataFrame:
    """(id, size, contents, prefixes) of docs (id, text); a text without a word is left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(trees * depth)
        for batch in batches:
            rows = []
            for id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found = shingles(text.as_py(), words)
                if len(found):
                    values = minhash(found).reshape(trees, depth)
                    contents = np.array([len(found), found.sum(), np.bitwise_xor.reduce(found * (found | np.uint64(1)))], ">u8")
                    rows.append((id, len(found), contents.tobytes(), [bytes([k]) + v.tobytes() for k, v in enumerate(values)]))
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary())))],
                ["id", "size", "contents", "prefixes"],
            )

    return docs.mapInArrow(sign, "id long, size long, contents binary, prefixes array<binary>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.cumsum(new[common]) - 1
    counts = np.zeros((len(sets), len(sets)), np.float32)
    ends = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1025, 1024))
    for begin, end in zip(ends[:-1], ends[1:]):
        has = np.zeros((len(sets), 1024), np.float32)
        has[owner[begin:end], column[begin:end] % 1024] = 1
        counts += has @ has.T
    return counts


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row it is connected with."""
    low = np.arange(len(linked))
    while True:
        around = np.where(linked, low, len(low)).min(axis=1)
        new = np.minimum(low, around)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(members: list[dict], words: int, threshold: float) -> Iterator[tuple[int, int, int]]:
    """(id, id it is connected with, number of linked documents) inside a pair of blocks."""
    members.sort(key=lambda m: (m["own"], m["id"]))
    sets = [shingles(m["text"], words) for m in members]
    sizes = np.array([len(s) for s in sets], np.int64)
    copies = np.array([m["copies"] for m in members], np.int64)
    own = np.array([m["own"] for m in members])
    if members[0]["first"] == members[0]["second"]:
        wanted = ~np.eye(len(sets), dtype=bool)
    else:
        wanted = own[:, None] != own
    shared = shared_counts(sets).astype(np.int64)
    linked = wanted & (shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9)
    low = _lowest_linked(linked)
    for k, links in enumerate(linked @ copies):
        if links:
            yield members[k]["id"], members[low[k]]["id"], int(links)


def similar_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS, threshold: float = THRESHOLD,
    trees: int = TREES, target: float = TARGET_RECALL,
) -> DataFrame:
    """(id, class_id, class_size, n_links) for every row of `docs`.

    Documents connected by links share a class, named by one of its ids;
    n_links counts the other documents at or above `threshold`, copies
    included.  A text of fewer than `words` words is a single shingle.  A NULL
    text or one without a word is alone in its class.  Words are what stands
    between ASCII white space, unchanged.  Ids must be unique; a row without one
    has no class.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    depth = prefix_length(threshold, trees, target=target)
    signed = kept(signatures(source, words, trees, depth), "signatures")

    equal = sorted_groups(signed, "contents", "id", carry=("size", "prefixes"))
    equal = equal.withColumnsRenamed({"keep_id": "set_id", "group_size": "copies"})
    sets = equal.filter("id = set_id")

    prefixes = sets.select("id", F.explode("prefixes").alias("prefix"))
    met = sorted_groups(prefixes, "prefix", "id", singles=False)
    groups = components(met.select(F.col("id").alias("a"), F.col("keep_id").alias("b")))
    groups = kept(groups.join(sets.select("id", "size", "copies"), "id"), "groups")

    load = F.col("size") / BLOCK_SHINGLES + 1 / BLOCK_DOCS
    dealt = paired_blocks(groups.join(likely_in(source, groups), "id"), groups, "component", load)
    dealt = dealt.select("component", "first", "second", "own", "id", "copies", "text")
    key = ["component", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, lambda r: (r["component"], r["first"], r["second"])):
            found = list(_compare(list(members), words, threshold))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b", "links"])

    links = kept(
        dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long, links long"), "similar"
    )
    classes = components(links.select("a", "b"))
    found = (
        equal.filter("id = set_id").select("set_id", "copies")
        .join(classes.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
        .join(links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links")), "set_id", "left")
        .withColumn("class_id", F.coalesce("component", "set_id"))
    )
    found = kept(found, "classes")
    sizes = found.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    found = found.join(sizes, "class_id").select(
        "set_id", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    placed = equal.select("id", "set_id").join(found, "set_id").drop("set_id")
    return source.select("id").join(placed, "id", "left").select(
        F.col("id").alias(id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each class, all columns kept."""
    classes = similar_documents(docs, id, text, **options)
    return docs.join(classes.filter(F.col(id) != F.col("class_id")).select(id), id, "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return similar_documents(read(spark, data_dir, "documents"))
