"""Nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is trained on a bounded sample; every vector is put into its leaf.  A
query walks the tree best bin first: a priority queue holds the branches seen
so far, the closest one is opened next, and leaves are visited in the order in
which they come out.  How many leaves are worth visiting is measured: for some
queries the true neighbours are found by comparing all vectors, and visits are
widened until the wanted share of them lies in a visited leaf.

An extra coordinate gives all vectors the same length, so that the closest
vector is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read
from lotwise.session import ship_package

#: Vectors that the tree is trained on, at most about.
SAMPLE = 20_000
#: Vectors in a leaf, about, while the sample allows so many leaves.
LEAF = 500
MOST_LEAVES = 1000
BRANCHES = 8
#: Queries whose true neighbours set the number of visits, and the share of them to find.
CALIBRATED = 200
RECALL = 0.95
#: Queries that a task answers together, and vectors that it compares them with, about.
BLOCK = 1000
PART = 20_000


class Tree:
    """A hierarchical k-means tree over points; leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaves: int, seed: int = 3):
        self.draw = np.random.default_rng(seed)
        self.centers: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(points, leaves)

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        node = len(self.leaf)
        self.centers.append(None)
        self.children.append([])
        self.leaf.append(-1)
        centers, owner = self._split(points, min(BRANCHES, leaves)) if leaves > 1 else (points[:0], None)
        if len(centers) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return node
        self.centers[node] = centers
        for k in range(len(centers)):
            own = points[owner == k]
            self.children[node].append(self._grow(own, round(leaves * len(own) / len(points))))
        return node

    def _split(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        different = np.unique(points, axis=0)
        centers = different[self.draw.permutation(len(different))[:count]]
        for _ in range(12):
            owner = distances(points, centers).argmin(axis=1)
            found = np.unique(owner)
            centers = np.array([points[owner == k].mean(axis=0) for k in found])
        return centers, distances(points, centers).argmin(axis=1)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                owner = distances(points[rows], self.centers[node]).argmin(axis=1)
                todo += [(child, rows[owner == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit(self, point: np.ndarray, most: int) -> list[int]:
        """The first `most` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            else:
                for apart, child in zip(distances(point[None], self.centers[node])[0], self.children[node]):
                    heapq.heappush(queue, (float(apart), child))
        return found


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, less what is the same for all centers of a point."""
    return (centers ** 2).sum(axis=1) - 2 * points @ centers.T


def raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that makes them all as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
    return np.column_stack((vectors, rest))


def nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's place, ids, scores) of each query's `k` best, without itself; ties to smaller ids."""
    close = queries @ vectors.T
    close[own[:, None] == ids] = -np.inf
    for q, row in enumerate(close):
        least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
        chosen = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else row > -np.inf) & (row > -np.inf))
        # Summed anew in one order, so that equal vectors have equal scores.
        scores = (vectors[chosen] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:k]
        yield q, ids[chosen][best], scores[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) of vectors that are finite, not zero and of the usual length."""
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.filter(F.col("id").isNotNull() & good)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def top(found: DataFrame, k: int) -> DataFrame:
    """Each query's `k` best rows of (query_id, vec_id, score), ranked from 1."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


FOUND = "query_id long, vec_id long, score double"
FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _rows(own: np.ndarray, ids: list[np.ndarray], scores: list[np.ndarray]) -> pa.RecordBatch:
    columns = np.repeat(own, [len(i) for i in ids]), np.concatenate(ids), np.concatenate(scores)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=FOUND_ARROW)


def exact_neighbours(rows: DataFrame, own: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """True neighbours of a few queries among all `rows`, by comparing everything."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = list(nearest(queries, own, _matrix(batch.column("vector")), batch.column("id").to_numpy(), k))
                yield _rows(own, [i for _, i, _ in near], [s for _, _, s in near])

    return top(rows.select("id", "vector").mapInArrow(compare, FOUND), k)


def neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest rows of each query.

    `queries` is a condition on the column `id` that selects the queries from
    `vectors`; a query is not its own neighbour.  Vectors that are NULL, zero,
    not finite or of an unusual length take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = kept(usable(vectors, id, vector), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = rows.filter(draw <= 1_000_000 * SAMPLE // count).select("vector").toArrow().column("vector").combine_chunks()
    points = raised(_matrix(sample), longest) if len(sample) else np.zeros((1, 1))
    tree = Tree(points, min(MOST_LEAVES, max(1, len(points) // 20), round(count / LEAF) or 1))
    shared = spark.sparkContext.broadcast(tree)

    asked = rows.filter(queries)
    trial = asked.filter(draw <= 1_000_000 * CALIBRATED * 20 // count).orderBy(F.xxhash64("id")).limit(CALIBRATED).toArrow()
    most = tree.leaves
    if trial.num_rows and tree.leaves > 1:
        own, asking = trial.column("id").to_numpy(), _matrix(trial.column("vector").combine_chunks())
        truth = exact_neighbours(rows, own, asking, k).join(rows.select(F.col("id").alias("vec_id"), "vector"), "vec_id").toArrow()
        leaf = tree.assign(raised(_matrix(truth.column("vector").combine_chunks()), longest)) if truth.num_rows else []
        order = {q: np.argsort(tree.visit(np.append(v, 0), tree.leaves)) for q, v in zip(own.tolist(), asking)}
        visits = np.sort([order[q][at] for q, at in zip(truth.column("query_id").to_pylist(), leaf)])
        most = int(visits[min(len(visits) - 1, int(recall * len(visits)))]) + 1 if len(visits) else most

    @F.arrow_udf("int")
    def leaf_of(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.assign(raised(_matrix(column), longest)), pa.int32())

    placed = kept(rows.select("id", "vector", leaf_of.asNondeterministic()("vector").alias("leaf")), "leaves")

    # Queries of neighbouring leaves visit much the same leaves, so they go together.
    asked = placed.filter(queries)
    crowd = asked.groupBy("leaf").agg(F.count("*").alias("n"))
    near = max(1, round(BLOCK * 20 * tree.leaves / count))
    crowd = crowd.select("leaf", F.floor(F.col("leaf") / near).cast("int").alias("block"), F.ceil(F.col("n") / BLOCK).cast("int").alias("cuts"))
    cut = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    asked = kept(asked.join(F.broadcast(crowd), "leaf").select("block", cut.alias("cut"), "id", "vector"), "queries")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for block, cut, vector in zip(batch.column("block").to_pylist(), batch.column("cut").to_pylist(), _matrix(batch.column("vector"))):
                found.update((block, cut, leaf) for leaf in shared.value.visit(np.append(vector, 0), most))
            columns = zip(*sorted(found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], ["block", "cut", "leaf"])

    visits = asked.select("block", "cut", "vector").mapInArrow(wanted, "block int, cut int, leaf int").distinct()
    visits = visits.join(placed.groupBy("leaf").agg(F.count("*").alias("n")), "leaf")
    parts = visits.groupBy("block", "cut").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    visits = kept(visits.join(parts, ["block", "cut"]), "visits")
    stored = placed.join(visits, "leaf").select(
        "block", "cut", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.lit(True).alias("stored"), "id", "vector"
    )
    asking = asked.join(visits.select("block", "cut", "parts").distinct(), ["block", "cut"]).select(
        "block", "cut", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("stored"), "id", "vector"
    )
    key = ["block", "cut", "part"]
    both = stored.unionByName(asking).repartition(*key).sortWithinPartitions(*key, "stored")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(_pieces(batches), lambda p: p[:3]):
            answers = None
            asking = []
            for *_, known, piece in pieces:
                if not known:
                    asking.append(piece)
                    continue
                answers = answers or Answers(asking, k)
                answers.compare(piece)
            if answers:
                yield answers.found()

    return top(both.mapInArrow(search, FOUND), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


class Answers:
    """The best vectors seen so far for each query of a block."""

    def __init__(self, asking: list[pa.RecordBatch], k: int):
        self.k = k
        self.own = np.concatenate([p.column("id").to_numpy() for p in asking])
        self.queries = np.concatenate([_matrix(p.column("vector")) for p in asking])
        self.best = [(np.empty(0, np.int64), np.empty(0)) for _ in self.own]

    def compare(self, piece: pa.RecordBatch) -> None:
        ids, vectors = piece.column("id").to_numpy(), _matrix(piece.column("vector"))
        for q, near, scores in nearest(self.queries, self.own, vectors, ids, self.k):
            near, scores = np.append(self.best[q][0], near), np.append(self.best[q][1], scores)
            order = np.lexsort((near, -scores))[:self.k]
            self.best[q] = near[order], scores[order]

    def found(self) -> pa.RecordBatch:
        return _rows(self.own, [i for i, _ in self.best], [s for _, s in self.best])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bool, pa.RecordBatch]]:
    """Sorted batches cut where (block, cut, part, stored) changes."""
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "cut", "part", "stored")]).astype(int)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
        for begin, end in zip(starts, [*starts[1:], len(keys)]):
            block, cut, part, stored = keys[begin].tolist()
            yield block, cut, part, bool(stored), batch.slice(begin, end - begin)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
