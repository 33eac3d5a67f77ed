"""Compress vectors to a byte for each part, by codebooks fitted to the table.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook.  Components become whole numbers
first, so every run gives the same codebooks.

The different parts of a block of vectors, in order, are the leaves of a trie
with one level for each dimension.  A node holds the distances of its prefix to
all entries, computed once from its parent's.  Leaves take the nearest entry
and add their components to it, weighted by how often the part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read
from lotwise.session import ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps in one unit of a component.
STEPS = 4096

#: Leaves of a subtrie whose levels are computed together; larger ones are entered node by node.
SUBTRIE = 1 << 14
#: Below this size of components, squared distances fit 64 bits.
SMALL = 1 << 26
#: Components beyond this, in steps, count as this.
MOST_STEPS = float(1 << 62)
MOST_LONG = (1 << 63) - 1

Codebooks = list[np.ndarray]   # for each part position, a row for each entry


def _whole(numbers: np.ndarray) -> np.ndarray:
    """As integers: of 64 bits if their squares fit, else of any size."""
    if np.abs(numbers).max(initial=0) < SMALL:
        return numbers.astype(np.int64)
    return np.vectorize(int, otypes=[object])(numbers)


def _in_steps(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.clip(np.floor(values * STEPS), -MOST_STEPS, MOST_STEPS)


def _starts(column: np.ndarray) -> np.ndarray:
    return np.append(True, column[1:] != column[:-1])


def _distances(parts: np.ndarray, entries: np.ndarray, depth: int, so_far: np.ndarray) -> Iterator[np.ndarray]:
    """Squared distances of sorted, different `parts` to all entries, in order.

    The parts agree in their first `depth` dimensions, whose share of the
    distances is `so_far`.
    """
    if depth < parts.shape[1] and len(parts) > SUBTRIE:
        edges = np.append(np.flatnonzero(_starts(parts[:, depth])), len(parts))
        for begin, end in zip(edges[:-1], edges[1:]):
            step = (parts[begin, depth] - entries[:, depth]) ** 2
            yield from _distances(parts[begin:end], entries, depth + 1, so_far + step)
        return
    node, new, held = np.zeros(len(parts), np.int64), np.zeros(len(parts), bool), so_far[None, :]
    for level in range(depth, parts.shape[1]):
        new |= _starts(parts[:, level])
        first = np.flatnonzero(new)
        held = held[node[first]] + (parts[first, level, None] - entries[:, level]) ** 2
        node = np.cumsum(new) - 1
    yield held


class Leaves:
    """The different parts at one position of a block of vectors, with their nearest entries."""

    def __init__(self, parts: np.ndarray, entries: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        new = np.zeros(len(parts), bool)
        for column in parts[order].T:
            new |= _starts(column)
        self.leaf = np.empty(len(parts), np.int64)
        self.leaf[order] = np.cumsum(new) - 1
        self.parts = _whole(parts[order[new]])
        distances = np.concatenate(list(_distances(self.parts, entries, 0, np.zeros(len(entries), np.int64))))
        self.nearest = distances.argmin(axis=1)
        self.error = distances[np.arange(len(distances)), self.nearest]

    def sums(self, entry: int) -> tuple[int, list]:
        """How many parts are nearest to `entry`, and the sums of their components."""
        mine = self.nearest == entry
        counts = np.bincount(self.leaf, minlength=len(mine))[mine]
        return int(counts.sum()), (self.parts[mine] * counts[:, None]).sum(axis=0).tolist()


def _cut(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, PARTS, axis=1)


def _sums(books: Codebooks):
    """A task that sums up the components of the parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], list[int]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            for position, (parts, entries) in enumerate(zip(_cut(_in_steps(batch.column("vector"))), books)):
                leaves = Leaves(parts, entries)
                for entry in np.unique(leaves.nearest).tolist():
                    count, sums = leaves.sums(entry)
                    for dimension, value in enumerate(sums):
                        total = totals.setdefault((position, entry, dimension), [0, 0])
                        total[0] += count
                        total[1] += value
        if totals:
            position, entry, dimension = zip(*totals)
            count, value = zip(*totals.values())
            yield pa.RecordBatch.from_pydict({
                "position": pa.array(position, pa.int32()), "entry": pa.array(entry, pa.int32()),
                "dimension": pa.array(dimension, pa.int32()), "count": pa.array(count, pa.int64()),
                "value": pa.array(value, pa.decimal128(38, 0)),
            })

    return run


def _codes(books: Codebooks):
    """A task that gives every vector its code and the squared error of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = [], 0
            for parts, entries in zip(_cut(_in_steps(batch.column("vector"))), books):
                leaves = Leaves(parts, entries)
                codes.append(leaves.nearest[leaves.leaf].astype(np.uint8))
                errors = errors + leaves.error[leaves.leaf]
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("id", "label")},
                "code": pa.array([code.tobytes().hex() for code in np.stack(codes, axis=1)], pa.string()),
                "error": pa.array([min(int(error), MOST_LONG) for error in errors], pa.int64()),
            })

    return run


def fit(vectors: DataFrame) -> Codebooks:
    """Codebooks for `vectors` (id, vector).

    They start from the vectors with the smallest ids; each round moves every
    entry to the mean of the parts nearest to it, rounded down.  Only sums for
    each entry come back from the tasks.
    """
    first = vectors.orderBy(F.asc_nulls_last("id")).limit(ENTRIES).select("vector").toArrow().column("vector").combine_chunks()
    books = [_whole(part) for part in _cut(_in_steps(first))]
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(_sums(books), "position int, entry int, dimension int, count long, value decimal(38,0)")
        moved = [book.astype(object) for book in books]
        for r in sums.groupBy("position", "entry", "dimension").agg(F.sum("count").alias("count"), F.sum("value").alias("value")).collect():
            moved[r["position"]][r["entry"], r["dimension"]] = int(r["value"]) // r["count"]
        books = [_whole(book) for book in moved]
    return books


def digest(books: Codebooks) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and dimension."""
    return hashlib.sha256(",".join(str(n) for book in books for n in book.ravel().tolist()).encode()).hexdigest()


def compressed(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Code and error of every vector: id, code, error, label_error, codebooks_sha256.

    `code` has two hex digits for each of 8 parts, `error` is the squared
    distance to what the code stands for, in steps of 1/4096, and `label_error`
    its sum over all vectors with the same label (NULL is one too).

    Left out are vectors that are NULL or empty, hold a NULL, NaN or infinite
    component, or differ in length from the one with the smallest id.  Rows
    that repeat an id or a vector count each.  Where the length is no multiple
    of 8, the first parts are longer.
    """
    spark = df.sparkSession
    ship_package(spark)
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x * STEPS) < float("inf")))   # NaN is above infinity
    rows = df.select(F.col(id).alias("id"), numbers.alias("vector"), F.col(label).alias("label")).filter(sound & (F.size("vector") > 0))
    first = rows.orderBy(F.asc_nulls_last("id")).select(F.size("vector")).first()
    kind = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    schema = f"id {kind['id']}, label {kind['label']}, code string, error long"
    if first is None:
        codes, sha = spark.createDataFrame([], schema), ""
    else:
        rows = rows.filter(F.size("vector") == first[0])
        books = fit(rows)
        codes, sha = kept(rows.mapInArrow(_codes(books), schema), "codes"), digest(books)
    sums = codes.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST_LONG)).cast("long").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select("id", "code", "error", "label_error", F.lit(sha).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all `embeddings`."""
    codes = compressed(read(spark, data_dir, "embeddings"))
    return codes.withColumnRenamed("id", "vec_id")
