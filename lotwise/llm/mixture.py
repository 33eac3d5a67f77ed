"""Mix sources to target weights by a low-discrepancy schedule.

Time is cut into slots of equally many words.  The points of the golden-ratio
sequence, one for each slot, fall into the sources' shares of the unit
interval, so every stretch of the schedule holds the sources in proportion.
Each source's documents are shuffled, laid end to end and cut into blocks of
the same number of words; its n-th slot takes its n-th block, and starts again
after the last.  A source gets as many slots as its target needs, and the last
of them takes only the words that are still missing, so small sources meet their
targets too.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read
from lotwise.session import ship_package

#: The golden ratio's fraction in 64 bits: multiples, cut to 64 bits, are the points.
GOLDEN = 0x9E3779B97F4A7C15
#: Words in a slot.  Smaller slots come nearer the targets and make more rows.
BLOCK_WORDS = 64
#: Slots, and rows of a source, that one task ranks at a time.
RANKED = 5_000
#: No source gives more than this many times its words.
MOST_REPEATS = 3


def targets(sizes: dict, weights: dict, total: float, most: float = MOST_REPEATS) -> dict:
    """Words to take from each source.

    Shares `total` by weight; a source stops at `most` times its size and the
    excess is shared again, until no source is above.
    """
    result, open_ = {}, {s for s in sizes if sizes[s] > 0}
    result.update({s: 0.0 for s in sizes if sizes[s] <= 0})
    rest = total
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            return result | {s: weights[s] * unit for s in open_}
        result.update({s: float(most * sizes[s]) for s in full})
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full
    return result


def _offsets(df: DataFrame, by: str, part: str, amount) -> DataFrame:
    """For each `part` of `by`, the total of `amount` in the parts before it."""
    before = Window.partitionBy(by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return df.groupBy(by, part).agg(amount.alias("_n")).select(
        by, part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )


def schedule(spark: SparkSession, turns: list[int]) -> DataFrame:
    """(slot, source_no, turn) for exactly `turns` turns of each source.

    The points give each source its number of slots to within a few.  Turns too
    many are left out; missing ones share slots spread over the whole schedule.
    """
    ship_package(spark)
    slots = sum(turns)
    bounds = np.array([min(n * 2 ** 64 // max(1, slots), 2 ** 64 - 1) for n in accumulate(turns)], np.uint64)

    @F.pandas_udf("int")
    def owner(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN)
        return pd.Series(np.minimum(np.searchsorted(bounds, points, side="right"), len(bounds) - 1))

    rows = spark.range(slots).select(F.col("id").alias("slot"), F.floor(F.col("id") / RANKED).alias("_part"))
    rows = kept(rows.withColumn("source_no", owner.asNondeterministic()("slot")), "schedule")
    needed = spark.createDataFrame(list(enumerate(turns)), "source_no int, _needed long")
    turn = F.row_number().over(Window.partitionBy("source_no", "_part").orderBy("slot")) - 1
    met = (
        rows.withColumn("_turn", turn)
        .join(_offsets(rows, "source_no", "_part", F.count("*")), ["source_no", "_part"])
        .select("slot", "source_no", (F.col("_start") + F.col("_turn")).alias("turn"))
        .join(F.broadcast(needed), "source_no").filter("turn < _needed")
    )
    given = rows.groupBy("source_no").agg(F.count("*").alias("_given"))
    missing = needed.join(given, "source_no", "left").withColumn("_given", F.coalesce("_given", F.lit(0))).filter("_given < _needed")
    missing = missing.select("source_no", F.explode(F.sequence("_given", F.col("_needed") - 1)).alias("turn"))
    place = F.pmod(F.xxhash64("source_no", "turn"), F.lit(max(1, slots)))
    return met.select("slot", "source_no", "turn").unionByName(missing.withColumn("slot", place))


def blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut each source's shuffled documents into blocks of equally many words.

    `docs` has doc_id, source_no and size; returns a row for each piece of a
    document inside a block: doc_id, source_no, block, words, and `at`, the words
    of the block before it.
    """
    slices = max(1, math.ceil(docs.count() / RANKED))
    rows = docs.filter("size > 0").withColumn("_order", F.xxhash64("doc_id", "size")).withColumn("_part", F.pmod("_order", F.lit(slices)))
    within = Window.partitionBy("source_no", "_part").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("_start") + F.col("_begin")
    laid = (
        rows.withColumn("_begin", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(_offsets(rows, "source_no", "_part", F.sum("size")), ["source_no", "_part"])
        .select("doc_id", "source_no", begin.alias("begin"), (begin + F.col("size")).alias("end"))
    )
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)
    pieces = laid.withColumn("block", F.explode(F.sequence(first, last)))
    start = F.greatest("begin", F.col("block") * block_words)
    words = F.least("end", (F.col("block") + 1) * block_words) - start
    at = start - F.col("block") * block_words
    return pieces.select("doc_id", "source_no", "block", words.cast("long").alias("words"), at.cast("long").alias("at"))


def turns_needed(size: int, goal: int, block_words: int) -> tuple[int, int]:
    """Turns in which a source of `size` words gives `goal`, and the words of the last one."""
    epochs, rest = divmod(goal, size) if size else (0, 0)
    turns = epochs * -(-size // block_words) + -(-rest // block_words)
    return turns, rest % block_words or block_words


class Mixture:
    """A mix of `docs` (doc_id, source, size): `sources`, `slots` and `pieces`.

    `weights` repeat over the sources in code point order, NULL last.  The
    sources, a row each, are handled where the job starts.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS):
        spark = docs.sparkSession
        docs = docs.select("doc_id", "source", "size")
        found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
        found = sorted(((r["source"], r["size"]) for r in found), key=lambda r: (r[0] is None, (r[0] or "").encode()))
        sizes = {i: size for i, (_, size) in enumerate(found)}
        weight = {i: weights[i % len(weights)] for i in sizes}
        total = sum(sizes.values())
        goal = targets(sizes, weight, total)
        self.sources = spark.createDataFrame(
            [(i, name, sizes[i], float(goal[i])) for i, (name, _) in enumerate(found)],
            "source_no int, source string, source_size long, target double",
        )
        numbered = docs.join(F.broadcast(self.sources), docs["source"].eqNullSafe(self.sources["source"]))
        self.docs = numbered.select("doc_id", "size", "source_no", "source_size", "target")
        self.pieces = blocks(self.docs, block_words)
        needed = [turns_needed(sizes[i], round(goal[i]), block_words) for i in sizes]
        last = spark.createDataFrame([(i, *n) for i, n in enumerate(needed)], "source_no int, turns long, rest long")
        count = F.ceil(F.col("source_size") / block_words)
        self.slots = (
            schedule(spark, [n for n, _ in needed])
            .join(F.broadcast(self.sources.join(last, "source_no")), "source_no")
            .select("slot", "source_no", (F.col("turn") % count).alias("block"), F.floor(F.col("turn") / count).alias("epoch"),
                    F.when(F.col("turn") == F.col("turns") - 1, F.col("rest")).otherwise(F.lit(block_words)).alias("most"))
        )
        self.block_words = block_words

    def mixed(self) -> DataFrame:
        """The mix in pieces: slot, epoch, doc_id, words; order by slot to read it."""
        words = F.least("words", F.col("most") - F.col("at"))
        used = self.slots.join(self.pieces, ["source_no", "block"]).withColumn("words", words)
        return used.filter("words > 0").select("slot", "epoch", "doc_id", "words")

    def taken(self) -> DataFrame:
        """Words that the mix takes from each document that it uses: doc_id, taken."""
        whole = F.col("most") == self.block_words
        uses = self.slots.groupBy("source_no", "block").agg(
            F.count_if(whole).alias("uses"), F.coalesce(F.max(F.when(~whole, F.col("most"))), F.lit(0)).alias("rest")
        )
        used = self.pieces.join(uses, ["source_no", "block"])
        words = F.col("words") * F.col("uses") + F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("at")))
        return used.groupBy("doc_id").agg(F.sum(words).alias("taken")).filter("taken > 0")


def word_count(text: Column) -> Column:
    """Words between spaces and ASCII control spaces; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mixture(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """How many words a mix as large as the corpus takes from each document.

    A document without words gives none.  Rows that repeat a doc_id each show
    what is taken from all of them; a row without one shows nothing.
    """
    docs = read(spark, data_dir, "documents")
    sizes = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mix = Mixture(sizes, weights)
    return mix.docs.join(mix.taken(), "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
