"""How far the sources of a language lie apart in their words, and by which words.

Every source of a language is a smoothed distribution over the language's
terms, in whole billionths.  The price of a term in a group depends only on how
often the term occurs there, so a block of terms is written as indicator
columns, one for each (group, count level).  The product of these columns with
their own transpose counts, for every two groups at once, how many terms stand
at which pair of levels; each pair of levels is then priced once.  Terms are
sorted by frequency, so that a block has few levels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read
from lotwise.session import ship_package

#: A term counts if it is in at least this many documents of its language.
LEAST_DOCUMENTS = 30
#: Prices are shares of this total, rounded down, plus one.
SCALE = 1_000_000_000
#: Occurrences added to each term.
SMOOTHING = 5
#: Terms listed for each source.
MOST_TERMS = 50

#: Terms in one block of indicator columns, and columns multiplied at once.
BLOCK_TERMS = 256
BLOCK_COLUMNS = 1024
#: Different terms that a task holds before it passes their counts on.
HELD_TERMS = 200_000
#: Bytes of a text that are cut into terms at once; a piece ends between terms.
PIECE = 1 << 20
#: Lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split(b" ")
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms and documents that have them, summed up by (lang, source)."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            names = list(uses)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(names), pa.string()), "source": pa.array([source] * len(names), pa.string()),
                "term": pa.array(names, pa.binary()), "uses": pa.array(uses.values(), pa.int64()),
                "docs": pa.array([docs[name] for name in names], pa.int64()),
            })
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
            uses, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            different = set()
            for terms in _pieces(text.as_py()):
                uses.update(terms)
                different.update(terms)
            docs.update(different)
            uses.pop(b"", None)
        if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
            yield from summed()
    yield from summed()


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, term, docs, total, counts: [(source, uses)]) for each term of each language.

    A term is a run of letters, where any character beyond ASCII counts as a
    letter; only A-Z are lower-cased.  NULL in any column counts as empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = rows.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, uses long, docs long")
    by_source = found.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", F.col("term").cast("string").alias("term")).agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("total"), F.collect_list(F.struct("source", "uses")).alias("counts"))


def _prices(levels: np.ndarray, words: int, terms: int) -> list[int]:
    """What a term costs in a group of `words` that has it `levels` times."""
    return [1 + SCALE * (int(level) + SMOOTHING) // (words + SMOOTHING * terms) for level in levels]


def _block_distances(counts: np.ndarray, words: list[int], terms: int) -> np.ndarray:
    """Sum of price differences between every two groups over a block of terms.

    `counts` has a row for each term and a column for each group.
    """
    blocks, columns, prices, starts, groups = [], [], [], [], [0]
    for group in range(counts.shape[1]):
        levels, at = np.unique(counts[:, group], return_inverse=True)
        starts.append(sum(map(len, prices)))
        prices.append(_prices(levels, words[group], terms))
        columns.append((at[:, None] == np.arange(len(levels))).astype(np.float32))
        if starts[-1] + len(levels) >= BLOCK_COLUMNS or group == counts.shape[1] - 1:
            blocks.append((np.hstack(columns), np.concatenate(prices).astype(np.int64), starts))
            groups.append(group + 1)
            columns, prices, starts = [], [], []
    out = np.zeros((counts.shape[1],) * 2, np.int64)
    for i, (left, left_price, left_starts) in enumerate(blocks):
        for j, (right, right_price, right_starts) in enumerate(blocks[i:], i):
            joint = (left.T @ right).astype(np.int64)    # whole numbers up to BLOCK_TERMS, so exact
            joint *= np.abs(left_price[:, None] - right_price)
            sums = np.add.reduceat(np.add.reduceat(joint, left_starts, axis=0), right_starts, axis=1)
            out[groups[i]:groups[i + 1], groups[j]:groups[j + 1]] = sums
            out[groups[j]:groups[j + 1], groups[i]:groups[i + 1]] = sums.T
    return out


def _distances(languages: dict[str, tuple[list[str], list[int], int]]):
    """A task that sums up the distances of all pairs of sources over its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            edges = np.append(np.flatnonzero(np.append(True, langs[1:] != langs[:-1])), len(langs)) if len(langs) else [0]
            for begin, end in zip(edges[:-1], edges[1:]):
                names, words, terms = languages[langs[begin]]
                for at in range(begin, end, BLOCK_TERMS):
                    lists = batch.column("counts").slice(at, min(BLOCK_TERMS, end - at))
                    flat = lists.flatten()
                    counts = np.zeros((len(lists), len(names)), np.int64)
                    group = pc.index_in(flat.field("source"), value_set=pa.array(names, flat.field("source").type))
                    counts[pc.list_parent_indices(lists).to_numpy(), group.to_numpy()] = flat.field("uses").to_numpy()
                    found = _block_distances(counts, words, terms)
                    totals[langs[begin]] = totals.get(langs[begin], 0) + found
        for lang, total in totals.items():
            names = languages[lang][0]
            for name, row in zip(names, total):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(names), pa.string()), "source": pa.array([name] * len(names), pa.string()),
                    "item": pa.array(names, pa.string()), "value": pa.array(row, pa.int64()),
                })

    return run


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    Returns lang, source, part, item, value, rank.  Part `pair` has every other
    source of the language as item, with the sum of price differences over all
    terms that at least 30 documents of the language have.  Part `term` has up
    to 50 terms that are dearer in the source than in the whole language, with
    the difference.  Rank 1 has the largest value; ties go by the item's bytes.

    NULL counts as empty in each column, repeated rows count each, and a
    language without such terms has distances of 0.  The groups (lang, source)
    pass through the driver: the result has a row for each two of a language.
    """
    spark = docs.sparkSession
    terms = kept(term_counts(docs, lang, source, text).filter(F.col("docs") >= LEAST_DOCUMENTS), "terms")
    uses = terms.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.uses")
    sizes = {(r["lang"], r["source"]): r["words"] for r in uses.groupBy("lang", "source").agg(F.sum("uses").alias("words")).collect()}
    kept_terms = {r["lang"]: r["terms"] for r in terms.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    pairs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))))
    languages: dict[str, tuple[list[str], list[int], int]] = {}
    for name, group in sorted(tuple(r) for r in pairs.distinct().collect()):
        sources, words, _ = languages.setdefault(name, ([], [], kept_terms.get(name, 0)))
        sources.append(group)
        words.append(sizes.get((name, group), 0))
    groups = spark.createDataFrame(
        [(name, s, w, sum(words), count) for name, (sources, words, count) in languages.items() for s, w in zip(sources, words)],
        "lang string, source string, words long, all_words long, terms long")

    dealt = terms.select("lang", "total", "term", "counts").repartitionByRange("lang", "total", "term")
    sums = dealt.sortWithinPartitions("lang", "total").select("lang", "counts").mapInArrow(
        _distances(languages), "lang string, source string, item string, value long")
    none = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    apart = sums.unionByName(none).filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def price(count: str, words: str):
        dividend = F.lit(SCALE).cast("decimal(10,0)") * (F.col(count) + SMOOTHING).cast("decimal(20,0)")
        return F.call_function("div", dividend, (F.col(words) + SMOOTHING * F.col("terms")).cast("decimal(20,0)")) + 1

    totals = terms.select("lang", "term", "total", F.explode("counts").alias("c")).select("lang", "term", "total", "c.source", "c.uses")
    dearer = totals.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (price("uses", "words") - price("total", "all_words")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = dearer.filter("value > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MOST_TERMS)
    apart = apart.withColumn("rank", F.row_number().over(order))
    return apart.withColumn("part", F.lit("pair")).unionByName(marks.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of `documents`, and the terms that mark each source."""
    return divergence(read(spark, data_dir, "documents"))
