"""Language identification by rank-order profiles.

A text's letters are folded to lower case, everything else becomes a single
space between words, and its runs of one to three characters are ranked by how
often they occur.  The language whose own ranking is the least out of place
wins: for each of the text's frequent runs, how many ranks apart is it in the
language's profile?  A run that the profile lacks counts as a whole profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import read
from lotwise.session import ship_package

#: Ranked runs in a profile.
PROFILE = 400
#: Labelled documents of each language that its profile is learned from, about.
SAMPLE = 2000
#: Characters that are counted at once.
PIECE = 1 << 20
UNKNOWN = "und"
SPACE = 0x20


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for c in range(0x110000):
        if (char := chr(c)).isalpha():
            lower = char.lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one to three folded characters (packed, 21 bits each) and their counts."""
    found, counts = [], []
    last = np.array([SPACE])   # up to two characters before the piece
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at:at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        folded = np.append(_folding()[codes].astype(np.int64), np.full(int(at + PIECE >= len(text)), SPACE))
        before = np.append(last[-1], folded[:-1])
        new = folded[(folded != SPACE) | (before != SPACE)]
        if not len(new):
            continue
        c = np.concatenate((last, new))
        pairs = c[:-1] << 21 | c[1:]
        grams = np.sort(np.concatenate((new[new != SPACE], pairs[len(last) - 1:], pairs[:-1] << 21 | c[2:])))
        last = c[-2:]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        found.append(grams[starts])
        counts.append(np.diff(np.append(starts, len(grams))))
    if len(found) < 2:
        return (found[0], counts[0]) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    grams, where = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The `size` most frequent runs, most frequent first, ties by code point."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


class Profiles:
    """Language profiles side by side: runs in order and their rank in each language."""

    def __init__(self, ranks: dict[str, np.ndarray]):
        self.languages = sorted(ranks)
        self.grams = np.unique(np.concatenate([*ranks.values(), np.empty(0, np.int64)]))
        self.places = np.full((len(self.grams) + 1, len(ranks)), -1)
        for k, language in enumerate(self.languages):
            self.places[np.searchsorted(self.grams, ranks[language]), k] = np.arange(len(ranks[language]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The least out-of-place language and how well it fits, from 0 to 1."""
        own = ranked(*gram_counts(text or ""))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (PROFILE * len(own))


def learn(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Profiles:
    """Profiles of all languages that occur in `labelled`.

    Each is learned from about `sample` documents, chosen by a hash of their id
    so that the same rows always give the same profiles.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col(id)), F.lit(1_000_000))
    for language, n in counts.items():
        chosen = chosen | ((F.col(lang) == language) & (draw < int(1_000_000 * min(1.0, sample / n)) + 1))

    def count(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for language, texts in frame.groupby("lang").text:
                parts = [gram_counts(t) for t in texts]
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                total = np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": total})

    grams = (
        rows.filter(chosen).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("place", place).filter(F.col("place") <= PROFILE).orderBy("lang", "place").toPandas()
    found = {language: part.gram.to_numpy() for language, part in top.groupby("lang")}
    return Profiles({language: found.get(language, np.empty(0, np.int64)) for language in found})


def language(text: Column, profiles: Profiles) -> Column:
    """Struct (lang, score) of a text column; `und` and 0 without any letter."""

    @F.arrow_udf("lang string, score double")
    def closest(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return closest.asNondeterministic()(text)


def held_out(id: Column) -> Column:
    """Documents kept from training, a quarter by a checksum of the id."""
    return F.coalesce(F.crc32(id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out.

    NULL texts and texts without a letter are `und`.  Repeated rows each count.
    """
    docs = read(spark, data_dir, "documents")
    profiles = learn(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
