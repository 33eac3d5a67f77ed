"""Remove passages that occur more than once, byte by byte.

A string of PASSAGE bytes that starts at some byte is looked at together with
its neighbours: starts whose first WINDOW eight-byte words have their lowest
hash at the same place, the anchor, form a stretch.  The anchor depends on
nothing outside the string, so equal strings have equal bytes from their anchor
on, the core.  That settles nearly all of a corpus without looking at single
starts:

* a core found once: nothing in the stretch repeats;
* a whole stretch found again: everything in it repeats;
* else the core's different stretches are cut out, brought together, and their
  strings compared one by one.  Only the edges of repeated passages get here.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, likely_in, read
from lotwise.session import ship_package

#: Bytes of the shortest passage that counts as repeated.
PASSAGE = 400
#: Starts of words among which a string has its anchor.
WINDOW = 256
WORD = 8
#: Bytes from the anchor on that every string of a stretch has.
CORE = PASSAGE + 1 - WINDOW
#: Starts of a long text that are looked at together.
PIECE = 1 << 20
#: Different stretches with one core that are compared in one task.
CROWD = 2000
_LOW = np.uint64(0xFFFFFFFF)


def _piece_stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of each stretch of a text of at least PASSAGE bytes."""
    starts = len(text) - PASSAGE + 1
    words = np.ndarray((starts + WINDOW - 1,), np.uint64, text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    blocks = np.full((-(-len(words) // WINDOW), WINDOW), ~np.uint64(0))
    blocks.ravel()[:len(words)] = (words & ~_LOW) | np.arange(len(words), dtype=np.uint64)
    # The lowest of a window is that of a block's end or of the next one's beginning.
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    lowest = np.minimum(ahead, np.minimum.accumulate(blocks, axis=1).ravel()[WINDOW - 1:WINDOW - 1 + starts])
    anchor = (lowest & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[first], first, np.append(first[1:], starts) - 1


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, firsts, lasts, cores, wholes = [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            text = text.as_py()
            for at in range(0, len(text) - PASSAGE + 1, PIECE):
                piece = text[at:at + PIECE + PASSAGE - 1]
                for anchor, first, last in zip(*(column.tolist() for column in _piece_stretches(piece))):
                    rows.append(row)
                    firsts.append(at + first)
                    lasts.append(at + last)
                    cores.append(xxhash.xxh3_64_intdigest(piece[anchor:anchor + CORE]))
                    wholes.append(xxhash.xxh3_128_digest(piece[first:last + PASSAGE]))
        yield pa.RecordBatch.from_pydict({
            "doc": batch.column("doc").take(pa.array(rows, pa.int64())), "first": pa.array(firsts, pa.int64()), "last": pa.array(lasts, pa.int64()),
            "core": pa.array(np.array(cores, np.uint64).view(np.int64)), "whole": pa.array(wholes, pa.binary()),
        })


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts in sorted cut-out stretches whose string occurs again.

    Where a crowd was split, strings that this task has only once come back
    with their digest, and so does one of each that it has more often.
    """
    schema = None

    def compared(crowd: list[dict]) -> pa.RecordBatch:
        strings = [[xxhash.xxh3_128_digest(s["bytes"][at:at + PASSAGE]) for at in range(len(s["bytes"]) - PASSAGE + 1)] for s in crowd]
        uses, reported, rows = Counter(string for row in strings for string in row), set(), []
        for stretch, row in zip(crowd, strings):
            for start, string in enumerate(row, stretch["first"]):
                again = uses[string] > 1
                if again and rows and rows[-1][3] is None and rows[-1][0] is stretch["doc"] and rows[-1][2] == start - 1:
                    rows[-1][2] = start
                elif again:
                    rows.append([stretch["doc"], start, start, None])
                if stretch["split"] and string not in reported:
                    reported.add(string)
                    rows.append([stretch["doc"], start, start, string])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    crowd: list[dict] = []
    for batch in batches:
        kind = batch.schema.field("doc").type
        schema = pa.schema([("doc", kind), ("first", pa.int64()), ("last", pa.int64()), ("string", pa.binary())])
        for stretch in batch.to_pylist():
            if crowd and (crowd[0]["core"], crowd[0]["part"]) != (stretch["core"], stretch["part"]):
                yield compared(crowd)
                crowd = []
            crowd.append(stretch)
    if crowd:
        yield compared(crowd)


def _remove(text: bytes, starts: list[dict]) -> tuple[bytes, int]:
    """`text` without the strings at `starts`, and how many runs of bytes that takes out."""
    left, at, runs = [], -1, 0
    for first, last in sorted((s["first"], s["last"]) for s in starts):
        if first > at:
            left.append(text[max(at, 0):first])
            runs += 1
        at = max(at, last + PASSAGE)
    return b"".join([*left, text[max(at, 0):]]), runs


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = [_remove(text.as_py(), starts.as_py()) for text, starts in zip(batch.column("text"), batch.column("starts"))]
        yield pa.RecordBatch.from_pydict({
            "doc": batch.column("doc"), "n_spans": pa.array([runs for _, runs in left], pa.int64()), "left": pa.array([text for text, _ in left], pa.binary())})


def _likely(rows: DataFrame, column: str, others: DataFrame) -> DataFrame:
    """Rows whose `column` is in `others`, and a few more."""
    return likely_in(rows.withColumn("id", F.col(column)), others.select(F.col(column).alias("id"))).drop("id")


def _repeated_starts(texts: DataFrame) -> DataFrame:
    """(doc, first, last): starts of strings in `texts` (doc, text) that occur again in them."""
    doc = f"doc {texts.schema['doc'].dataType.simpleString()}"
    rows = kept(texts.mapInArrow(_stretches, f"{doc}, first long, last long, core long, whole binary"), "stretches")
    rows = _likely(rows, "core", rows.groupBy("core").count().filter("count > 1"))
    kinds = kept(rows.groupBy("core", "whole").agg(F.count("*").alias("places"), F.min(F.struct("doc", "first", "last")).alias("at")), "kinds")
    again = rows.join(kinds.filter("places > 1").select("whole"), "whole", "left_semi").select("doc", "first", "last")

    crowds = kinds.groupBy("core").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    part = F.pmod(F.xxhash64("whole"), F.ceil(F.col("crowd") / CROWD))
    open = kinds.join(crowds, "core").select("at.*", "core", part.alias("part"), (F.col("crowd") > CROWD).alias("split"))
    open = kept(open.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "core", "part", "split")).alias("open")), "open")

    def cut(s):
        cut_out = F.substring("text", (s["first"] + 1).cast("int"), (s["last"] - s["first"] + PASSAGE).cast("int"))
        return F.struct(s["first"].alias("first"), s["core"].alias("core"), s["part"].alias("part"), s["split"].alias("split"), cut_out.alias("bytes"))

    cuts = _likely(texts, "doc", open).join(open, "doc").select("doc", F.explode(F.transform("open", cut)).alias("s")).select("doc", "s.*")
    dealt = cuts.repartition("core", "part").sortWithinPartitions("core", "part")
    found = kept(dealt.mapInArrow(_compared, f"{doc}, first long, last long, string binary"), "edges")
    split = found.filter("string IS NOT NULL")
    across = split.join(split.groupBy("string").count().filter("count > 1"), "string", "left_semi")
    return again.unionByName(found.filter("string IS NULL").drop("string")).unionByName(across.drop("string"))


def without_repeats(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the passages that occur elsewhere too.

    Removes every byte in a string of 400 bytes that also starts at another
    byte of any text, the same text included.  All occurrences go.  Returns id,
    n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and `left`,
    the remaining bytes; `left` is NULL where a text stays whole.

    NULL counts as empty.  Shorter texts stay.  A row that repeats another row's
    text, with the same id or another, is a copy like any other.
    """
    ship_package(df.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    docs = df.select(F.struct(F.col(id).alias("id"), F.xxhash64(body).alias("hash")).alias("doc"), body.alias("text"))
    # Copies of whole texts are settled at once; one of them stands for all from here on.
    sizes = kept(docs.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "sizes")
    groups = sizes.filter(F.col("n_bytes") >= PASSAGE).groupBy("sha").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"))
    groups = kept(groups, "groups")
    starts = _repeated_starts(_likely(docs, "doc", groups).filter(F.octet_length("text") >= PASSAGE))
    starts = starts.join(groups.filter("copies = 1").select("doc"), "doc", "left_semi")
    starts = kept(starts.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("starts")), "starts")
    doc = f"doc {docs.schema['doc'].dataType.simpleString()}"
    cut = _likely(docs, "doc", starts).join(starts, "doc").mapInArrow(_removed, f"{doc}, n_spans long, left binary")
    copied = groups.filter("copies > 1").select("sha", F.lit(True).alias("copied"))
    left = F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("left"))
    return sizes.join(copied, "sha", "left").join(cut, "doc", "left").select(
        "doc.id", "n_bytes", F.coalesce(F.col("n_bytes") - F.octet_length(left), F.lit(0)).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.coalesce(F.sha2(left, 256), "sha").alias("kept_sha256"), left.alias("left"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of the rest."""
    return without_repeats(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id").drop("left")
