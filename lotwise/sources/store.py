"""A folder of stored tables whose new versions become visible together.

Parquet files cannot be updated in place and a load changes two or more
tables, so a load writes new files and then records them in one manifest
snapshot.  Readers follow the newest snapshot; a load that stops before its
snapshot is written leaves the previous versions in force, so the tables of a
family change together or not at all.  Only one store object may load at a
time; its threads may load different tables side by side.

A table is kept in parts, each the draws of one range of IDs.  A load writes
only the parts that it touches; the files of all others stay as they are.  A
table taken over from existing files is not copied: its files hold every range
that no load has rewritten yet.  A log is only ever added to; its parts are
numbered, and small ones are put together as it grows.

Layout: `<root>/<table>/<version>/[part_no=<n>/]*.parquet` and
`<root>/_manifest/<seq>.json` with `{table: {part_no: path}}`.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources import files
from lotwise.sources.tables import SCHEMAS, STORED_TABLES, conform, empty_table, table_path

#: Draw IDs in one part of a table.
PART_IDS = 100_000
#: The part number of files taken over, which hold all parts not written since.
WHOLE = -2
#: The part of rows without a draw ID.
NO_ID = -1
#: Draws that one task writes.
TASK_DRAWS = 200_000
#: Bytes in one file of a log whose parts were put together.
FILE_BYTES = 128 << 20

Parts = dict[int, str | None]


class TableStore:
    def __init__(self, spark: SparkSession, root: str, part_ids: int = PART_IDS, task_draws: int = TASK_DRAWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_ids = part_ids
        self.task_draws = task_draws
        self._lock = threading.RLock()
        self._seq: int | None = None
        self._parts: dict[str, Parts] = {}

    @classmethod
    def create(cls, spark: SparkSession, root: str, source_dir: str | None = None,
               tables: tuple[str, ...] = STORED_TABLES, **settings: int) -> "TableStore":
        """A new store of empty tables, or of existing table files, which are not copied."""
        store = cls(spark, root, **settings)
        store._record(0, {t: {WHOLE: table_path(source_dir, t)} if source_dir else {} for t in tables})
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str, tables: tuple[str, ...], **settings: int) -> "TableStore":
        """The store at `root`, or a new one of empty tables if there is none yet."""
        store = cls(spark, root, **settings)
        return store if store._snapshots() else cls.create(spark, root, tables=tables, **settings)

    def _snapshots(self) -> list[str]:
        return [name for name in files.names(self.spark, f"{self.root}/_manifest") if name[0] != "_" and name.endswith(".json")]

    def parts(self, table: str) -> Parts:
        """The current files of a table: part number -> folder, or None for a part that is empty now."""
        with self._lock:
            if self._seq is None:
                newest = self._snapshots()[-1]
                tables = json.loads(files.read_text(self.spark, f"{self.root}/_manifest/{newest}"))
                self._parts = {t: {int(n): path for n, path in parts.items()} for t, parts in tables.items()}
                self._seq = int(newest.removesuffix(".json"))
            return self._parts.get(table, {})

    def read(self, table: str) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def read_parts(self, table: str, parts: Parts) -> DataFrame:
        """Rows of some parts; files taken over count without the other parts named."""
        written = [path for n, path in parts.items() if path and n != WHOLE]
        rows = self._files(table, written) if written or WHOLE not in parts else None
        if WHOLE in parts:
            old = self._files(table, [parts[WHOLE]]).filter(~self._within(n for n in parts if n != WHOLE))
            rows = old if rows is None else old.unionByName(rows)
        return rows

    def _files(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else empty_table(self.spark, table)

    def _within(self, numbers) -> Column:
        """Whether a row belongs to one of the parts; adjoining parts make one range, for Parquet to skip."""
        found, ranges = F.lit(False), []
        for n in sorted(numbers):
            if n == NO_ID:
                found = F.col("draw_id").isNull()
            elif ranges and ranges[-1][1] == n:
                ranges[-1][1] = n + 1
            else:
                ranges.append([n, n + 1])
        for first, end in ranges:
            inside = (F.col("draw_id") >= first * self.part_ids) & (F.col("draw_id") < end * self.part_ids)
            found = found | F.coalesce(inside, F.lit(False))
        return found

    def part_no(self, draw_id: Column) -> Column:
        return F.coalesce(F.floor(draw_id / self.part_ids), F.lit(NO_ID)).cast("long")

    def touched(self, rows: DataFrame) -> dict[int, int]:
        """How many of `rows` (draw_id) each part of a table would get."""
        return {r[0]: r[1] for r in rows.groupBy(self.part_no(F.col("draw_id"))).count().collect()}

    def rewrite(self, table: str, touched: Mapping[int, int], change: Callable[[DataFrame], DataFrame]) -> Parts:
        """Write `change` of the parts of a table that `touched` names, and return them, not yet visible.

        `touched` says how many draws are new in each part.  The number of
        writing tasks follows from them and from the parts read again; a part
        may have several files.  Every file is sorted by ID and has IDs of its
        own, so lookups skip files and row groups.
        """
        if not touched:
            return {}
        current = self.parts(table)
        stored = self.read_parts(table, {n: path for n, path in current.items() if n in touched})
        old = set(touched) - set(current)
        if WHOLE in current and old:
            stored = self._files(table, [current[WHOLE]]).filter(self._within(old)).unionByName(stored)
        read_again = len(touched) if WHOLE in current else len(set(touched) & set(current))
        tasks = 1 + (sum(touched.values()) + read_again * self.part_ids) // self.task_draws
        rows = self._in_parts(table, change(stored))
        dealt = rows.repartitionByRange(tasks, "draw_id") if tasks > 1 else rows.repartition(1)
        return {**dict.fromkeys(touched), **self._write(table, dealt)}

    def map_rows(self, table: str, change: Callable[[DataFrame], DataFrame]) -> Parts:
        """Write `change` of all rows, which must leave draw IDs alone, where they are: nothing is shuffled."""
        return {**dict.fromkeys(self.parts(table)), **self._write(table, self._in_parts(table, change(self.read(table))))}

    def _in_parts(self, table: str, rows: DataFrame) -> DataFrame:
        return conform(rows, table).withColumn("part_no", self.part_no(F.col("draw_id")))

    def _write(self, table: str, rows: DataFrame) -> Parts:
        version = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.sortWithinPartitions("part_no", "draw_id").write.partitionBy("part_no").parquet(version)
        return {int(name.split("=")[1]): f"{version}/{name}" for name in files.names(self.spark, version) if "=" in name}

    def append(self, log: str, rows: DataFrame) -> Parts:
        """Write `rows` as a new part of a log; returns the changed parts, not yet visible."""
        path = f"{self.root}/{log}/{uuid.uuid4().hex}"
        conform(rows, log).write.parquet(path)
        return {max(self.parts(log), default=-1) + 1: path}

    def fold(self, log: str) -> Parts:
        """Put the newest parts of a log together while they are no smaller than the one before.

        A log of n loads so has about log(n) parts, and each row is copied about as often.
        """
        parts = {n: path for n, path in sorted(self.parts(log).items()) if path}
        total, small = 0, []
        for n in reversed(parts):
            bytes = files.size(self.spark, parts[n])
            if small and bytes > 2 * total:
                break
            total += bytes
            small.append(n)
        if len(small) < 4:
            return {}
        path = f"{self.root}/{log}/{uuid.uuid4().hex}"
        rows = self._files(log, [parts[n] for n in small])
        rows.coalesce(1 + total // FILE_BYTES).write.parquet(path)
        return {**dict.fromkeys(small), min(small): path}

    def commit(self, changes: dict[str, Parts]) -> int:
        """Make new parts current, all at once; a part without a path is empty."""
        with self._lock:
            self.parts("")
            current = {table: dict(parts) for table, parts in self._parts.items()}
            for table, parts in changes.items():
                merged = {**current.get(table, {}), **parts}
                if merged.get(WHOLE) is None:
                    merged = {n: path for n, path in merged.items() if path is not None}
                current[table] = merged
            return self._record((self._seq or 0) + 1, current)

    def _record(self, seq: int, tables: dict[str, Parts]) -> int:
        files.write_text(self.spark, f"{self.root}/_manifest/{seq:010d}.json", json.dumps(tables))
        self._seq, self._parts = seq, tables
        return seq
