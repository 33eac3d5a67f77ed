"""Find equal values by sorting them.

Rows are dealt by sampled ranges of the value's order, sorted where they land,
and each value is compared whole with its neighbour.  The order goes by the
first bytes, then by a hash of the rest, so that the sampled values stay short.
The id comes last: a value that a third of all rows share spreads over many
partitions.  A run that
touches an edge of its partition may go on next door; such runs, two for a
partition at most, are compared with each other and their totals put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import kept
from lotwise.session import ship_package

#: Leading characters or bytes that order values before a hash does.
ORDER_LENGTH = 24
#: Below all ids; stands for a missing one.
NO_ID = -(1 << 63)


def _close(rows: pa.RecordBatch, starts: np.ndarray, run: int | None, value: pa.Scalar | None) -> pa.RecordBatch:
    """Rows of whole runs with the largest id and the size of their run.

    `run` numbers a run at an edge; its first row also carries the value.
    """
    ids = pc.fill_null(rows.column("id"), NO_ID).to_numpy()
    sizes = np.diff(np.append(starts, len(ids)))
    columns = {name: rows.column(name) for name in rows.schema.names if name != "value"}
    largest = np.repeat(np.maximum.reduceat(ids, starts), sizes)
    columns["keep_id"] = pa.array(largest, pa.int64(), mask=largest == NO_ID)
    columns["group_size"] = pa.array(np.repeat(sizes, sizes), pa.int64())
    columns["run"] = pa.array([run] * len(ids), pa.int64())
    kind = rows.schema.field("value").type
    edge = [value.as_py()] + [None] * (len(ids) - 1) if value is not None else [None] * len(ids)
    columns["edge"] = pa.array(edge, kind)
    return pa.RecordBatch.from_pydict(columns)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal values in one sorted partition."""
    part = TaskContext.get().partitionId()
    open_rows: list[pa.RecordBatch] = []   # of the run that may go on; without values
    value = None
    closed = 0

    def close_open(last: bool) -> pa.RecordBatch:
        rows = pa.Table.from_batches(open_rows).combine_chunks().to_batches()[0]
        edge = closed == 0 or last
        rows = rows.append_column("value", pa.nulls(rows.num_rows, value.type))
        return _close(rows, np.array([0]), part * 2 + (closed > 0) if edge else None, value if edge else None)

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("value")
        starts = np.append(True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)).nonzero()[0]
        if open_rows and values[0] == value:
            end = starts[1] if len(starts) > 1 else batch.num_rows
            open_rows.append(batch.slice(0, end).drop_columns("value"))
            starts = starts[1:]
            if not len(starts):
                continue
        if open_rows:
            yield close_open(False)
            closed += 1
        if not closed and len(starts) > 1:   # the partition's first run is an edge
            open_rows = [batch.slice(starts[0], starts[1] - starts[0]).drop_columns("value")]
            value = values[int(starts[0])]
            yield close_open(False)
            closed += 1
            starts = starts[1:]
        if len(starts) > 1:
            whole = batch.slice(starts[0], starts[-1] - starts[0])
            yield _close(whole, starts[:-1] - starts[0], None, None)
            closed += len(starts) - 1
        open_rows = [batch.slice(starts[-1]).drop_columns("value")]
        value = values[int(starts[-1])]
    if open_rows:
        yield close_open(True)


def sorted_groups(df: DataFrame, value: str, id: str, *more, carry: tuple = (), singles: bool = True) -> DataFrame:
    """Group rows whose `value` (text or binary, not NULL) is identical.

    Returns a row for each row of `df`: id, the columns `carry` and `more`, keep_id (the
    largest id with that value, NULL if none has one) and group_size.  `more` are column expressions
    of `value`, computed after the shuffle; `carry` names columns to take along.
    Without `singles`, values that occur once are left out.
    """
    ship_package(df.sparkSession)
    dealt = df.select(F.col(value).alias("value"), F.col(id).cast("long").alias("id"), *carry)
    order = [F.substring("value", 1, ORDER_LENGTH), F.xxhash64("value")]
    dealt = dealt.repartitionByRange(*order, "id").sortWithinPartitions(*order, "value", "id").select("id", "value", *carry, *more)
    kind = dealt.schema["value"].dataType.simpleString()
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema if f.name != "value")
    runs = dealt.mapInArrow(_runs, f"{fields}, keep_id long, group_size long, run long, edge {kind}")
    runs = kept(runs if singles else runs.filter("group_size > 1 OR edge IS NOT NULL"), "runs")
    edges = (
        runs.filter(F.col("edge").isNotNull())
        .groupBy("edge")
        .agg(F.max("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"), F.collect_list("run").alias("runs"))
        .select("all_keep", "all_size", F.explode("runs").alias("run"))
    )
    groups = runs.join(F.broadcast(edges), "run", "left").select(
        *[f.name for f in dealt.schema if f.name != "value"],
        F.coalesce("all_keep", "keep_id").alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
    )
    return groups if singles else groups.filter("group_size > 1")
