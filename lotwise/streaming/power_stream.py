"""Continuous load of Power draws from the page fetch log.

The log is read as an append-only file stream.  Every batch is parsed once.
What its pages say, and the draws for which it has a newer valid page than any
batch before, go into a table store, where both become current together; readers
always find a whole table.  A late fetch replaces a draw only if its
(fetched_at, fetch_id) is greater, so the order of arrival does not matter.

The stream's checkpoint remembers which files were read.  A batch that was
stopped is run again and writes the same result in the same places, so no draw
is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.games import POWER
from lotwise.operators import pages as P
from lotwise.plans.load import LOG, chosen_pages, new_parts
from lotwise.session import work_path
from lotwise.sources.store import TableStore
from lotwise.sources.tables import SCHEMAS, table_path

TABLES = ("newest_draws", LOG)


def read_log(spark: SparkSession, log_path: str, max_files: int | None = None) -> DataFrame:
    """The page log at `log_path`, a Parquet file or a folder that grows, as a stream."""
    folder, _, name = log_path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(SCHEMAS["detail_pages"]).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern that matches nothing else, a single file can be watched too.
    return reader.parquet(f"{folder}/{name[:-1]}[{name[-1]}]").filter(F.col("family") == POWER.family)


def _newest(draws: DataFrame) -> DataFrame:
    """The row of each draw with the greatest (fetched_at, fetch_id)."""
    rest = [c for c in draws.columns if c != "draw_id"]
    best = F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id"))
    return draws.groupBy("draw_id").agg(best.alias("newest")).select("draw_id", "newest.*")


def load_batch(store: TableStore, batch: DataFrame) -> None:
    """Bring one batch of fetched pages into the store; pages that it has already change nothing."""
    known = store.parts(LOG)
    parts = new_parts(store, batch, family=POWER.family)
    changes = {LOG: parts}
    new = store.read_parts(LOG, {n: path for n, path in parts.items() if n not in known})
    draws = P.draw_rows(chosen_pages(new), POWER, "fetch_id", "fetched_at").persist()
    touched = store.touched(draws)
    if touched:
        changes["newest_draws"] = store.rewrite("newest_draws", touched, lambda stored: _newest(stored.unionByName(draws)))
    store.commit(changes)
    draws.unpersist()
    folded = store.fold(LOG)
    if folded:
        store.commit({LOG: folded})


def start(spark: SparkSession, log_path: str, root: str, max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Start or resume the load into the store at `root`.

    With `once`, it stops when it has read all that is there.
    """
    store = TableStore.open(spark, root, TABLES)
    trigger = {"availableNow": True} if once else {"processingTime": "30 seconds"}
    return (
        read_log(spark, log_path, max_files).writeStream
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda batch, _: load_batch(store, batch))
        .trigger(**trigger).start()
    )


def stream_power_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over `data_dir`'s page log until it is caught up and
    return the current Power draws."""
    root = work_path(spark, "power-stream")
    start(spark, table_path(data_dir, "detail_pages"), root).awaitTermination()
    return TableStore.open(spark, root, TABLES).read("newest_draws")
