"""Session settings and the shared work folder.

Jobs that must write intermediate tables (stream state, model weights,
checkpoints that cut long lineage) put them under the folder the cluster
names in `spark.checkpoint.dir`.  Only a local session without that setting
gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lotwise") -> SparkSession:
    """A session with the settings the jobs assume (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lotwise-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, job: Callable, inputs: Iterable) -> list:
    """`job` of each input, in order; their Spark jobs run at the same time.

    Small jobs take longer to plan than to run, so one after another they would
    leave most cores idle.
    """
    inputs, inherit = list(inputs), inheritable_thread_target(spark)
    if inherit is spark:   # without pinned threads there are no properties to pass on
        def inherit(job):
            return job
    with ThreadPoolExecutor(max(1, len(inputs))) as threads:
        running = [threads.submit(inherit(job), value) for value in inputs]
        return [one.result() for one in running]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make `lotwise` importable in Python workers (once per application).

    Python stages (page parsing, fetching, model training) run library code
    on executors; zipping the package and adding it with `addPyFile` works
    whether or not executors have it installed and wherever the driver
    started.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="lotwise-pkg-")
    archive = os.path.join(folder, "lotwise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
