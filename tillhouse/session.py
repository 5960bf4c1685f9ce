"""Helpers for Spark session setup, shared scratch storage and running independent actions concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Store streaming state on executor disks and in the checkpoint instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, values: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with config overrides that apply only to the clone's DataFrames, whenever they are evaluated."""
    # A new session would lose settings changed since startup, and Spark does not allow some of them to be set again.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in values.items():
        session.conf.set(name, value)
    return session


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read the result back, so it is computed only once.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so small jobs can use the cores a large job leaves idle.

    Results are returned in input order. All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def concurrent_map(
    spark: SparkSession, action: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Apply ``action`` to each key using ``run_concurrently`` and return the results by key."""
    return dict(
        zip(keys, run_concurrently(spark, [partial(action, key) for key in keys]))
    )
