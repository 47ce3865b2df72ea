"""SparkSession setup, configuration overrides and concurrent job submission."""

import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets save ~40 ms per Python task. Their paths must be short under any config.
SOCKET_FOLDER = "/tmp"
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": SOCKET_FOLDER,
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings; ``master`` defaults to spark-submit's."""
    use_unix_sockets = _is_local_master(master or "") and os.access(
        SOCKET_FOLDER, os.W_OK
    )
    conf = {
        **SETTINGS,
        **(LOCAL_SETTINGS if use_unix_sockets else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("furrow").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master.split("[")[0] == "local"


def get_available_cores(spark: SparkSession) -> int:
    """Return the available core count. Scratch space scales with cores, not partitions."""
    return spark.sparkContext.defaultParallelism


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep every core busy during compute-heavy work."""
    cores = get_available_cores(spark)
    if is_local(spark):
        return cores
    # With dynamic allocation, the current core count may understate cluster capacity.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query ends, for steps that materialize their result."""
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Cap Arrow batches at ``max_bytes`` plus one row, for steps that materialize their result."""
    return _override_conf(spark, BATCH_BYTES_SETTING, str(max_bytes))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    # Keep a per-session stack of previous values: overrides may overlap and exit in any order.
    lock, previous_values = vars(spark).setdefault(
        f"_furrow_{name}", (threading.Lock(), [])
    )
    with lock:
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with lock:
            spark.conf.set(name, previous_values.pop())


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
