"""Spark session configuration and helpers shared by all jobs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_TIME_ZONE_KEY = "spark.sql.session.timeZone"

DEFAULT_SETTINGS = {
    _TIME_ZONE_KEY: "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, TIMESTAMP_MICROS has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch runs more plans than the default codegen cache holds, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Interval rows expand to about 30x their compressed size in memory. Spark's default partition sizes suit
# wide rows and would give a single task gigabytes to sort or aggregate.
TASK_BYTES = 16 * 2**20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_settings_lock = Lock()
_settings_ref_counts: Counter[tuple] = Counter()
_settings_exit_stacks: dict[tuple, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, since feed timestamps are timezone-naive and market days are UTC days."""
    spark.conf.set(_TIME_ZONE_KEY, "UTC")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting for concurrent steps, using a reference count to set it first and restore it last."""
    # Key on the session UUID because every micro-batch wraps its session in a new Python object.
    key = (spark._jsparkSession.sessionUUID(), name)
    with _settings_lock:
        if key not in _settings_exit_stacks:
            exit_stack = ExitStack()
            exit_stack.enter_context(settings(spark, {name: value}))
            _settings_exit_stacks[key] = exit_stack
        _settings_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[key] -= 1
            if not _settings_ref_counts[key]:
                del _settings_ref_counts[key]
                _settings_exit_stacks.pop(key).close()


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of input and shuffle partitions at ``TASK_BYTES``."""
    with ExitStack() as stack:
        for name in _PARTITION_SIZE_KEYS:
            stack.enter_context(
                shared_setting(
                    spark,
                    name,
                    str(min(_parse_bytes(spark.conf.get(name)), TASK_BYTES)),
                )
            )
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that a small table does not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
