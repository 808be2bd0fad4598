"""Spark session helpers: default configuration, shared storage and concurrent execution."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # By default Spark starts one task per file or directory just to list it.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let job steps and streaming micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_setting_overrides: list[tuple[SparkSession, str]] = []
_settings_lock = Lock()


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session; master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName("rowgate")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless the session already sets it explicitly.

    Contexts may overlap across threads. The last one to exit unsets the value.
    """
    override = spark, key
    with _settings_lock:
        if (
            is_overridden := override in _setting_overrides
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _setting_overrides.append(override)
    try:
        yield
    finally:
        if is_overridden:
            with _settings_lock:
                _setting_overrides.remove(override)
                if override not in _setting_overrides:
                    spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which must be accessible to every executor.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. If neither is set, only
    local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowgate-"))
    return sc.getCheckpointDir()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores.

    The steps inherit the caller's job group, so stopping a stream cancels their jobs too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
