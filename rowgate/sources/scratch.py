"""Materializes or caches intermediate results to avoid recomputation."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowgate.session import get_shared_folder
from rowgate.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage, deleted when the scratch scope or application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.enter_context(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Long-running streams need this."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result has no lineage, survives executor loss, and has size statistics that Spark can use
    for join planning.
    """
    return materialize_only(df.sparkSession, lambda: df)


def materialize_only(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, and delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        df = build_df()
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions inside the block. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
