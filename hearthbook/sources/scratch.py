"""Temporary storage for intermediate results that survives executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources.files import Location

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str, *, scoped: bool = True) -> str:
    """A new folder inside ``spark.checkpoint.dir`` that lasts as long as the application or the current scope."""
    temp_dir, cleanup = Location(spark, _get_checkpoint_dir(spark)).create_temporary(
        f"hearthbook-{label}"
    )
    if scoped and (exit_stack := _current_scope.get()) is not None:
        exit_stack.callback(cleanup)
    return str(temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Intended for long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_scope.reset, _current_scope.set(exit_stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
