"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written copy survives the loss of any executor. Unlike a checkpointed RDD it is columnar and has a known
size, so later steps read only the columns they need and Spark picks joins from facts.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import files

SCRATCH_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_copies", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's scratch root. It must be configured unless Spark is running in local mode."""
    folder = (
        spark.conf.get(SCRATCH_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> files.ManagedFolder:
    return files.ManagedFolder(spark, get_scratch_root(spark), f"tillroll-{label}")


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = create_scratch_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating their lineage.

    The files are deleted when the enclosing ``temporary_copies`` block exits, or otherwise at application exit.
    A ``partition_by`` column comes last in the result, and filters on it benefit from partition pruning.
    """
    reader = reader or rows.sparkSession
    folder = create_scratch_folder(reader, label)
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    path = files.join(folder.path, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return reader.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copies() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete data materialized inside the block on exit, so long-running jobs do not accumulate scratch files.

    Yields a ``materialize`` function bound to the outer scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield materialize_in_outer_scope
