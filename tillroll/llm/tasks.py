"""Helpers for running Arrow and NumPy code inside Spark tasks, in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.storage import files, scratch

# NumPy needs about thirty times a text's size in working memory, and is fastest while that stays in cache.
SLICE_BYTES = 1024 * 1024

BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_contexts_with_library = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on executors.

    Limits the Arrow batch size unless the session already sets it. Spark's default allows batches of 64 MB,
    and the JVM and every Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed. Runs once per SparkContext."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(tillroll.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = scratch.create_application_folder(spark, "code")
    path = files.qualify_path(spark, files.join(folder, f"{Path(folder).name}.zip"))
    files.create_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that hold at most ``max_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` of bounded ``text`` size. ``func`` must return the columns of ``schema``."""
    prepare_workers(df.sparkSession)
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], max_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), result_schema)
        pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain their peak memory.

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each group. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), result_schema)

    return df.groupBy(*key).applyInArrow(process_group, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields one tuple per output row, such as a file's records."""
    prepare_workers(df.sparkSession)
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*records, strict=True)), schema=result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_size = [], 0
        for record in func(batches):
            buffer.append(record)
            estimated_size += sum(
                len(value) if hasattr(value, "__len__") else 8 for value in record
            )
            if estimated_size >= SLICE_BYTES:
                yield to_record_batch(buffer)
                buffer, estimated_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared folder's qualified Hadoop URI to a PyArrow filesystem and path for use inside a task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
