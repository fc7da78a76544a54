"""File utilities built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType


def join(folder: str, *parts: str) -> str:
    return posixpath.join(str(folder), *parts)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def compute_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the number of files under ``path`` and a hash of their paths, sizes and modification times."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return list(
        files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. An existing ``target`` is never overwritten."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode("utf-8"))


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_select_sql(
    path: str, schema: StructType, base_path: str | None = None
) -> str:
    """Build a query that casts Parquet data to ``schema``. ``base_path`` is the root for partition discovery."""
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    options = f" WITH ('basePath' = {quote_sql_string(base_path)})" if base_path else ""
    return f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`{options}"


def empty_select_sql(schema: StructType) -> str:
    """Build a query that returns an empty result with the given schema."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {columns} WHERE false"


class ManagedFolder:
    """A newly created folder with a unique name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
