"""Deterministic WARC archives: output bytes depend only on the pages and config, not on partitioning or retries.

Pages are range-partitioned and sorted by id, and each range is written as a series of ``.warc.gz`` files with one
gzip member per record. Tasks write to a temporary path and rename on completion, so retries are idempotent.
The Parquet ``manifest`` is committed last, and readers only read the files it lists.
"""

import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from tillroll.llm import warc_records
from tillroll.llm.frames import join_decisions, deduplicate_by_key, text_or_empty
from tillroll.llm.tasks import (
    SLICE_BYTES,
    resolve_filesystem,
    iter_slices,
    map_partitions,
)
from tillroll.llm.warc_records import CorruptArchive, Page
from tillroll.operators.joins import lookup_join
from tillroll.operators.skew import shuffle_partitions
from tillroll.storage import files
from tillroll.storage.scratch import materialize, temporary_copies

# Ranges grow in size rather than exceed this count, which bounds the size of the boundary array.
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 16

_MANIFEST_SCHEMA = "file string, first_page_id long, last_page_id long, n_pages long, n_bytes long, sha256 string"
_PAGE_SCHEMA = """page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,
    target_uri string, html string, file string"""


@dataclass(frozen=True)
class ArchiveConfig:
    """Writer settings. ``captured_at`` is every record's UTC date; ``range_bytes`` is the target payload per range."""

    captured_at: datetime = datetime(1970, 1, 1)
    prefix: str = "pages"
    range_bytes: int = 32 * 1024 * 1024
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    compression_level: int = 4


def write_archive(
    pages: DataFrame, archive_dir: str, config: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive accessible to all executors.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id gets a response record and the rest get revisit records. A file
    exceeds ``max_file_bytes`` only if it holds a single oversized page. A page without a URL gets ``urn:page:<id>``.
    Rows with a null id are dropped, duplicate ids keep the greatest row by HTML and then URL, and other columns are
    ignored. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    uri = files.qualify_path(spark, archive_dir)
    if files.exists(spark, files.join(uri, "manifest", "_SUCCESS")):
        raise FileExistsError(f"{uri} already holds an archive")
    with temporary_copies():
        pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn(
            "html", text_or_empty("html")
        )
        digests = materialize(
            pages.select(
                "page_id",
                "url",
                octet_length("html").alias("size"),
                sha2("html", 256).alias("digest"),
            ),
            "digests",
        )
        boundaries = _compute_range_boundaries(digests, config.range_bytes)

        @arrow_udf("int")
        def assign_range(page_ids: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(boundaries, page_ids.to_numpy(), side="right"),
                pa.int32(),
            )

        revisits = materialize(
            _find_duplicate_payloads(digests, config.min_revisit_bytes), "revisits"
        )
        with_range = join_decisions(pages, revisits, "page_id", "left").withColumn(
            "range", assign_range("page_id")
        )
        sorted_pages = with_range.repartitionById(
            len(boundaries) + 1, "range"
        ).sortWithinPartitions("page_id")
        manifest = map_partitions(
            sorted_pages,
            lambda batches: _write_ranges(batches, uri, config),
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(files.join(uri, "manifest"), mode="append")


def _find_duplicate_payloads(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page_id`` with a duplicate payload to the id and URL of the page that stores the payload."""
    eligible = digests.where(col("size") >= min_bytes)
    counts = eligible.groupBy("digest").agg(
        F.max("page_id").alias("original_id"), F.count(lit(1)).alias("copies")
    )
    urls = digests.select(
        col("page_id").alias("original_id"), col("url").alias("original_url")
    )
    originals = counts.where(col("copies") > 1).join(urls, "original_id")
    revisits = lookup_join(eligible, originals, ["digest"], "inner").where(
        col("page_id") != col("original_id")
    )
    return revisits.select("page_id", "original_id", "original_url")


def _compute_range_boundaries(pages: DataFrame, range_bytes: int) -> np.ndarray:
    """Return the starting page id of every range except the first.

    Spark's range partitioner samples nondeterministically. Instead, sample pages by id hash with probability
    proportional to size, and start a new range every ``_SAMPLES_PER_RANGE`` samples.
    """
    size = col("size").cast("long") + 512
    total_bytes = pages.agg(F.sum(size)).first()[0] or 0
    bytes_per_sample = math.ceil(
        max(range_bytes, total_bytes / MAX_RANGES) / _SAMPLES_PER_RANGE
    )
    sampled_ids = pages.where(
        pmod(xxhash64("page_id"), lit(bytes_per_sample)) < size
    ).select("page_id")
    return np.sort(sampled_ids.toArrow()["page_id"].to_numpy())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _write_ranges(
    batches: Iterator[pa.RecordBatch], uri: str, config: ArchiveConfig
) -> Iterator[tuple]:
    date = f"{config.captured_at:%Y-%m-%dT%H:%M:%S}Z"

    def compress_record(record: bytes) -> bytes:
        return gzip.compress(record, config.compression_level, mtime=0)

    def serialize_page(row: dict) -> tuple[int, bytes]:
        original = (
            None
            if row["original_id"] is None
            else Page(row["original_id"], row["original_url"])
        )
        record = warc_records.build_page_record(
            Page(row["page_id"], row["url"]), row["html"].encode(), date, original
        )
        return row["page_id"], compress_record(record)

    rows = (
        row
        for batch in batches
        for chunk in iter_slices(batch["html"])
        for row in batch[chunk].to_pylist()
    )
    for range_id, range_rows in groupby(rows, itemgetter("range")):
        gzip_members = map(serialize_page, range_rows)
        page_id, content = next(gzip_members)
        for file_index in count():
            name = f"{config.prefix}-{range_id:05d}-{file_index:05d}.warc.gz"
            with _PendingFile(uri, name) as file:
                file.write(
                    compress_record(warc_records.build_warcinfo_record(name, date))
                )
                first_id, n_pages = page_id, 0
                while content and (
                    n_pages == 0 or file.size + len(content) <= config.max_file_bytes
                ):
                    file.write(content)
                    last_id, n_pages = page_id, n_pages + 1
                    page_id, content = next(gzip_members, (None, None))
            yield name, first_id, last_id, n_pages, file.size, file.checksum.hexdigest()
            if not content:
                break


class _PendingFile:
    """Context manager that writes to a temporary file, renaming it on success and deleting it on error."""

    def __init__(self, uri: str, name: str):
        self._system, archive_dir = resolve_filesystem(uri)
        self._path = f"{archive_dir}/{name}"
        self._temporary_path = f"{archive_dir}/.{name}.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._temporary_path, buffer_size=SLICE_BYTES
        )
        self.size, self.checksum = 0, hashlib.sha256()

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self.checksum.update(content)
        self.size += len(content)

    def __enter__(self) -> "_PendingFile":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._system.move(self._temporary_path, self._path)
        else:
            self._system.delete_file(self._temporary_path)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each ``file`` of a committed archive with its page id range, ``n_pages``, ``n_bytes`` and ``sha256``."""
    if not files.exists(spark, files.join(archive_dir, "manifest", "_SUCCESS")):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    # Deduplicate, since a run interrupted mid-commit may already have written identical entries.
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(files.join(archive_dir, "manifest"))
        .distinct()
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive as one row per page. A digest mismatch or missing record raises ``CorruptArchive`` in the task.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even when ``record_type`` is
    ``revisit``. For revisit records, ``html`` is null and ``refers_to`` is the id of the page that stores the payload.
    """
    uri = files.qualify_path(spark, archive_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(uri, entry["file"], entry["n_pages"])

    manifest = (
        read_manifest(spark, uri)
        .select("file", "n_pages")
        .repartition(shuffle_partitions(spark))
    )
    return map_partitions(manifest, read_files, _PAGE_SCHEMA)


def _read_file(uri: str, name: str, n_pages: int) -> Iterator[tuple]:
    fs, archive_dir = resolve_filesystem(uri)
    with fs.open_input_stream(f"{archive_dir}/{name}", compression="gzip") as stream:
        for record in warc_records.read_records(io.BufferedReader(stream, SLICE_BYTES)):
            if record.headers["WARC-Type"] != "warcinfo":
                n_pages -= 1
                yield *_parse_page_record(record), name
    if n_pages:
        raise CorruptArchive(
            f"{name} does not hold as many pages as the manifest lists"
        )


def _parse_page_record(record: warc_records.WarcRecord) -> tuple:
    headers = record.headers
    size, body = record.http_payload()
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and (size, headers["WARC-Payload-Digest"]) != (
        len(body),
        warc_records.digest(body),
    ):
        raise CorruptArchive(
            f"the payload of {headers['WARC-Record-ID']} does not match its length or digest"
        )
    return (
        int(headers["Page-ID"]),
        size,
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        headers["WARC-Type"],
        int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        headers["WARC-Target-URI"],
        None if is_revisit else body.decode(),
    )
