"""Store tokenised documents as length-delimited binary records, with an offset index for random access.

A dataset is a folder of shards in ascending ``doc_id`` order. All numbers are little-endian.

    *.records   per document: length u64, masked CRC of the length u32, payload, masked CRC of the payload u32
                payload: has-id u8, doc_id i64, token ids as u16 or, for large vocabularies, u32
    *.index     per document: record byte offset u64, record byte length u64, token offset within the shard u64
    manifest/   Parquet, one row per shard

Checksums are CRC-32, masked with a rotation and an offset so that checksums embedded in the data do not weaken them.
Every task attempt writes to uniquely named files. Only files listed in the manifest are read, and Spark commits it
once all tasks have succeeded, so neither a lost executor nor a cancelled job leaves a partially written dataset.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillroll.llm import tokens
from tillroll.llm.tasks import (
    SLICE_BYTES,
    resolve_filesystem,
    iter_slices,
    map_partitions,
)
from tillroll.llm.tokens import Vocabulary
from tillroll.operators.skew import shuffle_partitions
from tillroll.storage import files

_LENGTH, _CHECKSUM, _DOCUMENT, _INDEX_ENTRY = map(
    struct.Struct, ("<Q", "<I", "<?q", "<QQQ")
)
_MASK_OFFSET = 0xA282EAD8

_MANIFEST_SCHEMA = (
    "shard int, name string, id_type string, n_records long, n_tokens long"
)
_INDEX_SCHEMA = (
    "name string, id_type string, byte_offset long, n_bytes long, start long"
)
_RECORD_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)


class CorruptRecord(ValueError):
    pass


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join((length, masked_crc(length), payload, masked_crc(payload)))


def decode_record(record: bytes) -> bytes:
    """Validate a complete record's length and checksums, and return its payload."""
    length = record[:8]
    length_crc = record[8:12]
    payload = record[12:-4]
    payload_crc = record[-4:]
    if masked_crc(length) != length_crc or _LENGTH.unpack(length) != (len(payload),):
        raise CorruptRecord("a record's length is damaged, or the record is cut off")
    if masked_crc(payload) != payload_crc:
        raise CorruptRecord("a record's payload does not match its checksum")
    return payload


def write_token_records(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    shards: int | None = None,
) -> None:
    """Write a new dataset with one record per row of ``documents``: all its token ids, followed by ``eos_id``.

    Null text is treated as empty. Rows with a null ``doc_id`` come first, and rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty dataset.
    ``folder`` must be reachable from all executors. By default there is one shard per shuffle partition.
    """
    spark = documents.sparkSession
    uri = files.qualify_path(spark, folder)
    id_type = vocabulary.id_type(eos_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        payloads = _iter_payloads(batches, vocabulary, eos_id)
        if first := next(payloads, None):
            shard = TaskContext.get().partitionId()
            name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
            yield shard, name, id_type, *_write_files(
                uri, name, chain([first], payloads)
            )

    # Sort before tokenising: range partitioning samples its input in an extra pass, which would tokenise it twice.
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned_df = documents.select("doc_id", "text").repartitionByRange(
        shards or shuffle_partitions(spark), *sort_keys
    )
    manifest = map_partitions(
        partitioned_df.sortWithinPartitions(*sort_keys), write_shard, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(files.join(uri, "manifest"))


def _iter_payloads(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[tuple[bytes, int]]:
    id_type = vocabulary.id_type(eos_id)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], tokens.SLICE_BYTES):
            encoded = vocabulary.encode(batch["text"][row_slice], eos_id)
            for row, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                ids = encoded[row].astype(id_type)
                yield _DOCUMENT.pack(
                    doc_id is not None, doc_id or 0
                ) + ids.tobytes(), len(ids)


def _write_files(
    uri: str, name: str, payloads: Iterator[tuple[bytes, int]]
) -> tuple[int, int]:
    filesystem, folder = resolve_filesystem(uri)
    n_records = n_bytes = n_tokens = 0
    with (
        filesystem.open_output_stream(
            f"{folder}/{name}.records", buffer_size=SLICE_BYTES
        ) as records_file,
        filesystem.open_output_stream(
            f"{folder}/{name}.index", buffer_size=SLICE_BYTES
        ) as index_file,
    ):
        for payload, token_count in payloads:
            record = encode_record(payload)
            records_file.write(record)
            index_file.write(_INDEX_ENTRY.pack(n_bytes, len(record), n_tokens))
            n_records, n_bytes, n_tokens = (
                n_records + 1,
                n_bytes + len(record),
                n_tokens + token_count,
            )
    return n_records, n_tokens


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records of a dataset and verify their checksums. Corrupt data raises ``CorruptRecord`` in the task.

    The columns are ``doc_id``, ``start`` (the number of tokens in all preceding records), ``n_tokens``,
    ``ids_crc32`` (over the ids as little-endian u32) and ``ids``. With a ``shuffle_seed``, records are returned in
    a reproducible random order. Only the index is shuffled, and each record is fetched by offset.
    """
    uri = files.qualify_path(spark, folder)
    shards = _read_manifest(spark, uri)
    if shuffle_seed is None:
        return map_partitions(
            shards,
            lambda batches: _read_indexed_records(
                uri, _read_index_entries(uri, batches)
            ),
            _RECORD_SCHEMA,
        )
    index_df = map_partitions(
        shards, lambda batches: _read_index_entries(uri, batches), _INDEX_SCHEMA
    )
    sort_key = xxhash64("start", lit(shuffle_seed))
    shuffled_df = index_df.repartitionByRange(
        shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return map_partitions(
        shuffled_df,
        lambda batches: _read_indexed_records(uri, _iter_tuples(batches)),
        _RECORD_SCHEMA,
    )


def _read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    """Read the manifest, add token offsets and repartition by shard. The global window has only one row per shard."""
    path = files.join(uri, "manifest")
    if not files.exists(spark, files.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"{uri} holds no finished dataset")
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(path)
        .withColumn("start", token_offset)
    )
    return shards.repartitionById(shuffle_partitions(spark), "shard").select(
        "name", "id_type", "n_records", "start"
    )


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _read_index_entries(uri: str, shards: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    filesystem, folder = resolve_filesystem(uri)
    for name, id_type, n_records, shard_start in _iter_tuples(shards):
        with filesystem.open_input_file(f"{folder}/{name}.index") as index_file:
            if index_file.size() != n_records * _INDEX_ENTRY.size:
                raise CorruptRecord(
                    f"{name}.index does not hold the {n_records} entries that the manifest lists"
                )
            while entries := index_file.read(4096 * _INDEX_ENTRY.size):
                for byte_offset, n_bytes, start in _INDEX_ENTRY.iter_unpack(entries):
                    yield name, id_type, byte_offset, n_bytes, shard_start + start


def _read_indexed_records(uri: str, entries: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, folder = resolve_filesystem(uri)
    for name, shard_entries in groupby(entries, itemgetter(0)):
        with filesystem.open_input_file(f"{folder}/{name}.records") as records_file:
            for _, id_type, byte_offset, n_bytes, start in shard_entries:
                payload = decode_record(records_file.read_at(n_bytes, byte_offset))
                has_id, doc_id = _DOCUMENT.unpack_from(payload)
                ids = np.frombuffer(payload, id_type, offset=_DOCUMENT.size).astype(
                    "<i4"
                )
                yield doc_id if has_id else None, start, len(ids), zlib.crc32(ids), ids
