"""Line-level deduplication: remove blocks of lines that also occur in an earlier document.

A line is removed if it is in a large enough block that any earlier document also contains. Such blocks are covered by
short runs of lines (see ``line_runs``). Each document is paired with the earliest document containing each of its runs,
so it has at most two pairs per line however many documents share them. Every pair is aligned by patience diff. The
common blocks are removed from the later document, along with moved or repeated runs that the alignment misses.

Only line hashes are shuffled until the texts are rewritten at the end. The shorter document of a pair is sent to the
longer one's partition, so a very long document in many pairs is not copied and processed again for each pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import Lists
from tillroll.llm.frames import pack_row, join_decisions, deduplicate_by_key
from tillroll.llm.line_runs import iter_line_runs
from tillroll.llm.patience import Lines, find_common_blocks
from tillroll.llm.tasks import prepare_workers, map_partitions
from tillroll.operators.joins import lookup_join
from tillroll.storage.scratch import materialize, temporary_copies

# A document's pairs are split into groups of about this many lines, so that a hot key is spread across tasks.
LINES_PER_GROUP = 20_000
_LINES_PER_PAIR = 100

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class OverlapConfig:
    """Size threshold for removing a duplicate block, in UTF-8 bytes."""

    min_block_bytes: int = 40


def dedup_lines(
    documents: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, zero-based ``removed_lines`` and ``copied_from`` ids.

    Lines are split on ``\\n`` and trimmed before comparison. The document with the smaller id is the earlier one, so
    every occurrence of a line is kept in the first document containing it. A short block is kept unless it is the whole
    text. A block's document frequency has no effect; ``copied_from`` lists only the earliest sources.

    Null and blank texts, and rows with a null ``doc_id``, are unchanged. Among rows with the same id, only those with
    the greatest text are modified. Other columns are ignored.
    """
    deduplicated = _remove_duplicate_lines(documents.select("doc_id", "text"), config)
    return deduplicated.select("row.doc_id", "text", "removed_lines", "copied_from")


def drop_copied_lines(
    documents: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Deduplicate texts as in ``dedup_lines``, keeping all columns and dropping rows whose text becomes blank."""
    deduplicated = _remove_duplicate_lines(documents, config)
    retained = deduplicated.where(
        (size("removed_lines") == 0) | (_trim_whitespace(col("text")) != "")
    )
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_copied_lines(
    documents: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``text_hash``, ``removed_lines`` and ``copied_from`` for each ``doc_id`` with lines to remove."""
    with temporary_copies() as persist_result:
        lines = materialize(
            _hash_lines(deduplicate_by_key(documents, "doc_id", "text")), "lines"
        )
        colocated = _colocate_document_pairs(
            _find_overlapping_pairs(lines, config), lines
        )
        per_document = _align_document_pairs(colocated, config).groupBy(
            "doc_id", "text_hash"
        )
        return persist_result(
            per_document.agg(
                sort_array(array_distinct(flatten(collect_list("lines")))).alias(
                    "removed_lines"
                ),
                sort_array(collect_list("earlier")).alias("copied_from"),
            ),
            "copied-lines",
        )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITE_SPACE))


def _hash_lines(texts: DataFrame) -> DataFrame:
    with_lines = texts.where(col("text").isNotNull()).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        transform(split("text", "\n"), _trim_whitespace).alias("lines"),
    )
    return with_lines.select(
        "doc_id",
        "text_hash",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: octet_length(line)).alias("sizes"),
        aggregate(
            "lines", lit(0), lambda total, line: total + octet_length(line)
        ).alias("total"),
    )


def _extract_line_runs(lines: DataFrame, config: OverlapConfig) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = Lists.from_arrow(batch["hashes"])
            sizes = Lists.from_arrow(batch["sizes"])
            for runs in iter_line_runs(hashes, sizes, config.min_block_bytes):
                columns = runs._asdict()
                doc_ids = batch["doc_id"].take(columns.pop("row"))
                yield pa.record_batch({"doc_id": doc_ids, **columns})

    prepare_workers(lines.sparkSession)
    projected = lines.select(col("doc_id").cast("long"), "hashes", "sizes")
    return projected.mapInArrow(
        extract_runs, "doc_id long, start long, stop long, hash long, is_block boolean"
    )


def _find_overlapping_pairs(lines: DataFrame, config: OverlapConfig) -> DataFrame:
    """Pair each ``doc_id`` with the ``earlier`` documents in which its block-sized runs first occur.

    ``taken`` lists the runs that first occur in ``earlier``, so each run of a document is in at most one list.
    """
    runs = materialize(_extract_line_runs(lines, config), "runs")
    last_block_doc_id = F.max(when(col("is_block"), col("doc_id")))
    doc_id_ranges = runs.groupBy("hash").agg(
        F.min("doc_id").alias("earlier"), last_block_doc_id.alias("last")
    )
    first_occurrences = doc_id_ranges.where(col("earlier") < col("last")).drop("last")
    shared_runs = lookup_join(
        runs.where("is_block"), first_occurrences, ["hash"], "inner"
    )
    pairs = shared_runs.where(col("earlier") < col("doc_id")).groupBy(
        "doc_id", "earlier"
    )
    return pairs.agg(collect_list(array("start", "stop")).alias("taken"))


def _colocate_document_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Partition and sort ``lines`` so that each ``host`` (a pair's longer document) precedes a group of its matches."""
    lengths = lines.select(
        "doc_id", struct(size("hashes").alias("n_lines"), "doc_id").alias("own")
    )
    with_lengths = lookup_join(
        pairs.join(lengths, "doc_id"),
        lengths.toDF("earlier", "other"),
        ["earlier"],
        "inner",
    )
    longer = greatest("own", "other")
    shorter = least("own", "other")
    assignments = with_lengths.select(
        longer["doc_id"].alias("host"), shorter.alias("guest"), "taken"
    )
    assignments = materialize(assignments.select("host", "guest.*", "taken"), "visits")
    n_groups = ceil(F.sum(col("n_lines") + _LINES_PER_PAIR) / LINES_PER_GROUP)
    group_counts = assignments.groupBy("host").agg(n_groups.alias("groups"))

    matches = lookup_join(assignments, group_counts, ["host"], "inner")
    matches = matches.select(
        "doc_id", "host", "taken", pmod(xxhash64("doc_id"), "groups").alias("group")
    )
    group_id = explode(sequence(lit(0), col("groups") - 1))
    hosts = group_counts.select(
        col("host").alias("doc_id"), "host", group_id.alias("group")
    )
    members = lookup_join(
        hosts.unionByName(matches, allowMissingColumns=True), lines, ["doc_id"], "inner"
    )
    is_shorter = col("doc_id") != col("host")
    return members.repartition("host", "group").sortWithinPartitions(
        "host", "group", is_shorter
    )


@dataclass(frozen=True)
class _Document:
    doc_id: int
    text_hash: int
    total: int
    host: int
    taken: list[list[int]] | None
    hashes: Lines
    sizes: list[int]


def _iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
    for batch in batches:
        hashes = Lists.from_arrow(batch["hashes"])
        sizes = Lists.from_arrow(batch["sizes"])
        for row, fields in enumerate(
            batch.select(["doc_id", "text_hash", "total", "host", "taken"]).to_pylist()
        ):
            yield _Document(
                **fields, hashes=Lines(hashes[row].tolist()), sizes=sizes[row].tolist()
            )


def _find_duplicate_blocks(
    later: _Document,
    earlier: _Document,
    shared_runs: list[list[int]],
    config: OverlapConfig,
) -> list[range]:
    min_bytes = min(config.min_block_bytes, later.total)
    aligned = (
        [block.start, block.stop]
        for block in find_common_blocks(later.hashes, earlier.hashes)
    )
    large_blocks = [
        [start, stop]
        for start, stop in aligned
        if sum(later.sizes[start:stop]) >= min_bytes
    ]
    blocks = []
    for start, stop in sorted(large_blocks + shared_runs):
        if blocks and start <= blocks[-1].stop:
            blocks[-1] = range(blocks[-1].start, max(blocks[-1].stop, stop))
        else:
            blocks.append(range(start, stop))
    return blocks


def _align_document_pairs(colocated: DataFrame, config: OverlapConfig) -> DataFrame:
    def find_lines_to_remove(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for document in _iter_documents(batches):
            if document.doc_id == document.host:
                host = document
                continue
            earlier, later = (
                (host, document) if host.doc_id < document.doc_id else (document, host)
            )
            if blocks := _find_duplicate_blocks(later, earlier, document.taken, config):
                yield later.doc_id, later.text_hash, earlier.doc_id, [
                    line for block in blocks for line in block
                ]

    return map_partitions(
        colocated,
        find_lines_to_remove,
        "doc_id long, text_hash long, earlier long, lines array<int>",
    )


def _remove_duplicate_lines(documents: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each ``row`` of ``documents`` with its deduplicated ``text``, ``removed_lines`` and ``copied_from``."""
    rows = join_decisions(
        pack_row(documents, "doc_id"),
        find_copied_lines(documents, config),
        "doc_id",
        "left",
    )
    text, lines = col("row.text"), col("lines")
    # Wrapping the split in explode stops Spark from inlining it below, where it would be re-evaluated for every line.
    split_once = explode(
        array(when(col("text_hash") == xxhash64(text), split(text, "\n")))
    )
    with_lines = rows.withColumn("lines", split_once)
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    is_modified = lines.isNotNull()
    return with_lines.select(
        "row",
        when(
            is_modified,
            array_join(transform(retained_indices, lambda i: lines[i]), "\n"),
        )
        .otherwise(text)
        .alias("text"),
        when(is_modified, col("removed_lines"))
        .otherwise(array())
        .alias("removed_lines"),
        when(is_modified, col("copied_from")).otherwise(array()).alias("copied_from"),
    )
