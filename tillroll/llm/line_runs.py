"""Hash runs of consecutive lines so that every block shared by two documents can be detected.

From each line, runs are extended forwards and backwards, one non-blank line at a time, until they reach the block
size. A block is covered by the forward run from its first line and the backward runs from the lines after that run.
Runs below the block size are emitted too, because each may be the entire text of a short document.

A line that reaches the block size by itself yields one run, and the runs per line never exceed twice the block size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import Lists, combine_hashes, mix64


class LineRuns(NamedTuple):
    """Line ranges ``[start, stop)`` by ``row``. ``is_block`` marks runs reaching the block size or their row's size."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    is_block: np.ndarray


def iter_line_runs(hashes: Lists, sizes: Lists, block_bytes: int) -> Iterator[LineRuns]:
    """Yield the runs for the given line ``hashes`` and ``sizes``, in batches of at most one run per line."""
    line_hashes = hashes.values.view(np.uint64)
    doc_bytes = sizes.totals(sizes.values)
    nonblank_lines = np.flatnonzero(sizes.values)
    nonblank_offsets = np.searchsorted(nonblank_lines, sizes.offsets)
    for step in (1, -1):
        origin = np.arange(len(sizes.values))
        cursor = (
            np.searchsorted(nonblank_lines, origin)
            if step == 1
            else np.searchsorted(nonblank_lines, origin, "right") - 1
        )
        run_hash = np.full(len(origin), step, np.int64).view(np.uint64)
        run_bytes = np.zeros(len(origin), np.int64)
        while len(origin):
            row = sizes.owners[origin]
            in_row = (nonblank_offsets[row] <= cursor) & (
                cursor < nonblank_offsets[row + 1]
            )
            can_extend = in_row & (run_bytes < max(block_bytes, 1))
            row = row[can_extend]
            origin = origin[can_extend]
            cursor = cursor[can_extend]
            end = nonblank_lines[cursor]
            # Hashing the distance accounts for skipped blank lines, so any number of them takes a single iteration.
            run_hash = mix64(
                combine_hashes(
                    combine_hashes(
                        run_hash[can_extend], abs(end - origin).astype(np.uint64)
                    ),
                    line_hashes[end],
                )
            )
            run_bytes = run_bytes[can_extend] + sizes.values[end]
            cursor += step

            start = np.minimum(origin, end) - sizes.offsets[row]
            stop = np.maximum(origin, end) + 1 - sizes.offsets[row]
            runs = LineRuns(
                row,
                start,
                stop,
                run_hash.view(np.int64),
                run_bytes >= np.minimum(block_bytes, doc_bytes[row]),
            )
            if step == -1:
                last_line_bytes = sizes.values[origin]
                has_forward_run = (last_line_bytes > 0) & (
                    run_bytes - last_line_bytes < max(block_bytes, 1)
                )
                runs = LineRuns(*(column[~has_forward_run] for column in runs))
            if len(runs.row):
                yield runs
