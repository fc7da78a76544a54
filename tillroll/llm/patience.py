"""Patience diff: align two sequences of lines, anchoring on lines that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from functools import cached_property
from itertools import pairwise

Match = tuple[int, int]


class Lines(tuple):
    """Lines with a cached position index, so that repeated alignments scale with the shorter side's length."""

    @classmethod
    def of(cls, lines: Sequence[Hashable]) -> "Lines":
        return lines if isinstance(lines, cls) else cls(lines)

    @cached_property
    def _positions(self) -> dict[Hashable, list[int]]:
        positions = {}
        for index, line in enumerate(self):
            positions.setdefault(line, []).append(index)
        return positions

    def positions(self, line: Hashable) -> Sequence[int]:
        return self._positions.get(line, ())

    def only_position(self, line: Hashable, bounds: range) -> int | None:
        """Return the position of ``line`` if it occurs exactly once within ``bounds``, otherwise None."""
        positions = self.positions(line)
        first = bisect_left(positions, bounds.start)
        return (
            positions[first]
            if bisect_left(positions, bounds.stop, first) == first + 1
            else None
        )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, ascending on both sides."""
    left, right = Lines.of(left), Lines.of(right)
    matches = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        (i, j), (end_i, end_j) = gaps.pop()
        while i + 1 < end_i and j + 1 < end_j and left[i + 1] == right[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while i + 1 < end_i and j + 1 < end_j and left[end_i - 1] == right[end_j - 1]:
            end_i, end_j = end_i - 1, end_j - 1
            matches.append((end_i, end_j))
        if anchors := _longest_increasing_subsequence(
            _find_unique_matches(left, range(i + 1, end_i), right, range(j + 1, end_j))
        ):
            matches += anchors
            gaps += pairwise([(i, j), *anchors, (end_i, end_j)])
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of ``left`` that align with contiguous ranges of ``right``."""
    blocks, expected = [], None
    for i, j in align(left, right):
        start = blocks.pop().start if (i, j) == expected else i
        blocks.append(range(start, i + 1))
        expected = (i + 1, j + 1)
    return blocks


def _find_unique_matches(
    left: Lines, left_gap: range, right: Lines, right_gap: range
) -> list[Match]:
    shorter, gap = (
        (left, left_gap) if len(left_gap) <= len(right_gap) else (right, right_gap)
    )
    lines = shorter[gap.start : gap.stop]
    candidates = (
        (left.only_position(line, left_gap), right.only_position(line, right_gap))
        for line in lines
    )
    return sorted(match for match in candidates if None not in match)


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence ascending by right index, using patience sorting. Input is sorted by left index."""
    pile_tops, predecessors = [], {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
