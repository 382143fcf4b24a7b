"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of a word sequence against one reference block."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import count
from os.path import commonprefix
from typing import NamedTuple


class Factor(NamedTuple):
    """A match of ``length`` words at offset ``start`` in the target and offset ``source`` in the reference."""

    start: int
    source: int
    length: int


class _SuffixIndex:
    """Sorted reference suffixes. A lookup at target position ``p`` searches those starting before ``p + lead``."""

    def __init__(self, reference: str, lead: int):
        self._reference, self._lead = reference, lead
        self._suffixes = sorted(
            reference[start:] for start in range(min(lead, len(reference)))
        )

    def longest_match(self, target: str, start: int) -> Factor:
        """Return the longest match at ``start`` in the target. Must be called in non-decreasing ``start`` order."""
        for source in range(
            len(self._suffixes), min(start + self._lead, len(self._reference))
        ):
            insort(self._suffixes, self._reference[source:])
        query, best = target[start:], Factor(start, 0, 0)
        pos = bisect_left(self._suffixes, query)
        for suffix in self._suffixes[max(pos - 1, 0) : pos + 1]:
            if suffix.startswith(query[: best.length + 1]):
                best = Factor(
                    start,
                    len(self._reference) - len(suffix),
                    len(commonprefix([suffix, query])),
                )
        return best


def find_long_factors(
    target: Sequence, reference: Sequence, min_length: int, lead: int | None = None
) -> Iterator[Factor]:
    """Yield factors of at least ``min_length`` words that together cover every match of that length.

    The parse is greedy: each factor is the longest match starting where the previous one ends. This can split a long
    match into two short factors, so windows that cross a factor's end are checked as well.

    If the target and reference come from the same document, ``lead`` is the target's offset in words from the start
    of the reference. A factor's source must then start before the factor does, and may overlap it.
    """
    word_to_char = dict(zip({*reference, *target}, map(chr, count())))
    target, reference = (
        "".join(map(word_to_char.get, words)) for words in (target, reference)
    )
    index = _SuffixIndex(reference, len(reference) if lead is None else lead)
    start = covered_end = 0
    while start + min_length <= len(target):
        factor = index.longest_match(target, start)
        end = start + max(factor.length, 1)
        boundary_starts = range(
            max(start, end - min_length) + 1, min(end, len(target) - min_length + 1)
        )
        for match in (
            factor,
            *(index.longest_match(target, pos) for pos in boundary_starts),
        ):
            if match.length >= min_length and match.start + match.length > covered_end:
                covered_end = match.start + match.length
                yield match
        start = end
