"""Detect and collapse periodic runs in text, such as the repetition loops of text generators.

Words are scanned once from left to right, following online square detection (Kosolobov, 2014).
Whenever a block of 2, 4, 8, ... words is complete, a matcher starts looking for it to recur at a
distance of about twice its size. A match makes that distance a candidate period, and each later
word is compared with the word one period earlier. A candidate that has held for a full period is
reported as a tandem repeat (a square), and consecutive tandem repeats are merged into a run.

Blocks overlap by half, so every run of three periods contains a block that is not itself periodic.
Periodic blocks can be skipped, which keeps the cost at O(n log n) for n words. There is no shuffle.
"""

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from linkready.llm.batches import Batches, map_batches, slice_batches
from linkready.llm.text import select_texts

# A block of two strides is searched for until it is this many strides behind the current position.
_SEARCH_WINDOW_STRIDES = 6
_BASE, _MODULUS = 0x1F3D5B79A2C4E681, 2**61 - 1


class Run(NamedTuple):
    """A span of `length` words at offset `start` in which words `period` apart are equal."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class PeriodicRuns:
    """Detector for runs of at least `min_length` words and `min_repeats` times their smallest period.

    Runs are maximal: they cannot be extended in either direction. Words are split on ASCII
    whitespace and compared exactly. Runs with different periods may overlap or be nested.
    """

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be 3 or more")

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `runs` (sorted by start, then period) and `collapsed` per row.

        `collapsed` is the text with each run reduced to its first period, joined by single spaces.
        A null or blank text has no words and collapses to the empty string. Texts are never
        truncated, and memory use is linear in text length. Duplicate rows and null ids are kept,
        other columns are ignored regardless of name, and an empty input returns no rows.
        """
        runs_type = pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))

        def analyze_text(text: bytes) -> tuple[int, list[Run], bytes]:
            words = text.split()
            runs = self.find(words)
            return len(words), runs, b" ".join(_remove_repeats(words, runs))

        def detect_runs(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                texts = batch["text"].cast(pa.large_binary()).to_pylist()
                n_words, runs, collapsed = zip(*map(analyze_text, texts))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": pa.array(n_words, pa.int64()),
                        "runs": pa.array(runs, runs_type),
                        "collapsed": pa.array(collapsed, pa.string()),
                    }
                )

        runs_schema = "runs array<struct<start long, length long, period long>>"
        added_schema = f"n_words long, {runs_schema}, collapsed string"
        return map_batches(select_texts(docs), detect_runs, ["doc_id"], added_schema)

    def find(self, words: Iterable[Hashable]) -> list[Run]:
        """Find the runs in a single text by merging its tandem repeats."""
        # The first two thirds of a run recur, and must contain the smallest block at any alignment.
        max_stride = max((2 * self.min_length // 3 + 1) // 3, 1)
        repeats = TandemRepeatDetector(1 << max_stride.bit_length() - 1).read(words)
        ends = {(start, period): end for start, end, period in repeats}
        runs = {}
        for (start, period), end in sorted(ends.items()):
            if end - start >= max(self.min_length, self.min_repeats * period):
                runs.setdefault((start, end), Run(start, end - start, period))
        return list(runs.values())


def _remove_repeats(words: list[bytes], runs: list[Run]) -> Iterable[bytes]:
    keep_mask = bytearray([True]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return compress(words, keep_mask) if runs else words


@dataclass(slots=True)
class _BlockMatcher:
    """Tracks recurrences of the two-stride block before `end`, doubling its size with distance."""

    end: int
    stride: int
    caught_at: int = 0
    is_periodic: bool = False

    def keep_up(self, position: int) -> bool:
        """Grow the stride to cover `position`, and return whether such a block ends at `end`."""
        while position - self.end >= _SEARCH_WINDOW_STRIDES * self.stride:
            self.stride, self.caught_at, self.is_periodic = 2 * self.stride, 0, False
        return self.end % self.stride == 0 and self.end >= 2 * self.stride


class TandemRepeatDetector:
    """Online tandem repeat detector for a stream of words. The minimum block size is two strides."""

    def __init__(self, stride: int):
        self._stride = stride
        self._words: list[Hashable] = []
        self._prefix_prints = [0]
        # Matchers are keyed by their block's suffix and only checked when that suffix recurs.
        self._catchers: dict[tuple, list[_BlockMatcher]] = {}
        self._start_by_period: dict[int, int] = {}

    def read(self, new_words: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
        """Append words, yielding each detected tandem repeat as soon as a word completes it.

        Yields `(start, end, period)`, where the period has held from `start` to the current `end`.
        """
        words, stride = self._words, self._stride
        matchers = self._catchers
        starts = self._start_by_period
        for end, word in enumerate(new_words, len(words) + 1):
            if starts:
                for period in [period for period in starts if words[-period] != word]:
                    del starts[period]
            words.append(word)
            suffix = tuple(words[-2 * stride :])
            if candidates := matchers.get(suffix):
                candidates[:] = [
                    matcher for matcher in candidates if matcher.keep_up(end)
                ]
                for matcher in reversed(candidates):
                    if not matcher.is_periodic:
                        self._compare(matcher, end)
            if end % stride == 0:
                matchers.setdefault(suffix, []).append(_BlockMatcher(end, stride))
            if starts:
                yield from (
                    (start, end, p)
                    for p, start in starts.items()
                    if end - start >= 2 * p
                )

    def _compare(self, matcher: _BlockMatcher, end: int) -> None:
        """Track a candidate period if the text ends with the matcher's block at a new distance."""
        period = end - matcher.end
        size = 2 * matcher.stride
        if matcher.stride > self._stride:
            if self._fingerprint(end, size) != self._fingerprint(matcher.end, size):
                return
            matcher.is_periodic = end - matcher.caught_at <= matcher.stride // 2
            matcher.caught_at = end
        if any(
            period % p == 0 and end - pos > period
            for p, pos in self._start_by_period.items()
        ):
            return
        start = end - period
        while start and self._words[start - 1] == self._words[start - 1 + period]:
            start -= 1
        self._start_by_period[period] = start

    def _fingerprint(self, end: int, size: int) -> int:
        prefix_hashes = self._prefix_prints
        for word in self._words[len(prefix_hashes) - 1 :]:
            prefix_hashes.append((prefix_hashes[-1] * _BASE + hash(word)) % _MODULUS)
        return (
            prefix_hashes[end] - prefix_hashes[end - size] * _hash_shift_factor(size)
        ) % _MODULUS


@cache
def _hash_shift_factor(size: int) -> int:
    return pow(_BASE, size, _MODULUS)
