"""Detect and redact credentials in text.

Three fixed patterns match well-known credential formats. In addition, every long run of key
characters is scored by a `RandomnessModel`. The scan is a single column expression: it needs no
shuffle, runs no Python on the executors, and takes O(n log n) time in the text length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.llm.randomness import (
    KEY_CHARACTER,
    MAX_TRAINING_DOCS,
    RandomnessModel,
    generate_training_samples,
)
from linkready.llm.text import bind, select_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with fixed patterns and a randomness model.

    The model flags runs of at least `min_length` key characters that score at least `min_score`.
    Runs without a letter are numbers or separator lines, and are not scored.
    """

    model: RandomnessModel
    min_length: int = 20
    min_score: float = 0.5

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS
    ) -> "SecretScanner":
        """Build a scanner trained on `generate_training_samples` from at most `max_docs` texts."""
        return cls(RandomnessModel.train(generate_training_samples(docs, max_docs)))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` for every row, including duplicate and null ids.

        A span has `kind`, `start` and `end`, as zero-based code point offsets with an exclusive
        end. Spans are ordered by start and then kind: assign, access, hex, random. Spans of
        different kinds may overlap. An assignment runs from its keyword to the end of its value.
        A null or empty text has no spans. Other columns are ignored.
        """
        return select_texts(docs).select(
            "doc_id", self._spans(F.col("text"), F.length).alias("spans")
        )

    def redact(self, text: Column, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each group of adjacent or overlapping spans with a placeholder, keeping nulls."""

        def replace_spans(spans: Column) -> Column:
            gaps = bind(text.cast("binary"), lambda data: _extract_gaps(data, spans))
            return F.when(F.size(spans) > 0, F.array_join(gaps, placeholder)).otherwise(
                text
            )

        text = F.make_valid_utf8(text)
        return bind(self._spans(text, F.octet_length), replace_spans)

    def _spans(self, text: Column, length_fn: Callable[[Column], Column]) -> Column:
        def has_min_value_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
                >= MIN_ASSIGNED_LENGTH
            )

        def looks_random(match: Column) -> Column:
            return match.rlike("[A-Za-z]") & (self.model.score(match) >= self.min_score)

        detectors = (
            (ASSIGNMENT_PATTERN, has_min_value_length),
            (ACCESS_KEY_PATTERN, F.isnotnull),
            (HEX_KEY_PATTERN, F.isnotnull),
            (
                f"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{{self.min_length},}}",
                looks_random,
            ),
        )
        detector_spans = (
            _find_match_spans(text, pattern, predicate, length_fn, rank)
            for rank, (pattern, predicate) in enumerate(detectors)
        )
        kinds = F.lit([*PATTERN_KINDS, MODEL_KIND])
        return F.transform(
            F.sort_array(F.concat(*detector_spans)),
            lambda span: F.struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    length_fn: Callable[[Column], Column],
    rank: int,
) -> Column:
    """Locate the matches that satisfy `predicate`, using cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - length_fn(match)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")
        )
        return F.when(predicate(match), span)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, _prefix_scan(strides, operator.add), build_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _extract_gaps(data: Column, spans: Column) -> Column:
    """Return the UTF-8 text around byte-offset spans, with null where two abut or overlap."""
    starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(data))

    def extract_gap(start: Column, end: Column) -> Column:
        is_gap = (start < end) | (start == 0) | (end == F.length(data))
        return F.when(is_gap, F.substr(data, start + 1, end - start).cast("string"))

    return F.zip_with(starts, ends, extract_gap)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    Uses recursive doubling, because appending one element at a time would be quadratic.
    """

    def doubling_step(totals: Column, power: Column) -> Column:
        offset = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            totals,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(x, totals[i - offset])
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")),
            array,
            doubling_step,
        )

    return bind(values, scan)
