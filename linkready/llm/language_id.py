"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding), giving a vector nearly orthogonal to all others.
A text's profile is the sum of its trigram vectors (bundling), and a language's prototype is the sum
of its training profiles. Texts are assigned to the nearest prototype by cosine similarity.

Letter vectors are derived from code points, so any script works, and the model has a fixed size.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.batches import (
    Batches,
    all_characters,
    code_points,
    map_batches,
    release_memory,
    slice_batches,
)
from linkready.llm.text import (
    filter_documents,
    select_exact_columns,
    to_valid_utf8,
    select_texts,
)
from linkready.scaling.workers import add_package_to_worker_path

DIMENSIONS = 2048
MAX_LANGUAGES = 2_000
UNDETERMINED = "und"
# Standard deviation of the cosine between unrelated profiles, and a score threshold well above it.
NOISE, SURE_SCORE = DIMENSIONS**-0.5, 0.1

_LETTER = regex.compile(r"\p{L}")
# Chunk sizes that limit per-task memory without affecting results.
_CHARS_AT_ONCE = 2**18
_TEXTS_AT_ONCE = 128
_TRIGRAMS_PER_BLOCK = 2**17
_TRIGRAMS_AT_ONCE = 128
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The `build_profiles` output for each language's training texts, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> "LanguageProfiles":
        """Train language prototypes on the full `text` of every row with a non-null `lang`.

        Each task emits one partial sum per language. The sums are integers, so the model does not
        depend on partitioning. Duplicate rows count each time, and texts without letters are
        ignored. Each task holds 16 kB per language, so exceeding `max_languages` raises ValueError.
        """

        def check_language_count(n_languages: int) -> None:
            if n_languages > max_languages:
                raise ValueError(
                    f"lang has over {max_languages} values; raise max_languages"
                )

        def sum_profiles_by_language(batches: Batches) -> Batches:
            sums = defaultdict(int)
            for batch in slice_batches(batches, "text"):
                group_ids, languages = pd.factorize(batch["lang"].to_pandas())
                check_language_count(len(sums.keys() | set(languages)))
                profiles = np.column_stack(
                    build_profiles(batch["text"].to_pylist(), group_ids)
                )
                for language, profile in zip(languages, profiles):
                    sums[language] += profile
            for language, profile in sums.items():
                if profile.any():
                    yield pa.record_batch({"lang": [language], "profile": [profile]})

        width = DIMENSIONS + 2
        labeled_docs = (
            select_exact_columns(docs, "text", "lang")
            .where("lang IS NOT NULL")
            .select(to_valid_utf8("text").alias("text"), F.col("lang").cast("string"))
        )
        sums = (
            map_batches(
                labeled_docs, sum_profiles_by_language, ["lang"], "profile array<long>"
            )
            .selectExpr("lang", "posexplode(profile) AS (dimension, value)")
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .orderBy("lang", "dimension")
            .limit((max_languages + 1) * width)
            .toArrow()
        )
        languages = tuple(sums["lang"][::width].to_pylist())
        check_language_count(len(languages))
        profiles = sums["value"].to_numpy().reshape(-1, width)
        return cls(languages, profiles[:, :DIMENSIONS], profiles[:, DIMENSIONS:])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

        The score is the cosine similarity, clipped at 0. Ties resolve to the first language. Null
        texts and texts without letters get `und` with score 0, as do all texts if the model has no
        languages. Duplicate rows and null ids are kept, and other columns are ignored regardless
        of name.
        """
        prediction = self._prediction(docs.sparkSession, F.col("text")).alias(
            "predicted"
        )
        rows = select_texts(docs).select("doc_id", prediction)
        return rows.select("doc_id", "predicted.lang_pred", "predicted.score")

    def keep_recognized(
        self,
        docs: DataFrame,
        confident_score: float = SURE_SCORE,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows identified as a `wanted` language with a sufficient score, with all columns.

        A text of m trigrams can score only about sqrt(m) times as high as a single trigram, so
        short texts and large alphabets score low. A text below `confident_score` is therefore
        dropped only if it falls more than 2 * `NOISE` below half the expected score for its length
        and language.

        `wanted` defaults to all trained languages. If the model has no languages, only texts
        without letters are dropped.
        """
        text = to_valid_utf8("text")
        if self.languages:
            prediction = self._prediction(docs.sparkSession, text)
            is_wanted = prediction["lang_pred"].isin(
                *(self.languages if wanted is None else wanted)
            )
            cutoff = F.least(
                prediction["expected"] / 2 - 2 * NOISE, F.lit(confident_score)
            )
            keep_condition = is_wanted & (prediction["score"] >= cutoff)
        else:
            keep_condition = text.rlike(_LETTER.pattern)
        return filter_documents(docs, lambda rows: rows.where(keep_condition))

    def _prediction(self, spark: SparkSession, text: Column) -> Column:
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        add_package_to_worker_path(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.pandas_udf("lang_pred string, score double, expected double")
        def predict_language(texts: pd.Series) -> pd.DataFrame:
            predictions = pd.concat(
                map(
                    broadcast_model.value._nearest,
                    _iter_chunks(texts.tolist(), _TEXTS_AT_ONCE),
                )
            )
            release_memory()
            return predictions

        return predict_language(text)

    def _nearest(self, texts: Sequence[str]) -> pd.DataFrame:
        profiles, weights = build_profiles(texts, np.arange(len(texts)))
        norms, (unit_prototypes, trigram_scores) = _norms(profiles), self._directions
        cosines = (profiles / norms[:, None] @ unit_prototypes.T).round(9)
        nearest = cosines.argmax(axis=1)
        has_letter = np.array([bool(_LETTER.search(text)) for text in texts], bool)
        return pd.DataFrame(
            {
                "lang_pred": np.where(
                    has_letter, np.take(self.languages, nearest), UNDETERMINED
                ),
                "score": np.where(has_letter, cosines.max(axis=1).clip(0, 1), 0.0),
                "expected": trigram_scores[nearest] * weights[:, 0] / (norms * NOISE),
            }
        )

    @cached_property
    def _directions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit-length prototypes and the mean cosine of one trigram of unseen text.

        The mean excludes each training text's self-similarity from its prototype.
        """
        norms, (weight_sums, squared_weight_sums) = (
            _norms(self.prototypes),
            self.weights.T,
        )
        cross_terms = (norms * NOISE) ** 2 - squared_weight_sums
        return self.prototypes / norms[:, None], cross_terms / (
            weight_sums * norms * NOISE
        )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _iter_chunks(items: Sequence, step: int, overlap: int = 0) -> Iterator[Sequence]:
    return (
        items[start : start + step + overlap]
        for start in range(0, max(len(items) - overlap, 1), step)
    )


def build_profiles(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the profile, and the sums of weights and squared weights, for each group of texts.

    `group_ids` are zero-based. A trigram that occurs n times in a text has weight
    1 + floor(log2(n)), so that one repeated word cannot dominate the profile.
    """
    negative_sums = np.zeros((group_ids.max(initial=-1) + 1, DIMENSIONS), np.int64)
    totals = np.zeros((len(negative_sums), 2), np.int64)
    for trigram_groups, trigrams, weights in _blocks(texts, group_ids):
        rows, unique_groups = pd.factorize(trigram_groups)
        negative_sums[unique_groups] += _sum_negative_weights(rows, trigrams, weights)
        totals[unique_groups] += np.int64(
            [np.bincount(rows, weights**power) for power in (1, 2)]
        ).T
    return totals[:, :1] - 2 * negative_sums, totals


def _blocks(texts: Sequence[str], group_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the group, trigram and weight of each text's distinct trigrams in bounded blocks."""
    block, size = [], 0
    for text, group_id in zip(texts, group_ids):
        trigrams, counts = _count_trigrams(text)
        entries = np.stack(
            np.broadcast_arrays(group_id, trigrams, np.frexp(counts)[1]), axis=1
        )
        for chunk in _iter_chunks(entries, _TRIGRAMS_PER_BLOCK):
            if size + len(chunk) > _TRIGRAMS_PER_BLOCK:
                yield np.concatenate(block).T
                block, size = [], 0
            block.append(chunk)
            size += len(chunk)
    if size:
        yield np.concatenate(block).T


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct packed trigrams and their counts. Runs of non-letters become one space."""

    def count_chunk(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bigrams = symbols[:-2].astype(np.int64) << _CODE_POINT_BITS | symbols[1:-1]
        return np.unique(bigrams << _CODE_POINT_BITS | symbols[2:], return_counts=True)

    symbols = _build_symbol_table()[code_points(f"  {text.lower()} ")]
    keep_mask = (symbols[1:] | symbols[:-1]) > 0
    keep_mask[0] = True
    partial_counts = list(
        map(
            count_chunk, _iter_chunks(symbols[1:][keep_mask], _CHARS_AT_ONCE, overlap=2)
        )
    )
    if len(partial_counts) == 1:
        return partial_counts[0]
    trigrams, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_trigrams = pd.factorize(trigrams)
    return unique_trigrams, np.bincount(codes, counts)


def _sum_negative_weights(
    rows: np.ndarray, trigrams: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each row and dimension, sum the weights of trigrams whose vector component is -1.

    Vectors are bit-packed, with 1 representing -1, so binding is an XOR. Trigrams are unpacked in
    small chunks and multiplied only with the rows that contain a trigram from the chunk.
    """
    codes, unique_trigrams = pd.factorize(trigrams, size_hint=1 << 14)
    shifts = _CODE_POINT_BITS * np.arange(3)[:, None]
    letters, alphabet = pd.factorize(
        (unique_trigrams >> shifts).ravel() % 2**_CODE_POINT_BITS
    )
    vectors = np.frombuffer(b"".join(map(letter_bits, alphabet.tolist())), np.uint8)
    rotated = [
        np.roll(vectors.reshape(len(alphabet), -1), position, axis=1)
        for position in range(3)
    ]

    chunk_ids, columns = np.divmod(codes, _TRIGRAMS_AT_ONCE)
    indices_by_chunk = np.split(
        chunk_ids.astype(np.int16).argsort(kind="stable"),
        np.bincount(chunk_ids).cumsum(),
    )
    negative_sums = np.zeros((rows.max() + 1, DIMENSIONS), np.float32)
    for indices, letter_ids in zip(
        indices_by_chunk, _iter_chunks(letters.reshape(3, -1).T, _TRIGRAMS_AT_ONCE)
    ):
        trigram_vectors = (
            rotated[0][letter_ids[:, 0]]
            ^ rotated[1][letter_ids[:, 1]]
            ^ rotated[2][letter_ids[:, 2]]
        )
        row_mask = np.bincount(rows[indices], minlength=len(negative_sums)) > 0
        flat_indices = (row_mask.cumsum() - 1)[rows[indices]] * len(
            trigram_vectors
        ) + columns[indices]
        weight_matrix = np.bincount(
            flat_indices, weights[indices], row_mask.sum() * len(trigram_vectors)
        ).astype(np.float32)
        bits = np.unpackbits(trigram_vectors, axis=1).astype(np.float32)
        negative_sums[row_mask] += (
            weight_matrix.reshape(-1, len(trigram_vectors)) @ bits
        )
    return negative_sums.astype(np.int64)


@cache
def letter_bits(code_point: int) -> bytes:
    """Return a letter's pseudorandom vector as packed bits. Code point 0 represents a space."""
    return hashlib.shake_128(code_point.to_bytes(4, "big")).digest(DIMENSIONS // 8)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to themselves and the rest to 0."""
    letters = code_points(regex.sub(r"[^\p{L}\p{M}]+", "", all_characters()))
    table = np.zeros(sys.maxunicode + 1, np.int32)
    table[letters] = letters
    return table
