"""Word shingle sets and the global token orders used for prefix filtering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.llm.batches import Batches, map_batches, sizes_to_offsets, slice_batches

SKETCH_CELLS = 1 << 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit tokens.

    Words are split on ASCII whitespace, and A-Z are lower-cased. A text with fewer words has one
    shingle, and one without words has none. A token's low 58 bits are a hash, and its high six bits
    decrease with shingle length. Long words are rare, so small tokens are seldom shared by chance.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    lengths = pc.binary_length(split.flatten()).to_numpy()
    is_word = lengths > 0
    words = split.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    text_indices = pc.list_parent_indices(split).to_numpy()[is_word]
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)

    # Pad each text's words with zeros so that no shingle crosses into the next text.
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = sizes_to_offsets(n_words + width)
    positions = np.arange(len(text_indices)) + text_indices * width
    word_hashes, word_lengths = np.zeros((2, starts[-1] + width), np.uint64)
    word_hashes[positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    )[words.indices.to_numpy()]
    word_lengths[positions] = lengths[is_word]

    hashes, sizes = np.zeros((2, starts[-1]), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset - width]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        sizes += word_lengths[offset : offset - width]
    tokens = (63 - np.minimum(sizes, 63)) << 58 | hashes >> 6
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _deduplicate_sorted(tokens[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def _deduplicate_sorted(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate((tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]))


def count_shared_tokens(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the tokens shared by each left and right set by multiplying incidence matrices."""
    shared = np.intersect1d(
        *(_deduplicate_sorted(np.concatenate(side)) for side in (left, right)),
        assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        columns = shared[start : start + _COLUMN_BATCH_SIZE]
        counts += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(
    sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    rows = [
        tokens.take(tokens.searchsorted(columns), mode="clip") == columns
        for tokens in sets
    ]
    return np.array(rows, np.float32)


@dataclass(frozen=True)
class TokenOrders:
    """Total orders over all tokens. Any orders give exact results; these reduce candidate pairs.

    Every order puts frequent tokens last, using `levels`, a hashed sketch of how often they repeat
    in the corpus. Order 0 breaks ties by token value. The others each start with a different
    residue class of tokens, so a token shared by chance cannot be in the prefixes of all orders.
    """

    levels: np.ndarray
    n_orders: int
    threshold: Fraction

    @classmethod
    def of_corpus(
        cls, texts: DataFrame, width: int, n_orders: int, threshold: Fraction
    ) -> "TokenOrders":
        """Build the orders by summing per-batch token repeats into `SKETCH_CELLS` counters."""

        def count_repeats(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                tokens = np.sort(
                    np.concatenate(build_shingle_sets(batch["text"], width))
                )
                repeats = tokens[1:][tokens[1:] == tokens[:-1]]
                cells, counts = np.unique(repeats % SKETCH_CELLS, return_counts=True)
                yield pa.record_batch({"cell": cells.astype(np.int32), "n": counts})

        cell_levels = (
            map_batches(texts.select("text"), count_repeats, [], "cell int, n long")
            .groupBy("cell")
            .agg(F.expr("tinyint(least(1 + floor(log(4, sum(n))), 15)) AS level"))
            .toArrow()
        )
        levels = np.zeros(SKETCH_CELLS, np.uint8)
        levels[cell_levels["cell"].to_numpy()] = cell_levels["level"].to_numpy()
        # In a large corpus every cell has some repeats, so only levels above the median matter.
        return cls(np.maximum(levels, np.uint8(np.median(levels))), n_orders, threshold)

    @cached_property
    def spare(self) -> Fraction:
        """The extra prefix length beyond the required minimum, as a fraction of the set size.

        Each extra token on both sides raises the required prefix overlap of similar sets by one.
        This prunes pairs of long texts that only share a passage.
        """
        return (1 - self.threshold) / 8

    def prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Return a set's lowest token ranks: enough to overlap every similar set, plus `spare`."""
        ranks = self.levels[tokens % SKETCH_CELLS].astype(np.uint64) << 59 | tokens >> 6
        if order:
            ranks[tokens % (self.n_orders - 1) != order - 1] |= 1 << 58
        min_length = len(tokens) - math.ceil(self.threshold * len(tokens)) + 1
        return np.sort(ranks)[: min_length + int(self.spare * len(tokens))].view(
            np.int64
        )
