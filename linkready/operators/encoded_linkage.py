"""Privacy-preserving, typo-tolerant record linkage on salted Bloom filter encodings of names.

A code lists the set bit positions in a Bloom filter of the names' bigrams (Schnell, Bachteler and
Reiher, 2009). Similar names share most bigrams and therefore most bits, whichever field each name
was entered in. Keep the salt secret: anyone who knows it can run a dictionary attack on the codes.
"""

import hashlib
import math
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkready.functions.hashing import salted_digest
from linkready.operators.similar_names import BIGRAMS
from linkready.scaling.joins import size_aware_join
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize
from linkready.scaling.workers import add_package_to_worker_path
from linkready.schema import HAS_IDENTITY

CODE_BITS = 1024
MIN_SIMILARITY = 0.8
# LSH misses a pair (no shared band) 1 time in 90 at MIN_SIMILARITY, and 1 in 3,000 at 0.85.
N_BANDS, HASHES_PER_BAND = 32, 5

CODES_PER_TILE = 100_000

_PAIR_BATCH_SIZE = 8192


def encode_names(clean: DataFrame, id_column: str, salt: str) -> DataFrame:
    """Return the id, `birth` digest and name `code` of rows with both names and birth fields."""
    add_package_to_worker_path(clean.sparkSession)
    digests = (
        hashlib.sha256(f"{salt}|{bigram}".encode()).digest() for bigram in BIGRAMS
    )
    bit_positions = (
        np.array([struct.unpack_from(">4H", digest) for digest in digests]) % CODE_BITS
    )

    def encode(names: pa.Array) -> pa.Array:
        return _encode_bigrams(names.to_pylist(), bit_positions)

    return clean.filter(HAS_IDENTITY).select(
        id_column,
        salted_digest(F.concat_ws("|", "month", "year"), salt).alias("birth"),
        F.arrow_udf(encode, "array<smallint>")(
            F.concat_ws(" ", "given", "family")
        ).alias("code"),
    )


def _encode_bigrams(names: list[str], bit_positions: np.ndarray) -> pa.Array:
    """Return the sorted, distinct bit positions for the bigrams of each space-padded clean name."""
    letters = np.frombuffer(" ".join(["", *names, ""]).encode(), "u1").astype(int) % 32
    bigram_ids = letters[:-1] * math.isqrt(len(BIGRAMS)) + letters[1:]
    rows = np.repeat(np.arange(len(names)), [len(name) + 1 for name in names])
    is_set = np.zeros((len(names), CODE_BITS), bool)
    is_set[rows[:, None], bit_positions[bigram_ids]] = True
    set_bits = np.flatnonzero(is_set)
    offsets = np.searchsorted(set_bits, np.arange(len(names) + 1) * CODE_BITS)
    return pa.ListArray.from_arrays(offsets, (set_bits % CODE_BITS).astype("i2"))


def link_codes(
    records: DataFrame, registry: DataFrame, codes_per_tile: int = CODES_PER_TILE
) -> DataFrame:
    """Link each record to the most similar registry row with the same `birth`.

    The Dice `similarity` must be at least `MIN_SIMILARITY`, and ties go to the lowest id. Codes are
    shuffled by `birth` and compared within each task to those sharing a MinHash band, so neither
    bands nor candidate pairs are written to disk. A skewed `birth` key is split into tiles on both
    sides, and each tile is compared with every tile on the other side.
    """
    spark = records.sparkSession
    add_package_to_worker_path(spark)
    births = records.selectExpr("birth", "true AS ours").union(
        registry.selectExpr("birth", "false")
    )
    tile_counts = births.groupBy("birth").agg(
        F.expr(f"ceil(count_if(ours) / {codes_per_tile}) AS n_record_tiles"),
        F.expr(f"ceil(count_if(NOT ours) / {codes_per_tile}) AS n_registry_tiles"),
    )
    tile_counts = materialize(
        tile_counts.filter("least(n_record_tiles, n_registry_tiles) > 0"), "tilings"
    )

    def group_by_tile(codes: DataFrame, side: str, other_side: str) -> GroupedData:
        tile_keys = ("birth", "record_tile", "registry_tile")
        tiled = size_aware_join(codes, tile_counts, ["birth"], "inner").selectExpr(
            "birth AS birth",
            "code",
            f"{side}_id",
            "monotonically_increasing_id() AS row",
            f"pmod(xxhash64({side}_id), n_{side}_tiles) AS {side}_tile",
            f"sequence(0, n_{other_side}_tiles - 1) AS partners",
        )
        replicated = tiled.selectExpr(
            "* EXCEPT (partners)", f"explode(partners) AS {other_side}_tile"
        )
        return replicated.repartition(get_task_count(spark), *tile_keys).groupBy(
            *tile_keys
        )

    id_fields = [records.schema["record_id"], registry.schema["registry_id"]]
    schema = (
        StructType(id_fields)
        .add("row", "long")
        .add("similarity", "double")
        .toNullable()
    )
    return (
        group_by_tile(records, "record", "registry")
        .cogroup(group_by_tile(registry, "registry", "record"))
        .applyInArrow(_link_tile, schema)
        .groupBy("row", "record_id")
        .agg(F.expr("min(struct(-similarity, registry_id, similarity)) AS best"))
        .select("record_id", "best.registry_id", "best.similarity")
    )


def _link_tile(records: pa.Table, registry: pa.Table) -> pa.Table:
    """Return the best match for each record in a tile.

    Codes are deduplicated before the search, and exact matches skip it entirely.
    """
    registry = registry.sort_by("registry_id")
    n_registry = len(registry)
    codes = pa.concat_arrays([*registry["code"].chunks, *records["code"].chunks])
    bits = _pack_bits(codes)
    code_bytes = bits.view(f"V{CODE_BITS // 8}").ravel()
    _, first_idx, inverse_idx = np.unique(
        code_bytes, return_index=True, return_inverse=True
    )
    registry_idx = first_idx[first_idx < n_registry]
    record_idx = first_idx[first_idx >= n_registry]

    sizes = codes.value_lengths().to_numpy()
    nearest = np.arange(len(codes))
    best_scores = (nearest < n_registry).astype(float)
    for left, right in _iter_candidate_pairs(
        _compute_band_keys(codes.take(record_idx)),
        _compute_band_keys(codes.take(registry_idx)),
    ):
        a, b = record_idx[left], registry_idx[right]
        dice = 2 * np.bitwise_count(bits[a] & bits[b]).sum(1) / (sizes[a] + sizes[b])
        is_similar = dice >= MIN_SIMILARITY
        a = a[is_similar]
        b = b[is_similar]
        dice = dice[is_similar]
        nearest[a[dice > best_scores[a]]] = n_registry
        np.maximum.at(best_scores, a, dice)
        np.minimum.at(nearest, a, np.where(dice == best_scores[a], b, n_registry))

    canonical_idx = first_idx[inverse_idx[n_registry:]]
    linked = np.flatnonzero(best_scores[canonical_idx])
    return pa.table(
        {
            "record_id": records["record_id"].take(linked),
            "registry_id": registry["registry_id"].take(nearest[canonical_idx[linked]]),
            "row": records["row"].take(linked),
            "similarity": best_scores[canonical_idx[linked]],
        }
    )


def _pack_bits(codes: pa.Array) -> np.ndarray:
    """Pack each code into a row of 64-bit words."""
    positions = codes.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(codes), dtype="i4"), codes.value_lengths().to_numpy()
    )
    packed = np.zeros((len(codes), CODE_BITS // 8), "u1")
    np.bitwise_or.at(packed, (rows, positions // 8), (1 << positions % 8).astype("u1"))
    return packed.view("u8")


def _iter_candidate_pairs(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of left and right row indices that share a key in some band."""
    for probes, keys in zip(left_keys.T, right_keys.T):
        order = keys.argsort()
        starts, ends = (
            np.searchsorted(keys[order], probes, side) for side in ("left", "right")
        )
        matched = np.flatnonzero(ends > starts)
        batch_ids = np.cumsum((ends - starts)[matched]) // _PAIR_BATCH_SIZE
        for rows in np.split(matched, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = ends[rows] - starts[rows]
            match_idx = np.arange(counts.sum()) + np.repeat(
                ends[rows] - np.cumsum(counts), counts
            )
            yield np.repeat(rows, counts), order[match_idx]


@cache
def _ranks() -> np.ndarray:
    hashes = hashlib.shake_128(b"bands").digest(
        4 * CODE_BITS * N_BANDS * HASHES_PER_BAND
    )
    return (
        np.frombuffer(hashes, "<u4")
        .reshape(CODE_BITS, -1)
        .argsort(0, "stable")
        .astype("i2")
    )


def _compute_band_keys(codes: pa.Array) -> np.ndarray:
    """Compute MinHash signatures using fixed permutations and pack each band into one integer."""
    ranks = _ranks()
    positions = codes.flatten().to_numpy()
    sizes = codes.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    minhashes = ranks[positions[starts]]
    for offset in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > offset)
        minhashes[active] = np.minimum(
            minhashes[active], ranks[positions[starts[active] + offset]]
        )
    keys = minhashes.reshape(-1, HASHES_PER_BAND) @ CODE_BITS ** np.arange(
        HASHES_PER_BAND
    )
    return keys.reshape(-1, N_BANDS)
