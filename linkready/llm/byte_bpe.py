"""Byte-level BPE encoding in overlapping chunks, and decoding.

Merges never cross a pre-token boundary, so a text can be split at those boundaries and encoded in
parts. A long text is distributed across tasks as overlapping chunks, each pre-tokenized
independently. A chunk's first boundaries may be wrong, but once it shares a boundary with the
previous chunk, the two agree from there on. That shared boundary is their `seam`. Chunks with no
seam, because one pre-token spans their overlap, are concatenated. The pre-tokens between seams are
then encoded in parallel and reassembled in order. A single-chunk text has no seam and is not
shuffled.
"""

import base64
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkready.llm.batches import (
    Batches,
    all_characters,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
    slice_batches,
)
from linkready.llm.text import (
    DOCUMENT_KEY,
    select_exact_columns,
    repeat_rows,
    select_texts,
)

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters of surrounding context the pattern needs to decide whether a position is a boundary.
CONTEXT_CHARS = 4
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_OVERLAP_TYPE = pa.struct(
    {"boundaries": pa.map_(pa.int32(), pa.int32()), "middle": pa.int32()}
)
# Pre-tokens are serialized as UTF-8, each prefixed with this byte, which never occurs in UTF-8.
_BOUNDARY_MARKER = b"\xff"


def pre_tokens(text: str) -> list[str]:
    """Split the text into pre-tokens: matches of the split pattern that cover the whole text."""
    if text.isascii() or _build_ascii_substitutes().keys().isdisjoint(text):
        return _PRE_TOKEN.findall(text)
    lengths = list(
        map(
            len,
            _PRE_TOKEN.findall(
                text.translate(str.maketrans(_build_ascii_substitutes()))
            ),
        )
    )
    return [text[start:end] for start, end in pairwise(sizes_to_offsets(lengths))]


@cache
def _build_ascii_substitutes() -> dict[str, str]:
    """Map characters that tiktoken's Unicode version classifies differently to ASCII substitutes."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    characters, substitutes = all_characters(), {}
    for pattern, ascii_char in ((r"\p{L}", "x"), (r"\p{N}", "0")):
        probe = _build_encoding(pattern, byte_ranks)
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(characters)))
        regex_chars = set(regex.findall(pattern, characters))
        substitutes |= dict.fromkeys(regex_chars - tiktoken_chars, "!") | dict.fromkeys(
            tiktoken_chars - regex_chars, ascii_char
        )
    return substitutes


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass
class Vocabulary:
    """A mapping from token bytes to rank. A rank is both the token's id and its merge priority."""

    ranks: dict[bytes, int]

    def encode(self, texts: Iterable[list[str] | list[bytes]]) -> pa.ListArray:
        """Return the token ids of pre-tokenized texts, encoding each distinct pre-token once."""
        pieces = pa.array(texts, pa.list_(pa.string()))
        dict_array = pieces.values.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            map(self._merger.encode_ordinary, distinct), _TOKEN_IDS_TYPE
        ).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, which may not be valid UTF-8."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._spellings):
            raise ValueError("a token id is null or outside the vocabulary")
        data, token_offsets = flatten_bytes(self._spellings.take(ids))
        return unflatten_bytes(data, token_offsets[offsets])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """An encoding that applies BPE merges to one pre-token without splitting it further."""
        return _build_encoding("(?s).+", self.ranks)

    @cached_property
    def _spellings(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary()
        )


class ByteBpe:
    """An encoder and decoder for a ranks file in tiktoken's format, without special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | Path,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        if not 2 * CONTEXT_CHARS < overlap_chars <= chunk_chars:
            raise ValueError(
                f"the overlap must exceed {2 * CONTEXT_CHARS} and fit in a chunk"
            )
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))
        self._chunk = chunk_chars
        self._overlap = overlap_chars

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `token_ids` per row, including duplicates and null ids.

        `token_ids` is an integer array or, with `packed`, a single binary value of little-endian
        unsigned 32-bit integers, the format that training jobs memory-map. A null or empty text
        has no tokens. Other columns are ignored.
        """
        texts = select_texts(docs)
        is_long = F.length("text") > self._chunk + self._overlap
        parts = self._stitch(self._pretokenize(texts.filter(is_long)))
        parts = self._encode_parts(
            parts, lambda delimited: delimited.split(_BOUNDARY_MARKER)[1:], packed
        )
        concat_sql = (
            "listagg(token_ids) WITHIN GROUP (ORDER BY part_no)"
            if packed
            else "flatten(sort_array(collect_list(struct(part_no, token_ids))).token_ids)"
        )
        reassembled = parts.groupBy("doc", "copies").agg(
            F.expr(f"{concat_sql} AS token_ids")
        )
        encoded = self._encode_parts(texts.filter(~is_long), pre_tokens, packed).union(
            repeat_rows(reassembled, "copies").select("doc.doc_id", "token_ids")
        )
        n_tokens_sql = (
            "length(token_ids) div 4" if packed else "bigint(size(token_ids))"
        )
        return encoded.selectExpr("doc_id", f"{n_tokens_sql} AS n_tokens", "token_ids")

    def decode(self, encoded: DataFrame, *keep_cols: str) -> DataFrame:
        """Decode array or packed `token_ids` to bytes. Return `doc_id`, `keep_cols` and `decoded`.

        A null `token_ids` value decodes to null. An id outside the vocabulary raises an error.
        """

        def decode_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "token_ids"):
                column = batch["token_ids"]
                if pa.types.is_list(column.type):
                    ids = column.flatten().fill_null(-1).to_numpy()
                    offsets = sizes_to_offsets(
                        column.value_lengths().fill_null(0).to_numpy()
                    )
                else:
                    data, offsets = flatten_bytes(column)
                    ids, offsets = data.view("<u4"), offsets // 4
                decoded = self._vocabulary.value.decode(ids, offsets)
                decoded = pc.if_else(column.is_valid(), decoded, None)
                yield batch.drop_columns("token_ids").append_column("decoded", decoded)

        projected = select_exact_columns(encoded, "doc_id", *keep_cols, "token_ids")
        return map_batches(
            projected, decode_batches, ["doc_id", *keep_cols], "decoded binary"
        )

    def _pretokenize(self, texts: DataFrame) -> DataFrame:
        """Return chunks as delimited `text`, with their overlap boundaries in `head` and `tail`."""
        step, overlap = self._chunk, self._overlap

        def chunk_texts(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                chunks = [
                    [
                        text[pos : pos + step + overlap]
                        for pos in range(0, len(text) - overlap, step)
                    ]
                    for text in batch["text"].to_pylist()
                ]
                yield pa.record_batch({"doc": batch["doc"], "chunks": chunks})

        def pretokenize_chunks(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                chunks = (
                    _split_chunk(text, step, overlap)
                    for text in batch["text"].to_pylist()
                )
                delimited, heads, tails = zip(*chunks)
                yield (
                    batch.drop_columns("text")
                    .append_column("text", pa.array(delimited))
                    .append_column("head", pa.array(heads, _OVERLAP_TYPE))
                    .append_column("tail", pa.array(tails, _OVERLAP_TYPE))
                )

        keyed = texts.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
        chunks = (
            map_batches(keyed, chunk_texts, ["doc"], "chunks array<string>")
            .selectExpr("doc", "posexplode(chunks) AS (chunk_no, text)")
            .groupBy("doc", "chunk_no", "text")
            .agg(F.count("*").alias("copies"))
        )
        overlap_ddl = "struct<boundaries: map<int, int>, middle: int>"
        added_ddl = f"text binary, head {overlap_ddl}, tail {overlap_ddl}"
        return map_batches(
            chunks, pretokenize_chunks, ["doc", "chunk_no", "copies"], added_ddl
        )

    def _stitch(self, chunks: DataFrame) -> DataFrame:
        """Return the `text` between seams. A window partition is one document, originally one row."""
        window = Window.partitionBy("doc").orderBy("chunk_no")
        prev_boundaries = F.lag(F.map_keys("tail.boundaries")).over(window)
        seam = F.array_min(
            F.array_intersect(prev_boundaries, F.map_keys("head.boundaries"))
        )
        start = "IF(chunk_no = 0, 0, coalesce(head.boundaries[seam], head.middle))"
        end = "IF(next IS NULL, length(text), coalesce(tail.boundaries[next.seam], tail.middle))"
        return (
            chunks.withColumn("seam", seam)
            .withColumn("next", F.lead(F.struct("seam")).over(window))
            .withColumn("part_no", F.count("seam").over(window))
            .withColumn("text", F.expr(f"substr(text, {start} + 1, {end} - {start})"))
            .groupBy("doc", "copies", "part_no")
            .agg(F.expr("listagg(text) WITHIN GROUP (ORDER BY chunk_no) AS text"))
            .repartition("doc", "part_no")
        )

    def _encode_parts(
        self, parts: DataFrame, split_func: Callable, packed: bool
    ) -> DataFrame:
        def encode_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                ids = self._vocabulary.value.encode(
                    map(split_func, batch["text"].to_pylist())
                )
                if packed:
                    ids = unflatten_bytes(
                        ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
                    )
                yield batch.drop_columns("text").append_column("token_ids", ids)

        added_ddl = "token_ids binary" if packed else "token_ids array<int>"
        return map_batches(parts, encode_batches, parts.drop("text").columns, added_ddl)


def _split_chunk(text: str, step: int, overlap: int) -> tuple[bytes, tuple, tuple]:
    """Return delimited pre-tokens and the byte offsets of each overlap's boundaries and midpoint.

    Boundaries are keyed by their position in the overlap. Those too close to either end to be
    reliable are omitted.
    """
    pieces = pre_tokens(text)
    starts = sizes_to_offsets(list(map(len, pieces)))

    def to_byte_offset(pos: int) -> int:
        return len(text[:pos].encode()) + starts.searchsorted(pos)

    def index_overlap(start: int) -> tuple[dict[int, int], int]:
        positions = starts - start
        reliable = positions[
            (CONTEXT_CHARS <= positions) & (positions <= overlap - CONTEXT_CHARS)
        ]
        return {pos: to_byte_offset(start + pos) for pos in reliable}, to_byte_offset(
            start + overlap // 2
        )

    return (
        _BOUNDARY_MARKER + _BOUNDARY_MARKER.join(map(str.encode, pieces)),
        index_overlap(0),
        index_overlap(step),
    )
