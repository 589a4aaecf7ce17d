"""Count tokens exactly without materializing them, by composing per-chunk state maps.

The tokenizer is compiled into transducers whose transitions carry counts. Texts are split into
fixed-size chunks, and each chunk is independently reduced to a map from its entry state to its exit
state and emitted token count. All entry states converge at the chunk's first context-independent
boundary, so a map is compact: the `head` before that boundary, whose effect depends on the state;
the `count` after it; and the `tail`, which determines the exit state. Maps compose associatively,
and a prefix scan gives the cumulative token count at every chunk. Only the maps are shuffled.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from linkready.llm.batches import (
    Batches,
    all_characters,
    code_points,
    unflatten_bytes,
    map_batches,
    sizes_to_offsets,
    slice_batches,
)
from linkready.llm.text import DOCUMENT_KEY, repeat_rows, select_texts
from linkready.llm.transducers import (
    Class,
    MergeTransducer,
    SplitTransducer,
    prefix_scan,
)

CHUNK_CHARS = 16_384

# Lone surrogates cannot occur in a text, so they are safe to use as sentinels.
_EDGE = "\ud800"
_SPECIAL = "\ud801"
_CHUNK = "\ud802"
_NEGATED_CLASS_PATTERNS = {
    Class.LETTER: r"\P{L}+",
    Class.NUMBER: r"\P{N}+",
    Class.BLANK: r"\S+",
}
_LITERAL_CLASSES = {
    "sdmt": Class.SDMT,
    "rv": Class.RV,
    "e": Class.E,
    "l": Class.L,
    "'": Class.APOSTROPHE,
    " ": Class.SPACE,
    _EDGE: Class.EDGE,
    _SPECIAL: Class.SPECIAL,
    _CHUNK: Class.CHUNK,
}
# `opens` marks the start of a text and resets the scan. `meets` is true if the entry states
# converge; otherwise the whole chunk is stored in `head`.
_STATE_MAP_DTYPE = np.dtype(
    [("opens", "?"), ("meets", "?"), ("head", "O"), ("count", "i8"), ("tail", "O")]
)


@dataclass
class CompiledTokenizer:
    """The character class of every code point, the ordered BPE merges, and the special tokens."""

    classes: np.ndarray
    merges: list[tuple[bytes, bytes]]
    special: re.Pattern

    @classmethod
    def from_file(cls, path: str | Path) -> "CompiledTokenizer":
        """Compile a `tokenizers` JSON file, rejecting anything but plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_bpe(config)
        # Classify characters with the tokenizer library's own regex engine.
        classes = np.full(sys.maxunicode + 1, Class.OTHER, np.uint8)
        for char_class, pattern in _NEGATED_CLASS_PATTERNS.items():
            classes[
                code_points(Replace(Regex(pattern), "").normalize_str(all_characters()))
            ] = char_class
        for characters, char_class in _LITERAL_CLASSES.items():
            classes[code_points(characters)] = char_class

        # The file encodes printable bytes as themselves, and the rest as code points from U+0100.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            tuple(p.translate(byte_decoder).encode("latin-1") for p in pair)
            for pair in pairs
        ]
        special = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        return cls(
            classes,
            merges,
            re.compile("|".join(map(re.escape, special[::-1])) or "(?!)"),
        )

    def chunks(self, text: str, size: int) -> list[bytes]:
        """Split text into one or more `size`-character chunks; a special token is one sentinel."""
        masked = self.special.sub(_SPECIAL, text)
        return [
            _encode_utf8(masked[start : start + size])
            for start in range(0, len(masked) or 1, size)
        ]

    def maps(self, chunks: list[bytes]) -> np.ndarray:
        """Return the state map of each chunk."""
        starts, boundaries, totals = self._run(_CHUNK, chunks)
        first = np.searchsorted(boundaries, starts[:-1])
        last = np.searchsorted(boundaries, starts[1:]) - 1
        return np.array(
            [
                (
                    (
                        False,
                        True,
                        chunk[: boundaries[a] - start],
                        totals[b] - totals[a],
                        chunk[boundaries[b] - start :],
                    )
                    if a <= b
                    else (False, False, chunk, 0, b"")
                )
                for chunk, start, a, b in zip(chunks, starts, first, last)
            ],
            _STATE_MAP_DTYPE,
        )

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compose state maps element-wise, applying `first` and then `second`."""
        result = second.copy()
        is_continuation = ~second["opens"]
        result["opens"][is_continuation] = first["opens"][is_continuation]
        unconverged = is_continuation & ~first["meets"]
        result["head"][unconverged] = (
            first["head"][unconverged] + second["head"][unconverged]
        )

        converged = is_continuation & first["meets"]
        merged = first[converged]
        second = second[converged]
        merged["tail"] += second["head"]
        has_boundary = second["meets"]
        merged["count"][has_boundary] += (
            self._count(merged["tail"][has_boundary]) + second["count"][has_boundary]
        )
        merged["tail"][has_boundary] = second["tail"][has_boundary]
        result[converged] = merged
        return result

    def apply(self, maps: np.ndarray) -> np.ndarray:
        """Count the tokens each map emits from the start state, assuming the text ends after it."""
        return self._count(maps["head"]) + maps["count"] + self._count(maps["tail"])

    def _count(self, texts: np.ndarray) -> np.ndarray:
        starts, boundaries, totals = self._run(_EDGE, [*texts, b"", b""])
        return np.diff(totals[np.searchsorted(boundaries, starts[:-2])])

    def _run(
        self, sentinel: str, parts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the transducers over `parts`, each prefixed with `sentinel`.

        Returns the part offsets, the pre-token boundaries and the token count before each boundary.
        """
        splitter, merger = self._transducers
        data = np.frombuffer(_encode_utf8(sentinel).join([b"", *parts]), np.uint8)
        classes = self.classes[code_points(str(data, "utf-8", "surrogatepass"))]
        char_offsets = splitter.cuts(classes)
        boundaries = np.flatnonzero(data & 0xC0 != 0x80)[char_offsets]
        pre_tokens = unflatten_bytes(
            data, np.r_[boundaries, len(data)]
        ).dictionary_encode()
        counts = merger.count(pre_tokens.dictionary)[pre_tokens.indices.to_numpy()]
        counts[classes[char_offsets] == Class.EDGE] = 0
        counts[classes[char_offsets] == Class.SPECIAL] = 1
        width = len(_encode_utf8(sentinel))
        return (
            sizes_to_offsets([len(part) + width for part in parts]) + width,
            boundaries,
            sizes_to_offsets(counts),
        )

    @cached_property
    def _transducers(self) -> tuple[SplitTransducer, MergeTransducer]:
        return SplitTransducer(), MergeTransducer(self.merges)


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options compiles"
        )


class TokenCounter:
    """Counts tokens as the `tokenizers` library does, treating each special token as one token."""

    def __init__(
        self, spark: SparkSession, path: str | Path, chunk_chars: int = CHUNK_CHARS
    ):
        self._tokenizer = spark.sparkContext.broadcast(
            CompiledTokenizer.from_file(path)
        )
        self._chunk = chunk_chars

    def count(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes` and `n_tokens` per row, including duplicates and null ids.

        Both counts are 0 for a null or empty text. Other columns are ignored.
        """
        return (
            self.running_counts(docs)
            .filter("is_last")
            .select("doc_id", "n_bytes", "n_tokens")
        )

    def running_counts(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row and `chunk_no`, with cumulative `n_tokens` to its end."""

        def scan(batches: Batches) -> Batches:
            tokenizer = self._tokenizer.value
            carry = np.zeros(0, _STATE_MAP_DTYPE)
            for batch in slice_batches(batches, "head"):
                maps = np.zeros(len(batch), _STATE_MAP_DTYPE)
                for name in _STATE_MAP_DTYPE.names:
                    maps[name] = batch[name].to_numpy(zero_copy_only=False)
                prefix_maps = prefix_scan(
                    np.concatenate((carry, maps)), tokenizer.compose
                )
                n_tokens = tokenizer.apply(prefix_maps[len(carry) :])
                carry = prefix_maps[-1:]
                yield batch.drop_columns(_STATE_MAP_DTYPE.names).append_column(
                    "n_tokens", pa.array(n_tokens)
                )

        maps = self._chunk_maps(docs)
        sorted_maps = (
            maps.groupBy(maps.columns)
            .agg(F.count("*").alias("copies"))
            .repartition("doc")
            .sortWithinPartitions("doc.text_hash", "doc.doc_id", "chunk_no")
        )
        scanned = map_batches(
            sorted_maps,
            scan,
            sorted_maps.drop(*_STATE_MAP_DTYPE.names).columns,
            "n_tokens long",
        )
        return repeat_rows(scanned, "copies").selectExpr("doc.doc_id", "* EXCEPT (doc)")

    def _chunk_maps(self, docs: DataFrame) -> DataFrame:
        def split_into_chunks(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                tokenizer = self._tokenizer.value
                chunked_texts = [
                    tokenizer.chunks(text, self._chunk)
                    for text in batch["text"].to_pylist()
                ]
                row_indices, chunk_numbers, is_last, chunks = zip(
                    *(
                        (row_index, chunk_no, chunk_no == len(text_chunks) - 1, chunk)
                        for row_index, text_chunks in enumerate(chunked_texts)
                        for chunk_no, chunk in enumerate(text_chunks)
                    )
                )
                parent_rows = batch.drop_columns("text").take(list(row_indices))
                chunk_columns = {
                    "chunk_no": chunk_numbers,
                    "is_last": is_last,
                    "chunk": chunks,
                }
                yield pa.record_batch(
                    dict(zip(parent_rows.column_names, parent_rows.columns))
                    | chunk_columns
                )

        def reduce_to_maps(batches: Batches) -> Batches:
            for batch in slice_batches(split_into_chunks(batches), "chunk"):
                maps = self._tokenizer.value.maps(batch["chunk"].to_pylist())
                maps["opens"] = batch["chunk_no"].to_numpy() == 0
                batch = batch.drop_columns("chunk")
                for name in _STATE_MAP_DTYPE.names:
                    batch = batch.append_column(name, pa.array(maps[name].tolist()))
                yield batch

        texts = select_texts(docs).selectExpr(
            f"{DOCUMENT_KEY} AS doc", "bigint(octet_length(text)) AS n_bytes", "text"
        )
        schema = (
            "chunk_no long, is_last boolean, "
            "opens boolean, meets boolean, head binary, count long, tail binary"
        )
        return map_batches(texts, reduce_to_maps, ["doc", "n_bytes"], schema)
