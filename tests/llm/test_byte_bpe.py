import base64
import random
import struct
from hashlib import sha256

import pytest
import tiktoken

from linkready.llm import queries
from linkready.llm.batches import all_characters
from linkready.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from linkready.sources.tables import read_table, create_small_table
from tests.llm.support import (
    make_docs_df,
    sort_rows,
    generate_prose,
    generate_edge_case_texts,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ranks_path():
    return queries.resolve_tokenizer_path(queries.BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("chunk, overlap, packed", [(9, 9, False), (41, 16, True)])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, ranks_path, library, chunk, overlap, packed
):
    rows = with_edge_case_rows(
        ["a" * 999, "'s" * 200, "'" * 300 + "ll", *generate_edge_case_texts(chunk, 250)]
    )
    codec = ByteBpe(spark, ranks_path, chunk, overlap)
    encoded_df = codec.encode(make_docs_df(spark, rows), packed)
    round_trip_df = codec.decode(
        encoded_df.withColumn("ids", encoded_df.token_ids), "n_tokens", "ids"
    )
    assert collect_sorted_rows(round_trip_df) == sort_rows(
        (
            doc_id,
            len(ids),
            pack_token_ids(ids) if packed else ids,
            (text or "").encode(),
        )
        for doc_id, text in rows
        for ids in [library.encode_ordinary(text or "")]
    )


def test_long_texts_and_unicode_range_match_tiktoken(spark, ranks_path, library):
    characters = all_characters()
    texts = [generate_prose(random.Random(1), 200_000), "'s".join(characters[:0x33000])]
    encoded_df = ByteBpe(spark, ranks_path).encode(
        make_docs_df(spark, enumerate(texts)), packed=True
    )
    for doc_id, _, ids in encoded_df.collect():
        is_equal = ids == pack_token_ids(library.encode_ordinary(texts[doc_id]))
        assert is_equal


def test_decode_returns_raw_bytes_and_preserves_nulls(spark, ranks_path, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    ids_df = create_small_table(
        spark,
        enumerate([[lead_byte_id], None, []]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_rows(ByteBpe(spark, ranks_path).decode(ids_df)) == [
        (0, b"\xc3"),
        (1, None),
        (2, b""),
    ]


def test_empty_input_returns_no_rows(spark, ranks_path):
    codec = ByteBpe(spark, ranks_path)
    assert codec.decode(codec.encode(make_docs_df(spark, []))).collect() == []


def test_report_hashes_match_tiktoken_ids(spark, sample_folder, library):
    assert collect_sorted_rows(
        queries.token_round_trip(spark, sample_folder)
    ) == sort_rows(
        (
            doc.doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )
        for doc in read_table(spark, sample_folder, "documents").collect()
        for ids in [library.encode_ordinary(doc.text)]
    )
