import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkready.llm import queries, transducers
from linkready.llm.batches import all_characters
from linkready.llm.token_counts import CompiledTokenizer, TokenCounter
from linkready.sources.tables import read_table
from tests.llm.support import (
    make_docs_df,
    sort_rows,
    generate_prose,
    generate_edge_case_texts,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_preserves_order(length):
    letters = np.array(list("abcdefghij"[:length]), object)
    assert list(transducers.prefix_scan(letters, np.add)) == list(
        itertools.accumulate(letters)
    )


@pytest.mark.parametrize("chunk", [1, 7, 16_384])
def test_counts_match_reference_tokenizer_for_any_chunk_size(
    spark, configure, path, count, chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "999"})
    rows = with_edge_case_rows(generate_edge_case_texts(chunk, 120))
    assert collect_sorted_rows(
        TokenCounter(spark, path, chunk).count(make_docs_df(spark, rows))
    ) == sort_rows(
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    )


def test_running_counts_for_very_long_text(spark, path, count):
    text = generate_prose(random.Random(1), 30_000) + "z" * 150_000 + " end"
    running_counts_df = TokenCounter(spark, path, 100_000).running_counts(
        make_docs_df(spark, [(1, text)])
    )
    assert collect_sorted_rows(running_counts_df, "chunk_no", "n_tokens") == [
        (n, count(text[: (n + 1) * 100_000])) for n in range(4)
    ]


def test_counts_are_correct_for_all_scripts_across_transition_table_resets(
    path, count, monkeypatch
):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 100)
    compiled = CompiledTokenizer.from_file(path)
    for text in [
        "'s".join(all_characters()[:0x33000:5]),
        *generate_edge_case_texts(3, 20),
    ]:
        assert compiled.apply(compiled.maps(compiled.chunks(text, len(text)))) == [
            count(text)
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CompiledTokenizer.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, path):
    assert TokenCounter(spark, path).count(make_docs_df(spark, [])).collect() == []


def test_report_flags_texts_over_token_limit(spark, sample_folder, count):
    assert collect_sorted_rows(queries.token_counts(spark, sample_folder)) == sort_rows(
        (doc.doc_id, len(doc.text.encode()), n_tokens, n_tokens > 512)
        for doc in read_table(spark, sample_folder, "documents").collect()
        for n_tokens in [count(doc.text)]
    )
