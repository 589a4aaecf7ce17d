import random

import corpus_pipeline
from linkready.llm.byte_bpe import ByteBpe
from linkready.llm.queries import BPE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    sort_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, input_dir, doc_rows, benchmark_rows):
    make_docs_df(spark, doc_rows, DOCS_SCHEMA, CONFLICTING_COLUMNS).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = make_docs_df(
        spark, benchmark_rows, "item_id long, text string", CONFLICTING_COLUMNS
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: generate_prose(rng, 80) for n in range(10, 20)}
    clean_texts |= {20: generate_prose(rng, 20_000), None: generate_prose(rng, 30)}
    benchmark_text = generate_prose(rng, 15)
    filler = generate_prose(rng, 40)
    dropped_texts = [None, "", "123 456", "γειά σου κόσμε"]
    dropped_texts += [
        clean_texts[10],
        clean_texts[11] + " more",
        f"{filler} {benchmark_text}",
    ]
    # Fake credential for testing.
    texts = (
        clean_texts
        | dict(enumerate(dropped_texts, 30))
        | {21: f"password: hunter2hunter2 {filler}"}
    )
    doc_rows = [
        (n, texts[n], "xx" if n in range(10, 15) else None, None, None) for n in texts
    ]
    input_dir = write_tables(
        spark, tmp_path, doc_rows + doc_rows[:3], [(1, benchmark_text)]
    )
    encoded_df = corpus_pipeline.run(spark, input_dir)

    decoded_rows = (
        ByteBpe(spark, resolve_tokenizer_path(BPE_RANKS_FILE))
        .decode(encoded_df)
        .collect()
    )
    assert len(decoded_rows) == len(clean_texts) + 1
    assert {n: text.decode() for n, text in decoded_rows} == clean_texts | {
        21: f"[REDACTED] {filler}"
    }


def test_cli_persists_stage_outputs_and_reuses_them_on_rerun(spark, tmp_path, capsys):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 80)
    benchmark_text = generate_prose(rng, 40)
    texts = [(1, clean_text), (2, None), (3, clean_text), (None, benchmark_text)]
    doc_rows = [(doc_id, text, "xx", None, None) for doc_id, text in texts]
    argv = [
        write_tables(spark, tmp_path, doc_rows, [(1, benchmark_text)]),
        str(tmp_path / "output"),
    ]
    corpus_pipeline.main(argv)
    stdout = capsys.readouterr().out
    assert [line.split()[1] for line in stdout.splitlines()] == [
        "3",
        "2",
        "1",
        "1",
        "1",
    ]
    assert collect_sorted_rows(spark.read.parquet(stdout.split()[-1]), "doc_id") == [
        (1,)
    ]

    corpus_pipeline.main(argv)
    assert capsys.readouterr().out == stdout


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    # Fake credential for testing.
    rows = [
        (1, "é token=abcdefghijkl", "a", "b", 20),
        (2, "same", None, None, None),
        (None,) * 5,
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, make_docs_df(spark, rows, DOCS_SCHEMA), ""
    )
    assert tuple(redacted_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert collect_sorted_rows(redacted_df) == [
        (1, "é [REDACTED]", "a", "b", 12),
        *rows[1:],
    ]


def test_redacts_secret_key_in_non_latin_corpus(spark):
    # Fake key for testing.
    rows = [
        (n, f"это ключ {n} Zq8xW3vJk0PbT7mYc2RfL9hd тут", "ru", None, None)
        for n in range(300)
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, make_docs_df(spark, rows, DOCS_SCHEMA), ""
    )
    assert all(
        text == f"это ключ {n} [REDACTED] тут" for n, text, *_ in redacted_df.collect()
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    texts = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, None),
        (None, "a"),
        (1, None),
    ]
    rows = [(*row, None, None, None) for row in (*texts, (5, "b"), (6, "B"))]
    docs_df = make_docs_df(spark, rows, DOCS_SCHEMA)
    input_dir = write_tables(spark, tmp_path, [], [(1, "b")])

    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, input_dir)
    assert collect_sorted_rows(deduplicated_df) == sort_rows([*rows[:6], rows[7]])
    assert collect_sorted_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, docs_df, input_dir)
    ) == sort_rows(rows[:7])
    encoded_rows = corpus_pipeline.encode_tokens(spark, docs_df, input_dir).collect()
    assert sort_rows(
        (row.doc_id, bool(row.token_ids)) for row in encoded_rows
    ) == sort_rows((doc_id, bool(text)) for doc_id, text, *_ in rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
