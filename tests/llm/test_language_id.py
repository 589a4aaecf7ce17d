import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from numpy.linalg import norm

from linkready.llm import language_id, queries
from linkready.llm.language_id import LanguageProfiles, build_profiles, letter_bits
from linkready.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    sort_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "one": "tak mir nos lep",
    "two": "kta rmi sno ple",
    "three": "ко ра ми 李 明",
}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_prose(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(9)
    ]
    return make_docs_df(
        spark,
        [*rows, (None, None, "one"), (1, "12", "digits"), (2, "zz", None)],
        DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def profiles(training):
    return LanguageProfiles.train(training)


def profile_by_hand(text):
    def encode_letter(letter, position):
        bits = np.unpackbits(np.frombuffer(letter_bits(ord(letter)), np.uint8)).astype(
            int
        )
        return np.roll(1 - 2 * bits, 8 * position)

    normalized = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    return np.zeros(2048, int) + sum(
        n.bit_length() * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )


def generate_han_text(rng, length):
    return "".join(map(chr, rng.choices(range(0x4E00, 0x5A00), k=length)))


def test_profile_is_log_weighted_sum_of_trigram_vectors_over_whole_text(monkeypatch):
    monkeypatch.setattr(language_id, "_TRIGRAMS_PER_BLOCK", 500)
    rng = random.Random(3)
    texts = [
        "xyz",
        "Abab, É 12 abab\nab-ab!",
        "",
        generate_prose(rng, 90_000),
        generate_han_text(rng, 1300),
    ]
    assert (
        build_profiles(texts, np.arange(5))[0] == list(map(profile_by_hand, texts))
    ).all()


def test_peak_memory_is_bounded_for_large_alphabet():
    texts = [generate_han_text(random.Random(n), 16_000) for n in range(64)]
    build_profiles(["warm"], np.arange(1))
    tracemalloc.start()
    build_profiles(texts, np.arange(64))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * 2**20


def test_report_matches_reference_classifier(spark, tmp_path):
    rng = random.Random(4)
    all_syllables = " ".join(SYLLABLES.values())
    rows = [
        (doc_id, generate_prose(rng, 5, all_syllables), rng.choice([*SYLLABLES, None]))
        for doc_id in range(-9, 70)
    ]
    make_docs_df(spark, rows, DOCS_SCHEMA, CONFLICTING_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in rows
    }
    prototypes = {
        name: sum(
            profile_by_hand(t)
            for doc_id, t, lang in rows
            if lang == name and not held_out[doc_id]
        )
        for name in SYLLABLES
    }
    actual = sorted(queries.document_languages(spark, str(tmp_path)).collect())
    for row, (doc_id, text, _) in zip(actual, rows, strict=True):
        doc_profile = profile_by_hand(text)
        score, name = max(
            (doc_profile @ p / norm(doc_profile) / norm(p), name)
            for name, p in prototypes.items()
        )
        assert row == (doc_id, held_out[doc_id], name, pytest.approx(score))


def test_keeps_short_texts_and_large_alphabets_despite_low_scores(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(600)]
    rows = [
        (0, " ".join(words), "latin"),
        *[(0, generate_han_text(rng, 500), "han") for _ in range(20)],
    ]
    profiles = LanguageProfiles.train(make_docs_df(spark, rows, DOCS_SCHEMA))
    docs_df = make_docs_df(spark, enumerate([*words[:20], generate_han_text(rng, 100)]))
    assert profiles.identify(docs_df).filter("score < 0.1").count() > 15
    assert profiles.keep_recognized(docs_df).count() == 21


def test_training_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(Exception, match="raise max_languages"):
        LanguageProfiles.train(training, max_languages=2)


def test_training_is_independent_of_partitioning(training, profiles):
    assert profiles.languages == ("one", "three", "two")
    assert (
        LanguageProfiles.train(training.coalesce(1)).prototypes == profiles.prototypes
    ).all()


def test_identifies_unseen_and_edge_case_texts(spark, profiles):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_prose(rng, 6, syllables), lang)
        for doc_id in range(20)
        for lang, syllables in SYLLABLES.items()
    ]
    mixed_language_text = f"{generate_prose(rng, 3000, SYLLABLES['one'])} {generate_prose(rng, 150_000, SYLLABLES['two'])}"
    rows += [(None, mixed_language_text, "two"), rows[0]]
    rows += [(1, None, "und"), (2, "", "und"), (3, "1 🙂\u0301", "und")]
    predictions = profiles.identify(
        make_docs_df(spark, [row[:2] for row in rows])
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert all(
        0.2 < score <= 1 if lang != "und" else score == 0
        for _, lang, score in predictions
    )


def test_keeps_only_recognized_and_requested_languages(spark, profiles):
    rows = enumerate(
        ["takmir nos leptak", "ktarmi sno plekta", "γειά σου κόσμε μου", None, "42"]
    )
    docs_df = make_docs_df(spark, rows, clashing=(*CONFLICTING_COLUMNS, "TEXT", "text"))
    assert (
        profiles.keep_recognized(docs_df).collect()
        == docs_df.filter("doc_id < 2").collect()
    )
    assert collect_sorted_rows(
        profiles.keep_recognized(docs_df, wanted=["two"]), "doc_id"
    ) == [(1,)]


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_docs_df(spark, [(1, "same", "b"), (2, "same", "a")], DOCS_SCHEMA)
    assert collect_sorted_rows(LanguageProfiles.train(docs_df).identify(docs_df)) == [
        (1, "a", 1.0),
        (2, "a", 1.0),
    ]


def test_handles_empty_inputs(spark, profiles):
    empty_df = make_docs_df(spark, [], DOCS_SCHEMA)
    assert profiles.identify(empty_df).collect() == []
    empty_profiles = LanguageProfiles.train(empty_df)
    docs_df = make_docs_df(spark, [(1, "a"), (2, "1")], clashing=())
    assert collect_sorted_rows(empty_profiles.identify(docs_df)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(empty_profiles.keep_recognized(docs_df)) == [(1, "a")]


def test_report_is_accurate_on_held_out_documents(spark, sample_folder):
    report_df = queries.document_languages(spark, sample_folder).filter("held_out")
    held_out = report_df.join(
        read_table(spark, sample_folder, "documents"), "doc_id"
    ).collect()
    assert (
        sum(row.lang == row.lang_pred for row in held_out) > 0.98 * len(held_out) > 200
    )
