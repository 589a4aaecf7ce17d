import random

import numpy as np

from linkready.llm.license_texts import BASE_PHRASES, NOTICES
from linkready.llm.licenses import (
    align,
    find_licenses,
    license_report,
    load_builtin_templates,
)
from tests.llm.support import (
    tokenize_words,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


def reference_search(text):
    words = tokenize_words(text)
    matches = [
        (pos, label)
        for label, phrase in (
            (label, tokenize_words(phrase)) for label, phrase in BASE_PHRASES
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_reference_search(spark):
    rng = random.Random(1)
    fragments = ["CC-", "cc ", "by ", "MIT ", "License.", "license\n", "apache_"]
    fragments += ["GNU general public ", "é"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(200)
    ]
    long_text = generate_prose(rng, 100_000) + " MIT License"
    rows = with_edge_case_rows(["cc by " * 300, long_text, *texts, "mit license"])
    report_rows = license_report(
        make_docs_df(spark, rows), load_builtin_templates(spark)
    ).collect()
    assert sort_rows(row[:6] for row in report_rows) == sort_rows(
        (doc_id, *reference_search(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in report_rows
    )


def test_finds_notices_with_inserted_and_deleted_words(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for label, notice in NOTICES:
        words = tokenize_words(notice)
        edited_words = [*words[:3], "really", *words[3:-3], *words[-2:]]
        expected.append((len(rows), label, 20, 20 + len(words), 1 - 2 / len(words)))
        rows.append(
            (
                len(rows),
                f"{generate_prose(rng, 20)} {' '.join(edited_words)} {generate_prose(rng, 20)}",
            )
        )
        rows.append(
            (len(rows), " ".join(words[len(words) // 2 :] + words[: len(words) // 2]))
        )
    matches_df = find_licenses(
        make_docs_df(spark, rows), load_builtin_templates(spark)
    ).filter("kind = 'notice'")
    assert collect_sorted_rows(
        matches_df, "doc.doc_id", "label", "start", "end", "score"
    ) == sort_rows(expected)


def test_additional_labels_are_merged_with_base_labels(spark):
    rows = enumerate(
        ["Licensed under CC BY-NC 4.0.", "All rights reserved.", "No such thing."]
    )
    report_df = license_report(make_docs_df(spark, rows), load_builtin_templates(spark))
    assert collect_sorted_rows(
        report_df, "doc_id", "base_labels", "labels", "score"
    ) == [
        (0, "cc-by", "cc-by,cc-by-nc", 1.0),
        (1, "", "all-rights-reserved", 1.0),
        (2, "", "", 0.0),
    ]


def test_labels_spdx_tags_later_paragraphs_and_cc_variants(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: MIT OR LGPL-2.1-or-later": "lgpl,mit",
        "CC BY-NC-ND 4.0": "cc-by,cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "Er kommt mit dem Zug.": "",
        'The software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a purpose "
        "and noninfringement.": "mit",
    }
    report_df = license_report(
        make_docs_df(spark, enumerate(cases)), load_builtin_templates(spark)
    )
    assert collect_sorted_rows(report_df, "doc_id", "labels") == list(
        enumerate(cases.values())
    )


def min_edit_distance(template, words):
    row = [0] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != template_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row)


def test_notices_match_full_text_alignment_and_keep_all_ties(spark):
    rng = random.Random(3)
    shared_words = [f"w{n % 17}" for n in range(24)]
    notices = {
        label: [*shared_words[:9], label, *shared_words[9:]] for label in ("one", "two")
    }
    texts, expected = [], []
    for doc_id in range(200):
        words = [
            *shared_words[:9],
            rng.choice(["one", "two", "neither"]),
            *shared_words[9:],
        ]
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                shared_words, k=rng.randrange(2)
            )
        texts.append(
            f"{generate_prose(rng, rng.randrange(9))} {' '.join(words)} {generate_prose(rng, 5)}"
        )
        distances = {
            label: min_edit_distance(notices[label], texts[-1].split())
            for label in notices
        }
        best_distance = min(5, *distances.values())
        expected += [
            (doc_id, label, 1 - n / 25)
            for label, n in distances.items()
            if n == best_distance
        ]

    templates = [("notice", label, " ".join(words)) for label, words in notices.items()]
    templates = make_docs_df(spark, templates, "kind string, label string, text string")
    matches_df = find_licenses(make_docs_df(spark, enumerate(texts)), templates)
    assert collect_sorted_rows(matches_df, "doc.doc_id", "label", "score") == sort_rows(
        expected
    )
    assert 100 < len({row[0] for row in expected}) < min(len(expected), len(texts))


def test_align_counts_edits_and_returns_first_match_on_ties():
    def align_strings(template, text):
        return align(np.array(list(template), object), np.array(list(text), object))

    assert align_strings("abcd", "xxabXcdxx") == (1, 2, 7)
    assert align_strings("abcd", "xacdx") == (1, 1, 4)
    assert align_strings("ab", "xabxab") == (0, 1, 3)
    assert align_strings("ab", "") == (2, 0, 0)


def test_handles_empty_inputs(spark):
    templates_df = load_builtin_templates(spark)
    assert license_report(make_docs_df(spark, []), templates_df).collect() == []
    assert collect_sorted_rows(
        license_report(make_docs_df(spark, [(1, "cc by")]), templates_df.limit(0))
    ) == [(1, 2, 0, None, None, "", "", 0.0)]
