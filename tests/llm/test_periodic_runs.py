import itertools
import random
import re
from hashlib import sha256

import pytest

from linkready.llm.periodic_runs import PeriodicRuns, TandemRepeatDetector
from linkready.llm.queries import periodic_run_report
from tests.llm.support import (
    WHITESPACE_TOKEN_PATTERN,
    reference_collapse_runs,
    make_docs_df,
    sort_rows,
    generate_prose,
    reference_find_runs,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generate_nested_repeats(rng, depth):
    """Generate nested repeats from a tiny vocabulary, some of them interrupted by noise words."""
    if not depth:
        return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 4))
    words = []
    for _ in range(rng.randint(1, 2)):
        repeat_unit = generate_nested_repeats(rng, depth - 1)
        words += (repeat_unit * 40)[
            : rng.randint(1, min(len(repeat_unit) * rng.choice([4, 4, 40]), 250))
        ]
        words += rng.choices("abx", k=rng.randrange(3))
    return words


@pytest.mark.parametrize("limits", [(24, 3), (3, 3), (7, 3), (17, 4), (35, 3)])
def test_runs_match_brute_force_reference(limits):
    rng = random.Random(limits[0])
    texts = [generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(150)]
    fibonacci, thue_morse = ["a"], [n.bit_count() % 2 for n in range(256)]
    for _ in range(12):
        fibonacci = [new for old in fibonacci for new in ("ab" if old == "a" else "a")]
    for words in (*texts, fibonacci, thue_morse * 3):
        assert PeriodicRuns(*limits).find(words) == reference_find_runs(words, *limits)


def test_detects_minimum_length_run_across_periods_and_offsets():
    for period, offset in itertools.product(
        [*range(1, 52), 95, 96, 97], range(0, 33, 3)
    ):
        length = max(24, 3 * period)
        prefix = list(range(-offset, 0))
        for repeat_unit in (
            list(range(period)),
            [0] * (period - 1) + [1],
            [1] + [0] * (period - 1),
        ):
            words = prefix + (repeat_unit * 24)[:length]
            assert (offset, length, period) in PeriodicRuns().find(words)
            assert period not in [run.period for run in PeriodicRuns().find(words[:-1])]


def test_tandem_repeat_is_reported_before_stream_ends():
    detector = TandemRepeatDetector(stride=4)
    assert list(detector.read(range(100, 150))) == []
    assert next(detector.read(itertools.cycle(range(40)))) in {
        (50, n, 40) for n in range(130, 171)
    }


def test_long_nested_repeats_trigger_few_comparisons():
    words = (["a"] * 3000 + ["b"]) * 3
    assert sum(1 for _ in TandemRepeatDetector(stride=4).read(words)) < 2 * len(words)
    assert PeriodicRuns().find(words)[:2] == [(0, 3000, 1), (0, 9003, 3001)]


def test_collapsed_documents_match_reference(spark):
    rng = random.Random(1)
    texts = [
        rng.choice([" ", "\r\n", "\v\f\t"]).join(generate_nested_repeats(rng, 3))
        for _ in range(30)
    ]
    rows = with_edge_case_rows([*texts, "é\xa0é 🙂\x1c🙂 " * 20, "A a " * 11])
    expected = [
        (doc_id, len(words), runs, reference_collapse_runs(words, runs))
        for doc_id, text in rows
        for words in [re.findall(WHITESPACE_TOKEN_PATTERN, text or "")]
        for runs in [reference_find_runs(words)]
    ]
    long_text = generate_prose(rng, 30_000)
    rows.append((99, f"start {long_text} {long_text} {long_text} end"))
    expected.append((99, 90_002, [(1, 90_000, 30_000)], f"start {long_text} end"))

    runs_df = PeriodicRuns().detect(make_docs_df(spark, rows))
    assert "Exchange" not in get_physical_plan(runs_df)
    assert sort_rows(
        (doc_id, n_words, list(map(tuple, runs)), collapsed)
        for doc_id, n_words, runs, collapsed in runs_df.collect()
    ) == sort_rows(expected)


def test_report_selects_first_run_with_most_repeats(spark):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    texts = ["p q r " * 9 + "a b " * 12 + "a " + "w x y z " * 12 + "w x", None]
    runs_hash = hash_text("0,27,3\n27,25,2\n52,50,4\n")
    collapsed_hash = hash_text("p q r a b w x y z")
    assert collect_sorted_rows(
        periodic_run_report(make_docs_df(spark, enumerate(texts)))
    ) == [
        (0, 3, 27, 25, 2, 12_500, runs_hash, collapsed_hash),
        (1, 0, None, None, None, None, hash_text(""), hash_text("")),
    ]
    assert periodic_run_report(make_docs_df(spark, [])).collect() == []
