"""Test periodic run detection and its Spark operator against a brute-force search."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.errors import ConfigurationError
from tablegate.llm.periodic_runs import RunPolicy, collapse_runs, run_report
from tablegate.llm.square_catcher import Repetitions, SquareCatcher
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
)


def find_runs_brute_force(words, min_words=6, least_repeats=4):
    """Return sorted (start, length, period) tuples, using the smallest period for each span."""
    word_ids = {}
    codes = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // least_repeats + 1):
        breaks = np.flatnonzero(np.r_[True, codes[period:] != codes[:-period], True])
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, least_repeats * period)):
            period_by_span.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def compute_expected_report(doc_id, words):
    runs = find_runs_brute_force(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    digests = (
        hashlib.sha256(content).hexdigest()
        for content in (serialized_runs, collapsed_text)
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(dropped_positions),
    )


def detect_runs(words, split_points=(), least_repeats=3):
    detector, words = SquareCatcher(), np.array(words, np.int64)
    completed = [
        detector.append(words[a:b])
        for a, b in pairwise([0, *sorted(split_points), None])
    ]
    starts, ends, periods = (
        c.tolist() for c in Repetitions.joined(*completed, detector.growing)
    )
    runs = zip(starts, np.subtract(ends, starts).tolist(), periods, strict=True)
    return sorted(
        (run for run in runs if run[1] >= least_repeats * run[2]), key=lambda r: r[::2]
    )


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda parts: st.builds(
        lambda a, b, n: (a + b) * n + a, parts, parts, st.integers(1, 4)
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(nested_repeats, st.lists(st.integers(0, 200), max_size=8))
def test_detects_each_triple_repeat_once_regardless_of_batching(words, split_points):
    assert detect_runs(words, split_points) == find_runs_brute_force(words, 1, 3)
    assert set(detect_runs(words, split_points, least_repeats=0)) <= set(
        find_runs_brute_force(words, 1, 2)
    )


@pytest.mark.parametrize("period", [1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 33])
def test_detects_triple_repeat_at_any_block_alignment(period):
    for offset in range(17):
        words = [*range(-offset, 0), *[*range(period)] * 3, -99]
        assert detect_runs(words) == [(offset, 3 * period, period)]


def test_tandem_repeat_is_reported_immediately_and_extended_incrementally():
    detector, states = SquareCatcher(), []
    for word in [7, 1, 2, 1, 2, 1, 9]:
        completed = detector.append(np.array([word]))
        states.append(
            (np.transpose(detector.growing).tolist(), np.transpose(completed).tolist())
        )
    assert states[:4] == [([], [])] * 4
    assert states[4:] == [([[1, 5, 2]], []), ([[1, 6, 2]], []), ([], [[1, 6, 2]])]


def test_run_detection_on_fibonacci_and_thue_morse_sequences():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 4000:
        fibonacci, previous = fibonacci + previous, fibonacci
    assert (
        detect_runs(fibonacci, range(0, 4000, 97))
        == find_runs_brute_force(fibonacci, 1, 3)
        != []
    )
    assert detect_runs([pos.bit_count() % 2 for pos in range(1 << 14)]) == []


def test_report_matches_reference_on_edge_cases_and_noisy_repeats(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("aAé", [8, 2, 1], k=rng.randint(0, 90))))
        for n in range(99)
    ]
    rows += [
        (100, "x\ty\n" * 4),
        (101, "x y " * 3 + "x"),
        (102, "a a a a a"),
        (103, "a a a a a"),
    ]
    rows += [
        (104, f"{generate_prose(1, 70)} " * 5),
        (105, "a " * 6 + "b " * 6),
        (106, "a\xa0" * 9),
    ]
    rows += EDGE_CASE_ROWS[:-1]
    expected = [
        compute_expected_report(n, (text or "").encode().split()) for n, text in rows
    ]
    assert_multiset_equal(run_report(documents(spark, rows)).collect(), expected)


def test_collapses_nested_runs_in_long_text(spark):
    verse = "la " * 50_000 + "end "
    [row] = collapse_runs(documents(spark, [(1, f"Sing {verse * 4}now")])).collect()
    inner_runs = [(1 + 50_001 * i, 50_000, 1) for i in range(4)]
    assert list(map(tuple, row.runs)) == [
        inner_runs[0],
        (1, 200_004, 50_001),
        *inner_runs[1:],
    ]
    assert (row.text, row.n_dropped) == ("Sing la end now", row.n_words - 4)


def test_policy_controls_run_thresholds(spark):
    docs_df = documents(spark, [(1, "no no no yes")])
    assert collapse_runs(docs_df).first().text == "no no no yes"
    assert (
        collapse_runs(docs_df, RunPolicy(least_words=3, least_repeats=3)).first().text
        == "no yes"
    )
    assert run_report(docs_df.limit(0)).isEmpty()
    with pytest.raises(ConfigurationError):
        RunPolicy(least_repeats=2)
