"""Test text statistics and the CRF against brute force, and quality predictions against labels."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablegate.llm import plans
from tablegate.llm.crf import chain_loss, viterbi
from tablegate.llm.quality import PRIOR, fit_line_model, evaluate_quality
from tablegate.llm.text_statistics import TextStatistics
from tablegate.session import create_local_df
from tablegate.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
    read_table_rows,
    make_texts,
)
from tests.support import index_rows_by_key


def by_loop(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_path_score(labels, scores, switch_cost):
    return np.dot(labels, scores) - switch_cost * sum(
        a != b for a, b in pairwise(labels)
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "é ", "\n", "\r", "\x0b", "\xa0", "#", "😀", "a a a a a\n"]
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4)
)
@example([text for _, text in EDGE_CASE_ROWS])
def test_text_statistics_match_reference(texts):
    statistics = TextStatistics(make_texts(*texts))
    assert list(zip(*statistics.per_text().values(), strict=True)) == list(
        map(by_loop, texts)
    )
    assert all(((0 <= x) & (x <= 1)).all() for x in statistics.line_features().values())


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=7), st.integers(-2, 4))
def test_viterbi_finds_highest_scoring_path(scores, switch_cost):
    best_score = max(
        compute_path_score(labels, scores, switch_cost)
        for labels in product([0, 1], repeat=len(scores))
    )
    assert (
        compute_path_score(viterbi(scores, switch_cost), scores, switch_cost)
        == best_score
    )


def test_crf_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(5, 3, 2))
    labels = rng.integers(2, size=(5, 3))

    def compute_reference_loss(params):
        loss = 0
        for scores, true_labels in zip(
            (features @ params[:-1]).T, labels.T, strict=True
        ):
            path_scores = [
                compute_path_score(path, scores, params[-1])
                for path in product([0, 1], repeat=5)
            ]
            loss += math.log(sum(map(math.exp, path_scores))) - compute_path_score(
                true_labels, scores, params[-1]
            )
        return loss

    params = rng.normal(size=3)
    loss, gradient = chain_loss(params, features, labels)
    steps = 1e-6 * np.eye(3)
    numerical_gradient = [
        (compute_reference_loss(params + step) - compute_reference_loss(params - step))
        / 2e-6
        for step in steps
    ]
    assert [loss, *gradient] == pytest.approx(
        [compute_reference_loss(params), *numerical_gradient], abs=1e-5
    )


def test_filters_documents_by_content_line_ratio(spark):
    menu = "Home | Shop | Cart | Login\nHelp\nBUY NOW!!! 50% OFF!!!"
    rows = [
        (1, f"{menu}\n\n{generate_prose(1, 80)}"),
        (2, f"{menu}\n{generate_prose(2, 4)}"),
        (3, generate_prose(3, 9)),
    ]
    rows += [
        (4, generate_prose(4, 10)),
        (5, f"{generate_prose(5, 40)} a b c d e a b c d e"),
        (7, None),
    ]
    rows += [(6, f"{generate_prose(5, 39)} a b c d e a b c d e")]
    results_by_id = index_rows_by_key(
        evaluate_quality(documents(spark, rows)), "doc_id"
    )
    assert results_by_id[1].is_content == [False, False, False, True, True]
    assert {doc_id for doc_id, row in results_by_id.items() if row.base_failed} == {
        3,
        6,
        7,
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {1, 4, 5}


def test_fit_falls_back_to_prior_without_labels(spark):
    labels_df = create_local_df(spark, [(1, None)], "doc_id bigint, label bigint")
    assert fit_line_model(documents(spark, [(1, "a")]), labels_df) == PRIOR


def test_held_out_accuracy(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "quality AS label")
    predictions_df = evaluate_quality(
        docs_df,
        fit_line_model(docs_df, labels_df.where(f"NOT {plans.HOLDOUT_CONDITION}")),
    )
    rows = predictions_df.join(
        labels_df.where(plans.HOLDOUT_CONDITION), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.label]) > 0.96
    assert (
        np.mean([row.kept for row in rows if row.label and not row.base_failed]) > 0.995
    )
    assert np.mean([row.kept for row in rows if not row.label]) < 0.05


def test_job_matches_reference(spark, data_dir):
    expected = [(doc_id, *by_loop(text)) for doc_id, text in read_table_rows(data_dir)]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected]
    assert_multiset_equal(
        [row[:7] for row in plans.quality_rules(spark, data_dir).collect()], expected
    )
