"""Test phrase mining against a brute-force n-gram count."""

import logging
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablegate.errors import ConfigurationError
from tablegate.llm import collocations, plans, plans_sql
from tablegate.llm.collocations import mine_collocations
from tablegate.llm.frequent_phrases import (
    MiningConfig,
    _build_count_packets,
    frequent_phrases,
)
from tablegate.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql


def count_all(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def compute_expected_collocations(rows, top, min_count=10, max_words=3):
    counts = count_all(rows, max_words)
    candidates = {
        key: count for key, count in counts.items() if count >= min_count and key[1][1:]
    }
    subsumed = {
        (lang, words[i : i + size])
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if 2 * count >= counts[lang, words[i : i + size]]
    }
    entries, ranks = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, split = min(
            (10**6 * count * count // (x * y), k, (x, y))
            for k, (x, y) in enumerate(splits)
        )
        entries.append((lang, -score, -count, b" ".join(words), *split))
    for lang, score, count, phrase, left, right in sorted(entries):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -count, left, right, counts[
                lang, ()
            ], -score


def generate_small_vocab_documents(num_docs=300):
    """Generate small-vocabulary texts so that many phrases are tied or near the count threshold."""
    rng = random.Random(5)
    vocab = "the The a of É é 😀 ￮ x\xa0y z-z".split(" ") + [f"w{n}" for n in range(25)]
    separators = [" ", "\t ", ", ", ".", "\r\n", "\v"]
    weights = [1 / n for n in range(1, len(vocab) + 1)]
    for doc_id in range(num_docs):
        words = rng.choices(vocab, weights, k=rng.randint(0, 120))
        text = "".join(
            word + rng.choices(separators, [30, 2, 1, 1, 1, 1])[0] for word in words
        )
        idiom = ["by and large", "and large", "ha ha ha ha", "New York", "to and fro"][
            doc_id % 5
        ]
        yield doc_id, text + idiom, ["en", "de", None, "und", "", "a\nb", "en"][
            doc_id % 7
        ]


def table(spark, rows):
    docs = create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    return add_conflicting_columns(docs)


def test_ranking_handles_edge_cases_and_ties(spark, at_any_size):
    rows = [
        *generate_small_vocab_documents(),
        *((*row, "odd") for row in EDGE_CASE_ROWS),
    ]
    expected = list(compute_expected_collocations(rows, top=40))
    assert len(expected) > 150 and {row[2] for row in expected} >= {
        "by and large",
        "new york",
    }
    assert_multiset_equal(
        mine_collocations(table(spark, rows), top=40).collect(), expected
    )


@pytest.mark.parametrize(
    ("mining", "passes"),
    [
        (MiningConfig(most_words=4, sample_share=0), 4),
        (MiningConfig(most_words=4, sample_share=1), 1),
        (MiningConfig(least_count=3, filter_keys=1), 1),
    ],
)
def test_sampling_affects_number_of_passes_but_not_counts(
    spark, caplog, mining, passes
):
    rows = list(generate_small_vocab_documents())
    with caplog.at_level(logging.INFO, "tablegate.llm.frequent_phrases"):
        actual = frequent_phrases(table(spark, rows), mining).collect()
    expected = [
        (lang, b" ".join(words).decode(), len(words), count)
        for (lang, words), count in count_all(rows, mining.most_words).items()
        if count >= mining.least_count
    ]
    assert_multiset_equal(actual, expected)
    assert f"held in pass {passes}" in caplog.text


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 3 * 10**13
    left = 3 * 10**13 + 1
    right = 9 * 10**13 - 2
    rows = [
        ("", 0, 10**15),
        ("x", 1, left),
        ("y", 1, right),
        ("x y", 2, count),
        ("x x", 2, count),
    ]
    counts_df = create_local_df(spark, rows, "phrase string, n_words int, count bigint")
    monkeypatch.setattr(
        collocations,
        "frequent_phrases",
        lambda *_: counts_df.selectExpr("*", "'en' AS lang"),
    )
    scores = {row.phrase: row.score for row in mine_collocations(counts_df).collect()}
    assert scores == {"x y": 10**6 * count * count // (left * right), "x x": 999_999}


def test_empty_input_returns_no_rows_and_invalid_config_raises(
    spark, empty_data_dir, blank_data_dir
):
    for input_dir in (empty_data_dir, blank_data_dir):
        assert plans.phrase_collocations(spark, input_dir).isEmpty()
    with pytest.raises(ConfigurationError):
        MiningConfig(most_words=1)


def test_job_matches_reference_sql(spark, data_dir):
    result = plans.phrase_collocations(spark, data_dir)
    assert assert_matches_sql(result, plans_sql.PHRASE_COLLOCATIONS, data_dir)


def test_hash_collisions_do_not_merge_phrase_counts():
    rng = random.Random(1)
    occurrences = [
        (rng.choice([b"en", b"de"]), b"w%d x" % rng.randrange(30)) for _ in range(2000)
    ]
    languages, phrases = map(list, zip(*occurrences, strict=True))
    hashes = np.array([len(phrase) for phrase in phrases], np.uint64)
    packets = _build_count_packets(
        pa.record_batch({"lang": languages, "hash": hashes, "phrase": phrases}), 3
    )
    counts = Counter()
    for packet in pa.table(packets).to_pylist():
        for phrase in packet["phrases"].split(b"\n"):
            counts[packet["lang"], phrase] += packet["count"]
    assert counts == Counter(occurrences)
