"""Test line deduplication against Python and SQL references, and test its Bloom filters."""

import math
from functools import partial

import numpy as np

from tablegate.llm import line_dedup, plans, plans_sql
from tablegate.llm.bloom import BloomFilter
from tablegate.llm.line_dedup import dedup_lines
from tablegate.llm.sieve import find_duplicate_candidates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
)
from tests.support import assert_matches_sql


def compute_expected_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    def nulls_last_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_id_by_key = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for key in map(normalize_line, (text or "").split("\n")):
            min_id_by_key.setdefault(key, doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or min_id_by_key[normalize_line(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark):
    rows = [
        (7, "own line of seven\n  ACCEPT all cookies\r\nshort one\nÉcole école"),
        (3, "Accept all cookies\nshort one\nAccept all cookies\nécole école"),
        (9, "accept all cookies"),
    ]
    assert_multiset_equal(
        dedup_lines(documents(spark, rows)).collect(),
        [
            (7, 4, 1, "own line of seven\nshort one\nÉcole école"),
            (3, 4, 0, rows[1][1]),
            (9, 1, 1, ""),
        ],
    )


def test_hot_keys_and_edge_cases_match_reference(spark, at_any_size):
    footers = ["Subscribe to our newsletter", "ééééééééé", "éééééééééé"]
    rows = [
        (i, f"{generate_prose(i % 250, 30, 10)}\n{footers[i % 3]}\n")
        for i in range(300)
    ] + EDGE_CASE_ROWS
    assert_multiset_equal(
        dedup_lines(documents(spark, rows)).collect(), compute_expected_line_dedup(rows)
    )


def test_filters_out_most_unique_lines_before_shuffle(spark, at_any_size):
    docs_df = documents(
        spark, [(i, generate_prose(i % 490, 80, 8)) for i in range(500)]
    )
    extract_keys = partial(line_dedup._line_keys, shortest=10)
    assert (
        200
        <= find_duplicate_candidates(docs_df, extract_keys, "key binary").count()
        < 400
    )


def test_folded_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(1).integers(2**64, size=60_000, dtype=np.uint64)
    oversized_filter = BloomFilter.for_keys(1_000_000)
    oversized_filter.add(hashes[:10_000])
    folded_filter = oversized_filter.folded()
    assert folded_filter.words.nbytes <= 4 * 10_000
    assert folded_filter.holds(hashes[:10_000]).all()
    assert folded_filter.holds(hashes[10_000:]).mean() < 0.02


def test_job_matches_reference_sql(spark, data_dir):
    expected = assert_matches_sql(
        plans.line_dedup(spark, data_dir), plans_sql.LINE_DEDUP, data_dir
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
