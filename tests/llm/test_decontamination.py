"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import decontamination, plans
from tablegate.llm.automaton import SuffixAutomaton
from tablegate.llm.decontamination import AUTOMATON_TEXT_BYTES, decontaminate
from tablegate.llm.tasks import map_batches
from tablegate.llm.window_filter import MAX_PARTS, PartFilter, WindowFilter
from tablegate.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
    read_table_rows,
    make_texts,
)
from tests.support import index_rows_by_key, configured, stop


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def compute_expected_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    windows = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if source_ids := windows.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= source_ids
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


TOKENS = st.lists(st.integers(0, 2), max_size=14)


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(TOKENS, max_size=5), TOKENS, st.integers(1, 5))
def test_automaton_matches_brute_force_search(items, tokens, window_size):
    automaton = SuffixAutomaton(items, window_size)
    actual = {
        (start, end, item)
        for start, end, state, _ in automaton.windows(tokens)
        for item in automaton.items_of[state]
    }
    assert actual == {
        (offset, offset + size, item_index)
        for item_index, item in enumerate(items)
        if (size := min(window_size, len(item)))
        for offset in range(len(tokens) - size + 1)
        for start in range(len(item) - size + 1)
        if tokens[offset : offset + size] == item[start : start + size]
    }


def test_removes_matched_spans_and_flags_five_percent_overlap(spark):
    question = "One two three, four five six seven eight nine ten eleven twelve thirteen fourteen"
    quote = "ONE two three-four five six seven eight nine ten eleven twelve thirteen"
    rows = [
        (1, f"Voilà: {question}? Yes."),
        (2, f"{quote}{' x' * 247}"),
        (3, f"{quote}{' x' * 248}"),
        (4, quote.removesuffix(" thirteen")),
        (5, "thirteen fourteen"),
    ]
    docs = documents(spark, rows).coalesce(1)
    actual = index_rows_by_key(
        decontaminate(docs, benchmark(spark, [(4, question)])), "doc_id"
    )
    assert actual[1].text == "Voilà: ? Yes." and actual[1].removed == [
        (8, 8 + len(question))
    ]
    assert [actual[i].longest_match for i in range(1, 6)] == [14, 13, 13, 0, 0]
    assert [actual[i].contaminated for i in range(1, 6)] == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("text_bytes", [AUTOMATON_TEXT_BYTES, 300])
def test_handles_edge_cases_with_one_or_multiple_automata(spark, text_bytes):
    items = [
        (2, generate_prose(1, 30)),
        (10, generate_prose(1, 20)),
        (10, generate_prose(2, 40)),
        (3, "Ba de"),
        (4, "ka"),
    ]
    items += [(3, "Ba de"), (5, None), (6, "?!"), (None, generate_prose(9004, 15))]
    rows = [
        (i, f"{generate_prose(i + 50, 5 * i)} {generate_prose(i % 4, 8 + i)}")
        for i in range(40)
    ] + EDGE_CASE_ROWS
    result = decontaminate(
        documents(spark, rows), benchmark(spark, items), automaton_text_bytes=text_bytes
    )
    actual = [
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in result.collect()
    ]
    assert_multiset_equal(actual, compute_expected_contamination(rows, items))


def tokens_to_words(*sequences):
    return make_texts(*(" ".join(map(str, tokens)) for tokens in sequences)).words()


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TOKENS, min_size=1, max_size=5), TOKENS, st.integers(1, 5))
def test_filter_has_no_false_negatives(items, tokens, window_size):
    filters = [
        PartFilter.of(tokens_to_words([], item), window_size, expected_windows=1000)
        for item in items
    ]
    candidates = dict(
        WindowFilter(dict(enumerate(filters))).passages(tokens_to_words(tokens, []))
    )
    for part, item in enumerate(items):
        for start, end, *_ in SuffixAutomaton([item], window_size).windows(tokens):
            assert candidates[part].inside[2 * start : 2 * end - 1].all()


def test_filter_has_low_false_positive_rate():
    parts = [
        make_texts(*(generate_prose(7 * part + i, 100) for i in range(7)))
        for part in range(MAX_PARTS)
    ]
    expected_windows = max(len(items.raw) for items in parts) // 2
    filters = [PartFilter.of(items.words(), 13, expected_windows) for items in parts]
    window_filter = WindowFilter(dict(enumerate(filters)))
    false_positives = window_filter.passages(
        make_texts(generate_prose(999, 50_000)).words()
    )
    assert sum(passages.inside.mean() for _, passages in false_positives) < 0.01
    assert [part for part, _ in window_filter.passages(parts[-1].words())] == [
        MAX_PARTS - 1
    ]


def test_builds_automata_on_executors_and_splits_skewed_part(
    spark, at_any_size, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SHARE_BYTES", 2000)
    monkeypatch.setattr(SuffixAutomaton, "__init__", stop)
    monkeypatch.setattr(PartFilter, "of", stop)
    # The long item leaves a gap in the part numbers that spans an entire scan.
    items = [
        (item, generate_prose(item, 5000 if item == 3 else 30)) for item in range(9)
    ]
    rows = [
        (i, f"{generate_prose(i + 50, 9)} {generate_prose(i if i < 9 else 0, 20)}")
        for i in range(200)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs = documents(spark, rows)
        benchmark_df = benchmark(spark, items)
        result = decontaminate(docs, benchmark_df, automaton_text_bytes=300).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in result]
    assert_multiset_equal(actual, compute_expected_contamination(rows, items))
    assert all(row.contaminated for row in result)


def test_handles_unmatched_parts_and_empty_corpus(spark):
    docs = documents(spark, [(1, "Clean.")])
    items = [(n, generate_prose(n, 30)) for n in range(4)]
    [row] = decontaminate(
        docs, benchmark(spark, items), automaton_text_bytes=100
    ).collect()
    assert (row.n_hit, row.text) == (0, "Clean.")
    assert decontaminate(
        docs.limit(0), benchmark(spark, items), automaton_text_bytes=100
    ).isEmpty()


@pytest.mark.parametrize(("parts_per_scan", "scans"), [(32, 2), (3, 3)])
def test_benchmark_parts_share_scans_without_changing_results(
    spark, monkeypatch, parts_per_scan, scans
):
    monkeypatch.setattr(decontamination, "_PARTS_PER_SCAN", parts_per_scan)
    texts = [" ".join(f"w{item}x{word:02}" for word in range(20)) for item in range(5)]
    benchmark_df = benchmark(spark, [*enumerate(texts), (9, "w0x05")])
    rows = [
        (1, f"So: {texts[1]}, {texts[3]}; or {texts[4]}."),
        (2, texts[0][:60]),
        (3, None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = map_batches(documents(spark, rows), count_rows, "doc_id bigint, text string")
    actual = index_rows_by_key(
        decontaminate(docs, benchmark_df, automaton_text_bytes=120), "doc_id"
    )
    assert rows_read.value == scans * len(rows)
    assert actual == index_rows_by_key(decontaminate(docs, benchmark_df), "doc_id")
    assert [(actual[i].n_hit, actual[i].longest_match) for i in (1, 2)] == [
        (60, 20),
        (1, 1),
    ]


def test_empty_benchmark_leaves_documents_unchanged(spark):
    row = decontaminate(
        documents(spark, [(1, "Some words.")]), benchmark(spark, [])
    ).first()
    assert (row.n_hit, row.contaminated, row.text) == (0, False, "Some words.")


def test_job_matches_brute_force_search(spark, data_dir):
    reference_rows = compute_expected_contamination(
        read_table_rows(data_dir), read_table_rows(data_dir, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in reference_rows
    ]
    result = plans.benchmark_decontamination(spark, data_dir).drop("longest_match")
    assert_multiset_equal(result.collect(), expected)
    assert any(row[-1] for row in expected)
