"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tablegate.llm.sieve import Parts, find_duplicate_candidates
from tablegate.llm.tasks import ROW_KEY, Columns, annotate
from tablegate.llm.texts import WHITE_SPACE, Texts
from tablegate.operators.relational import aggregate
from tablegate.operators.skew import join_salted
from tablegate.sources.scratch import materialize, materialize_result

MIN_KEY_LENGTH = 10

_RESULT_SCHEMA = "n_lines bigint, n_dropped bigint, text string"


def dedup_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate lines, returning each document's ``n_lines``, ``n_dropped`` and new ``text``.

    Lines are split on line feeds, and null or empty text counts as one empty line. A line's key is
    the line with ASCII whitespace trimmed and A-Z lowercased. For keys of at least
    ``min_key_length`` characters, the smallest ``doc_id`` with the key keeps all its occurrences
    and other documents drop theirs. Rows with the same ID, including null, count as one document
    and are not deduplicated against each other.

    Bloom filters select candidate duplicate keys. Only the candidates are shuffled, and they are
    then compared as text, so the result is exact.
    """
    duplicate_lines = materialize_result(
        lambda: _find_duplicate_lines(docs, min_key_length)
    )
    return annotate(docs, _remove_dropped_lines, _RESULT_SCHEMA, carry, duplicate_lines)


def _find_duplicate_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    extract_keys = partial(_line_keys, shortest=min_key_length)
    candidates = materialize(
        find_duplicate_candidates(docs, extract_keys, "key binary, line_nos array<int>")
    )
    key_stats = aggregate(candidates, ["key"], keeper="min(doc_id)", size="count(*)")
    duplicate_keys = materialize(key_stats.where("size > 1"))
    duplicates = join_salted(candidates, duplicate_keys, ["key"], sizes=duplicate_keys)
    # Duplicate rows drop the same lines, so collect_set deduplicates their line numbers.
    dropped_expr = "flatten(collect_set(line_nos))"
    return aggregate(
        duplicates.where("NOT doc_id <=> keeper"), ROW_KEY, dropped=dropped_expr
    )


def _line_keys(texts: Texts, shortest: int) -> Parts:
    """Return one part per text and distinct key, with the line numbers where the key occurs."""
    rows, keys, line_nos = [], [], []
    for row, text in enumerate(texts.lowered()):
        line_nos_by_key: dict[bytes, list[int]] = {}
        for line_no, line in enumerate(text.split(b"\n")):
            key = line.strip(WHITE_SPACE)
            if (
                len(key) >= 4 * shortest
                or len(key.decode(errors="replace")) >= shortest
            ):
                line_nos_by_key.setdefault(key, []).append(line_no)
        rows += [row] * len(line_nos_by_key)
        keys += line_nos_by_key
        line_nos += line_nos_by_key.values()
    row_indices = np.array(rows, np.int64)

    def select_parts(indices: np.ndarray) -> tuple[np.ndarray, Columns]:
        columns = {
            "key": [keys[i] for i in indices],
            "line_nos": [line_nos[i] for i in indices],
        }
        return row_indices[indices], columns

    return Parts(
        row_indices, np.fromiter(map(xxh3_64_intdigest, keys), np.uint64), select_parts
    )


def _remove_dropped_lines(texts: Texts, chunk: pa.RecordBatch) -> Columns:
    n_lines, n_dropped, deduped_texts = [], [], []
    for text, line_nos in zip(texts, chunk["dropped"].to_pylist(), strict=True):
        lines, dropped = text.split(b"\n"), set(line_nos or ())
        n_lines.append(len(lines))
        n_dropped.append(len(dropped))
        deduped_texts.append(
            b"\n".join(
                line for line_no, line in enumerate(lines) if line_no not in dropped
            )
        )
    return {"n_lines": n_lines, "n_dropped": n_dropped, "text": deduped_texts}
