"""Train a toxicity lexicon from labelled documents in any language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.arrays import list_offsets, offsets_to_row_indices
from tablegate.llm.fitting import minimize, sigmoid
from tablegate.llm.folding import fold_text
from tablegate.llm.sampling import sample_labelled
from tablegate.llm.tasks import Columns, annotate, iter_chunks, map_batches
from tablegate.llm.texts import Texts
from tablegate.llm.toxicity import Lexicon, Matcher, length_factor
from tablegate.operators.relational import aggregate, spread
from tablegate.sources.scratch import materialize, scratch_scope

SAMPLE_DOCUMENTS = 20_000

# Terms below this log-likelihood ratio are skipped, since their weights would stay close to 0.
MIN_EVIDENCE = 4.0

_STEM_LENGTHS = range(5, 9)

# Thai, Lao, Burmese, Khmer, Japanese and Chinese do not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]{2,}")
_FRAGMENT_LENGTHS = range(2, 5)

# At this log-likelihood ratio, a term's association with toxicity is as likely spurious as real.
_REFERENCE_EVIDENCE = 8.0
_PRIOR_STRENGTH = 0.03
_MIN_WEIGHT = 0.01


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    sample_size: int = SAMPLE_DOCUMENTS,
    min_evidence: float = MIN_EVIDENCE,
) -> Lexicon:
    """Extend and reweight a ``seed`` lexicon using up to ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns (1 = toxic). Candidate terms are words, stems
    and character n-grams of unspaced scripts that are associated with toxic documents at a
    log-likelihood ratio of at least ``min_evidence``. Their weights are fitted jointly by logistic
    regression. Weaker evidence means stronger regularization toward the seed weight, or 0 for a new
    term. Duplicate texts count once. Returns the seed unchanged if there are no usable labels.
    """
    seed = seed or Lexicon()
    with scratch_scope():
        raw_sample_df = sample_labelled(docs, labels, sample_size)
        sample_df = spread(
            materialize(
                aggregate(raw_sample_df, ["text", "label"], doc_id="min(doc_id)")
            )
        )
        llr_by_term = dict.fromkeys(seed.weights, _REFERENCE_EVIDENCE)
        llr_by_term |= _find_candidate_terms(sample_df, min_evidence)
        matrix = _build_document_term_matrix(
            sample_df, Matcher(llr_by_term, seed.exceptions), sample_size
        )
    if not len(matrix.labels):
        return seed
    prior_mean = np.array(
        [seed.bias, *(seed.weights.get(term, 0.0) for term in llr_by_term)]
    )
    prior_scale = np.append(
        1, sigmoid((np.array(list(llr_by_term.values())) - _REFERENCE_EVIDENCE) / 2)
    )
    bias, *weights = _fit_regression(matrix, prior_mean, prior_scale).tolist()
    selected_weights = {
        term: w
        for term, w in zip(llr_by_term, weights, strict=True)
        if w >= _MIN_WEIGHT
    }
    return replace(seed, weights=selected_weights, bias=bias)


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """Sparse term counts in COO format, with each sampled document's label and word count."""

    labels: np.ndarray
    n_words: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _find_candidate_terms(
    sample_df: DataFrame, min_evidence: float
) -> dict[str, float]:
    """Return the terms overrepresented in toxic documents, with their log-likelihood ratios.

    A stem is dropped as redundant if a longer term occurs in the same documents.
    """
    base_rate = sample_df.selectExpr(
        "(coalesce(sum(label), 0) + 1) / (count(*) + 2)"
    ).first()[0]
    counts_df = map_batches(
        sample_df, _count_document_frequencies, "term string, label int, n bigint"
    )
    totals_df = aggregate(
        counts_df, ["term"], toxic="sum(n * label)", clean="sum(n - n * label)"
    )
    llr_expr = f"""
        toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}D))"""
    toxic_terms_df = totals_df.where(
        f"toxic >= 2 AND toxic / (toxic + clean) > sqrt({base_rate}D)"
    )
    scored_df = toxic_terms_df.selectExpr("term", f"{llr_expr} AS evidence")
    candidates = dict(sorted(scored_df.where(f"evidence >= {min_evidence}").collect()))
    stems = (
        (f"{term.rstrip('*')[:n]}*", term) for term in candidates for n in _STEM_LENGTHS
    )
    redundant_stems = {
        stem
        for stem, term in stems
        if stem != term and candidates.get(stem) == candidates[term]
    }
    return {
        term: llr for term, llr in candidates.items() if term not in redundant_stems
    }


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's document frequency per chunk and label."""
    for texts, chunk in iter_chunks(batches):
        counters: list[Counter[str]] = [Counter(), Counter()]
        for text, label in zip(texts, chunk["label"].to_pylist(), strict=True):
            counters[label].update(_extract_terms(fold_text(text.decode())))
        for label, counts in enumerate(counters):
            yield {
                "term": list(counts),
                "label": [label] * len(counts),
                "n": list(counts.values()),
            }


def _extract_terms(normalized_text: str) -> set[str]:
    words = set(normalized_text.split())
    stems = (f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n)
    char_ngrams = (
        f"*{run[start : start + n]}*"
        for run in _UNSPACED_SCRIPT_PATTERN.findall(normalized_text)
        for n in _FRAGMENT_LENGTHS
        for start in range(len(run) - n + 1)
    )
    return words.union(stems, char_ngrams)


def _build_document_term_matrix(
    sample_df: DataFrame, matcher: Matcher, max_docs: int
) -> _DocumentTermMatrix:
    def count_terms(texts: Texts, _: pa.RecordBatch) -> Columns:
        n_words, term_counts = zip(
            *(matcher.count(text.decode()) for text in texts), strict=True
        )
        return {
            "n_words": n_words,
            "hits": [list(counter.items()) for counter in term_counts],
        }

    schema = "n_words bigint, hits array<struct<term: int, count: int>>"
    table = (
        annotate(sample_df, count_terms, schema, ["label"])
        .orderBy("doc_id")
        .limit(max_docs)
        .toArrow()
    )
    hits = table["hits"].combine_chunks()
    terms, counts = (column.to_numpy() for column in hits.flatten().flatten())
    labels = table["label"].to_numpy()
    n_words = table["n_words"].to_numpy()
    return _DocumentTermMatrix(
        labels, n_words, offsets_to_row_indices(list_offsets(hits)), terms, counts
    )


def _fit_regression(
    matrix: _DocumentTermMatrix, prior_mean: np.ndarray, prior_scale: np.ndarray
) -> np.ndarray:
    """Fit the bias and weights, parameterized as ``prior_mean + prior_scale * deltas``."""
    features = matrix.counts * length_factor(matrix.n_words)[matrix.rows]

    def loss_and_gradient(deltas: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = np.split(prior_mean + prior_scale * deltas, [1])
        log_odds = bias + np.bincount(
            matrix.rows, weights[matrix.terms] * features, len(matrix.labels)
        )
        errors = sigmoid(log_odds) - matrix.labels
        weight_gradient = np.bincount(
            matrix.terms, errors[matrix.rows] * features, len(weights)
        )
        loss = np.sum(np.logaddexp(0, log_odds) - matrix.labels * log_odds)
        return loss, prior_scale * np.append(errors.sum(), weight_gradient)

    return prior_mean + prior_scale * minimize(
        loss_and_gradient, np.zeros(len(prior_mean)), _PRIOR_STRENGTH
    )
