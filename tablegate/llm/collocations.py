"""Rank collocations: phrases whose words occur together far more often than separately."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tablegate.llm.frequent_phrases import MiningConfig, frequent_phrases
from tablegate.llm.tasks import task_count
from tablegate.operators.relational import (
    aggregate,
    top_n_per_group,
    union_all,
    window,
    with_columns,
)
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.sources.scratch import materialize, materialize_result

SCORE_SCALE = 1_000_000
ABSORPTION_THRESHOLD = Fraction(1, 2)

_SHORTLIST_KEYS = ["lang", "shortlist"]
_RANK_ORDER = ["score DESC", "a DESC", "phrase"]

# Merge fan-in: the number of a language's shortlists combined in one task.
_SHORTLISTS_PER_TASK = 64


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    config: MiningConfig = MiningConfig(),
    absorption_threshold: Fraction = ABSORPTION_THRESHOLD,
) -> DataFrame:
    """Return the ``top`` collocations for each ``lang``, with ``rank`` starting at 1.

    Each multi-word ``phrase`` that ``frequent_phrases`` finds ``a`` times is split into two parts,
    which occur ``l`` and ``r`` times. A split's ``score`` is a * a / (l * r) in millionths, rounded
    down exactly. The lowest-scoring split is used, and ties go to the earliest. A phrase is dropped
    if a longer frequent phrase containing it occurs at least ``absorption_threshold`` times as
    often. Phrases are ranked by score, then by ``a``, then by their UTF-8 bytes. ``n`` is the total
    word count for the language.

    Only ``doc_id``, ``text`` and ``lang`` are read, and all are nullable. Unlike the other
    operators, this does not return a row per document. The result is empty if no phrase is frequent.
    """

    def build_ranking() -> DataFrame:
        counts = frequent_phrases(docs, config)
        num_shortlists = task_count(counts)
        scored = _drop_absorbed_phrases(
            _score_splits(counts),
            _max_superphrase_counts(counts),
            absorption_threshold,
            num_shortlists,
        )
        totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
        top_phrases = _rank_top_phrases(scored, top, num_shortlists).join(
            with_join_hint(totals), "lang"
        )
        return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    return materialize_result(build_ranking)


def _score_splits(counts: DataFrame) -> DataFrame:
    """Score each split (``cut``) of each phrase from its part counts. Common words are hot keys."""
    split_positions = counts.where("n_words > 1").selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    )
    splits = split_positions.selectExpr(
        *("lang", "count AS a", "k"),
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - n_words) AS rest",
    )
    join_keys = splits.selectExpr("lang", "explode(array(head, rest)) AS part")
    key_sizes = materialize(aggregate(join_keys, ["lang", "part"], size="count(*)"))
    for part_col, count_col in {"head": "l", "rest": "r"}.items():
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        part_key_sizes = key_sizes.withColumnRenamed("part", part_col)
        splits = join_salted(
            splits, part_counts, ["lang", part_col], part_key_sizes, salt="head, rest"
        )
    score = f"CAST(a AS decimal(19, 0)) * a * {SCORE_SCALE} DIV (CAST(l AS decimal(19, 0)) * r)"
    split_expr = f"struct({score} AS score, k, a, l, r) AS cut"
    return splits.selectExpr("lang", "head || ' ' || rest AS phrase", split_expr)


def _max_superphrase_counts(counts: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count of a longer phrase containing it as ``host``."""
    subphrase_expr = (
        "substring_index(substring_index(phrase, ' ', last), ' ', -size) AS phrase"
    )
    subphrases = (
        counts.where("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS size")
        .selectExpr("*", "explode(sequence(size, n_words)) AS last")
        .selectExpr("lang", subphrase_expr, "count")
    )
    return aggregate(subphrases, ["lang", "phrase"], host="max(count)")


def _drop_absorbed_phrases(
    cuts: DataFrame,
    superphrase_counts: DataFrame,
    absorption_threshold: Fraction,
    num_shortlists: int,
) -> DataFrame:
    """Keep each unabsorbed phrase's lowest-scoring split, sharing a shuffle with shortlisting."""
    shortlist_expr = f"pmod(xxhash64(phrase), {num_shortlists}) AS shortlist"
    partitioned = (
        union_all([cuts, superphrase_counts])
        .selectExpr("*", shortlist_expr)
        .repartition(*_SHORTLIST_KEYS)
    )
    phrases = aggregate(
        partitioned, [*_SHORTLIST_KEYS, "phrase"], cut="min(cut)", host="max(host)"
    )
    numerator, denominator = absorption_threshold.as_integer_ratio()
    not_absorbed = f"host IS NULL OR {denominator} * host < {numerator} * cut.a"
    return phrases.where(not_absorbed).select(*_SHORTLIST_KEYS, "phrase", "cut.*")


def _rank_top_phrases(scored: DataFrame, top: int, num_shortlists: int) -> DataFrame:
    """Rank phrases with a multi-stage top-N so that no task sorts all of a language's phrases."""
    while num_shortlists > 1:
        top_phrases = top_n_per_group(scored, _SHORTLIST_KEYS, _RANK_ORDER, top)
        scored = with_columns(
            top_phrases, {"shortlist": f"shortlist DIV {_SHORTLISTS_PER_TASK}"}
        )
        num_shortlists = -(-num_shortlists // _SHORTLISTS_PER_TASK)
    rank_expr = f"bigint(row_number() OVER ({window(['lang'], _RANK_ORDER)})) AS rank"
    return scored.selectExpr("*", rank_expr).where(f"rank <= {top}")
