"""Find candidate groups of similar sets with Chosen Path (Christiani, Pagh, Sivertsen 2018).

Each set is represented by the tokens of its MinHash sketch. A run starts with all sets in one
bucket. Each bucket samples one or two sketch columns and creates a child bucket per token,
containing the sets that share it. The sampling rate is chosen so that two sets at the similarity
threshold are expected to collide in one child, while less similar sets quickly separate. A bucket
that is small, or too dense for splitting to separate its sets, is compared by brute force.

A large cluster of near-duplicates (a ``family``) would fill such a bucket in every run. Families
are therefore computed once up front, and each run only adds the non-members that collide with a
family's bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.arrays import mix64
from tablegate.llm.components import component_labels
from tablegate.llm.shingles import SKETCH_SIZE
from tablegate.llm.tasks import Columns, map_batches, rebatch_by_key
from tablegate.operators.relational import aggregate, union_all, with_columns
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.sources.scratch import materialize, materialize_result

# Path depth used to choose the initial number of runs. More runs are added if a path goes deeper.
_EXPECTED_DEPTH = 4

# A bucket is dense if its mean similarity reaches this fraction of the threshold.
_DENSE_FRACTION = 0.9
_DENSITY_COLUMNS = 32

# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_LOSS_FRACTION = 0.1

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search parameters. Recall is defined for a pair exactly at the threshold."""

    threshold: float
    target_recall: float
    small_bucket: int

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch columns for two sets to be compared exactly."""
        cdf = np.cumsum(self._agreement_chances())
        return int(
            np.searchsorted(cdf, _SKETCH_LOSS_FRACTION * (1 - self.target_recall))
        )

    def recall(self, runs: int, depth: int) -> float:
        """Return the probability of passing the sketch filter and colliding at depth in any run."""
        agreement = np.linspace(0, 1, SKETCH_SIZE + 1)
        collision_prob = 1.0
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        for _ in range(depth):
            child_prob = agreement * collision_prob
            collision_prob = 1 - (1 - child_prob) ** num_children * (
                1 - extra_child_prob * child_prob
            )
        detection_probs = self._agreement_chances() * (1 - (1 - collision_prob) ** runs)
        return float(detection_probs[self.least_agreement :].sum())

    def runs_for(self, depth: int) -> int:
        return next(
            runs for runs in count(1) if self.recall(runs, depth) >= self.target_recall
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def candidate_groups(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return overlapping groups of sets such that similar pairs share one with the target recall.

    ``sets`` is a materialized DataFrame of ``set_id`` and ``sketch``. The result has one row per
    ``group`` and member ``set_id``, with a representative member as ``leader``. Unless ``is_dense``
    is true, a group has at most ``search.small_bucket`` members.
    """
    families = materialize_result(lambda: _families(sets, search))
    sets_with_family = sets.select("set_id", "sketch").join(
        with_join_hint(families), "set_id", "left"
    )
    group_dfs = [_dense_group(families, "family", "family")]
    completed_runs = 0
    depths = [_EXPECTED_DEPTH]
    while (required_runs := search.runs_for(max(depths))) > completed_runs:
        search_fn = partial(
            _run_searches,
            sets_with_family,
            search,
            range(completed_runs, required_runs),
            depths,
        )
        group_dfs.append(materialize_result(search_fn))
        completed_runs = required_runs
    return union_all(group_dfs)


def _families(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Bucket sets by their last sketch token and assign a ``family`` to those in dense buckets."""
    buckets = sets.selectExpr("set_id", "sketch", f"sketch[{SKETCH_SIZE - 1}] AS path")
    sizes = aggregate(buckets, ["path"], size="count(*)")
    large_buckets = materialize(sizes.where(f"size > {search.small_bucket}"))
    if large_buckets.isEmpty():
        return sets.selectExpr("set_id", "set_id AS family").limit(0)
    members = materialize(
        join_salted(
            buckets, large_buckets, ["path"], sizes=large_buckets, salt="set_id"
        )
    )
    dense_buckets = materialize(_find_large_buckets(members, search).where("is_dense"))
    dense_members = join_salted(
        members.drop("size"),
        dense_buckets,
        ["path"],
        sizes=large_buckets,
        salt="set_id",
    )
    return aggregate(dense_members, ["set_id"], family="min(leader)")


def _run_searches(
    sets: DataFrame, search: SearchConfig, runs: range, depths: list[int]
) -> DataFrame:
    """Execute the runs together, level by level, and append the depth reached to ``depths``."""
    buckets, family_candidates = _build_first_level(sets, search, runs)
    small_dfs = [buckets.where(f"size <= {search.small_bucket}").drop("size")]
    dense_dfs = [family_candidates]
    buckets = buckets.where(f"size > {search.small_bucket}").drop("size")
    for depth in count(1):
        large_buckets = materialize(_find_large_buckets(buckets, search))
        dense_flags = large_buckets.selectExpr("collect_set(is_dense)").first()[0]
        if not dense_flags:
            small_dfs.append(buckets)
            break
        classified = materialize(
            join_salted(
                buckets, large_buckets, ["path"], large_buckets, "left", salt="set_id"
            )
        )
        small_dfs.append(classified.where("is_dense IS NULL").select(*buckets.columns))
        dense_dfs.append(_dense_group(classified.where("is_dense"), "path", "leader"))
        if all(dense_flags):
            break
        sparse_buckets = classified.where("NOT is_dense").select(*buckets.columns)
        buckets = materialize(_split(sparse_buckets, search.threshold))
    depths.append(depth)
    leaves = (
        union_all(small_dfs).repartition("path").sortWithinPartitions("path", "set_id")
    )
    compare_fn = partial(
        _group_similar_in_buckets, least_agreement=search.least_agreement
    )
    similar_groups = map_batches(
        leaves, compare_fn, "group bigint, leader bigint, set_id bigint"
    )
    return union_all(
        [similar_groups.selectExpr("*", "false AS is_dense"), *dense_dfs]
    ).distinct()


def _build_first_level(
    sets: DataFrame, search: SearchConfig, runs: range
) -> tuple[DataFrame, DataFrame]:
    """Return first-level buckets with no dominant family, and the non-members in the other buckets.

    Most buckets contain a single set or family and are pruned before any sketch is shuffled.
    """
    root_path_expr = f"explode(sequence({runs.start}L, {runs.stop - 1}L)) AS path"
    paths = _split(sets.selectExpr("*", root_path_expr), search.threshold).drop(
        "sketch"
    )
    is_dominant = (
        f"count(family) >= IF(count(*) > {search.small_bucket}, count(*) / 2, count(*))"
    )
    dominant_family = (
        f"IF({is_dominant} AND min(family) = max(family), min(family), NULL)"
    )
    shared_paths = materialize(
        aggregate(paths, ["path"], size="count(*)", ruler=dominant_family).where(
            "size > 1"
        )
    )
    collisions = join_salted(
        paths, shared_paths, ["path"], sizes=shared_paths, salt="set_id"
    )
    unresolved = collisions.where("ruler IS NULL OR family IS NULL")
    with_sketches = materialize(
        unresolved.join(sets.select("set_id", "sketch"), "set_id")
    )
    undominated = with_sketches.where("ruler IS NULL").select(
        "path", "set_id", "sketch", "size"
    )
    return undominated, _dense_group(
        with_sketches.where("ruler IS NOT NULL"), "ruler", "ruler"
    )


def _dense_group(members: DataFrame, group_col: str, leader_col: str) -> DataFrame:
    aliases = f"{group_col} AS group", f"{leader_col} AS leader"
    return members.selectExpr(*aliases, "set_id", "true AS is_dense")


def _split(buckets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to 1 / threshold child buckets on average. The path seeds the sampling."""
    num_children = f"int({1 / threshold}D + pmod(xxhash64(path), 65536) / 65536)"
    sketch_index = f"int(pmod(xxhash64(path, child), {SKETCH_SIZE}))"
    exploded = buckets.selectExpr("*", f"explode(sequence(1, {num_children})) AS child")
    return with_columns(
        exploded, {"path": f"xxhash64(path, child, sketch[{sketch_index}])"}
    ).drop("child")


def _find_large_buckets(buckets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the buckets larger than ``search.small_bucket``, with an ``is_dense`` flag.

    With a random sign assigned to each token, a column's squared mean sign estimates how often two
    sets match in that column, which is their mean similarity. A bucket is dense if this is near the
    threshold. It is also dense if it needs so few splits to become small that a typical pair would
    still collide in a leaf of some run, since splitting would then save no comparisons.
    """
    squared_means = (
        f"pow(avg((hash(sketch[{i}]) & 2) - 1), 2)" for i in range(_DENSITY_COLUMNS)
    )
    mean_similarity = (
        f"greatest(({' + '.join(squared_means)}) / {_DENSITY_COLUMNS}, 1e-9)"
    )
    dense_threshold = _DENSE_FRACTION * search.threshold
    # The largest child contains at most a fraction sqrt(mean_similarity) of the bucket's sets.
    num_splits = f"ceil(2 * ln({search.small_bucket} / size) / ln(least(alike, {dense_threshold})))"
    runs = search.runs_for(_EXPECTED_DEPTH)
    expected_collisions = f"{runs} * pow(alike / {search.threshold}, 1 + {num_splits})"
    bucket_stats = aggregate(
        buckets, ["path"], size="count(*)", leader="min(set_id)", alike=mean_similarity
    )
    is_dense = f"alike >= {dense_threshold} OR {expected_collisions} >= 1 AS is_dense"
    return bucket_stats.where(f"size > {search.small_bucket}").selectExpr("*", is_dense)


def _group_similar_in_buckets(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[Columns]:
    """Compare sketches pairwise in each small bucket and group matches by connected component."""
    for batch in rebatch_by_key(batches, "path", _ROWS_PER_BATCH):
        paths = batch["path"].to_numpy()
        set_ids = batch["set_id"].to_numpy()
        tokens = (
            batch["sketch"]
            .flatten()
            .to_numpy()
            .astype(np.uint8)
            .reshape(len(batch), -1)
        )
        left, right, rows = [], [], np.arange(len(batch))
        for offset in count(1):
            rows = rows[rows + offset < len(batch)]
            rows = rows[paths[rows] == paths[rows + offset]]
            agreement = (tokens[rows] == tokens[rows + offset]).sum(
                axis=1, dtype=np.uint8
            )
            left.append(rows[agreement >= least_agreement])
            right.append(left[-1] + offset)
            if not len(rows):
                break
        labels = component_labels(
            len(batch), np.concatenate(left), np.concatenate(right)
        )
        # Derive each group id from its members so groups can be deduplicated across runs.
        group_ids = np.zeros(len(batch), np.uint64)
        np.add.at(group_ids, labels, mix64(set_ids.view(np.uint64)))
        has_match = np.bincount(labels)[labels] > 1
        yield {
            "group": group_ids[labels[has_match]].view(np.int64),
            "leader": set_ids[labels[has_match]],
            "set_id": set_ids[has_match],
        }
