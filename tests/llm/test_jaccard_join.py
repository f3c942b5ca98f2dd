"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tablegate.errors import ConfigurationError
from tablegate.llm import jaccard_join, plans
from tablegate.llm.chosen_path import SearchConfig, candidate_groups
from tablegate.llm.components import component_labels, component_roots
from tablegate.llm.jaccard_join import (
    SimilarityJoinPolicy,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tablegate.llm.set_tiles import tiled
from tablegate.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
)


def find_similar_pairs(rows):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1))} for w in words
    ]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if 5 * intersection_size >= 4 * (
            union_size := len(left) + len(right) - intersection_size
        ):
            yield i, j, intersection_size / union_size


def compute_expected_clusters(rows):
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j, _ in find_similar_pairs(rows):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    for (doc_id, _), members, degree in zip(rows, clusters, degrees, strict=True):
        ids = (rows[member][0] for member in members)
        yield doc_id, min(ids, key=lambda i: math.inf if i is None else i), degree


def perturb_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def families():
    """Build dense, sparse and chained clusters, exact duplicates, and overlapping non-matches."""
    chain = generate_prose(3, 600).split()
    texts = [perturb_text(generate_prose(1, 300), i, 1) for i in range(40)]
    texts += [perturb_text(generate_prose(2, 200), i, 1 + i % 5) for i in range(60)]
    texts += [" ".join(chain[pos : pos + 204]) for pos in range(0, 390, 13)]
    texts += [generate_prose(1, 300)] * 20 + [
        "Two words",
        "two  WORDS",
        "two words more",
    ]
    texts += [
        f"{generate_prose(4, 60)} {generate_prose(100 + i, 60)}" for i in range(40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force_with_small_buckets_and_blocks(spark, at_any_size):
    rows = families() + EDGE_CASE_ROWS
    result_df = similarity_classes(
        documents(spark, rows), SimilarityJoinPolicy(small_bucket=24, block_sets=8)
    )
    assert_multiset_equal(result_df.collect(), compute_expected_clusters(rows))


def test_pairs_at_exact_threshold_meet_target_recall(spark):
    rows = []
    for i in range(400):
        words = [f"w{i}x{k}" for k in range(54)]
        rows += [
            (3 * i + k, " ".join(words[:size])) for k, size in enumerate([54, 44, 35])
        ]
    rows += [(5000, rows[0][1])]
    actual = set(map(tuple, similar_pairs(documents(spark, rows)).collect()))
    expected = {(3 * i + 1, 3 * i, 0.8) for i in range(400)} | {(5000, 0, 1.0)}
    assert actual <= expected and len(actual) >= 0.999 * len(expected)


def test_single_edit_cluster_scales_linearly_without_tiling(spark, monkeypatch):
    def assert_no_tiles(*args):
        tiles_df = tiled(*args)
        assert tiles_df.isEmpty()
        return tiles_df

    def spy_candidate_groups(*args):
        groups_df = candidate_groups(*args)
        membership_counts.append(groups_df.count())
        return groups_df

    monkeypatch.setattr(jaccard_join, "tiled", assert_no_tiles)
    monkeypatch.setattr(jaccard_join, "candidate_groups", spy_candidate_groups)
    text = generate_prose(1, 104)
    sizes = [2000, 4000]
    membership_counts = []
    for size in sizes:
        docs_df = documents(spark, [(i, perturb_text(text, i, 1)) for i in range(size)])
        assert_multiset_equal(
            similarity_classes(docs_df).collect(),
            [(i, 0, size - 1) for i in range(size)],
        )
    assert (
        membership_counts[0] < 2 * sizes[0]
        and membership_counts[1] < 2.1 * membership_counts[0]
    )


@pytest.mark.parametrize("small_bucket", [20, 1024])
def test_distance_ring_pruning_matches_brute_force(spark, small_bucket):
    text = generate_prose(7, 400)
    texts = [
        text,
        *(perturb_text(text, i, 1 + i % 16 * (i % 3 == 0)) for i in range(240)),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    policy = SimilarityJoinPolicy(small_bucket=small_bucket, block_sets=30)
    result_df = similarity_classes(
        add_conflicting_columns(documents(spark, rows)), policy
    )
    assert_multiset_equal(result_df.collect(), compute_expected_clusters(rows))


def test_required_runs_increase_with_path_depth():
    config = SearchConfig(threshold=0.8, target_recall=0.999, small_bucket=10)
    assert config.recall(runs=1, depth=1) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=1e-3
    )
    assert config.runs_for(1) < config.runs_for(4) < config.runs_for(12)
    assert (
        SearchConfig(threshold=1, target_recall=0.999, small_bucket=10).runs_for(9) == 1
    )
    with pytest.raises(ConfigurationError):
        SimilarityJoinPolicy(target_recall=1)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = families() + EDGE_CASE_ROWS
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert set(map(tuple, deduped_rows)) <= set(rows) and not list(
        find_similar_pairs(deduped_rows)
    )
    cluster_ids = {cluster_id for _, cluster_id, _ in compute_expected_clusters(rows)}
    assert_multiset_equal(
        [row[:1] for row in deduped_rows],
        [(doc_id,) for doc_id in [*cluster_ids, 9005]],
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(60, 99)),
    ]
    assert component_labels(100, *np.array(edges).T).tolist() == [0] * 60 + [60] * 40
    edges_df = create_local_df(
        spark, [sorted(edge) for edge in edges], "parent bigint, node bigint"
    )
    expected = [(node, 0 if node < 60 else 60) for node in range(100) if node % 60]
    assert_multiset_equal(component_roots(edges_df).collect(), expected)


def test_job_matches_brute_force(spark, data_dir):
    result_df = plans.jaccard_join(spark, data_dir)
    assert_multiset_equal(
        result_df.collect(), compute_expected_clusters(read_table_rows(data_dir))
    )
