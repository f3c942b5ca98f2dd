"""Executor-side random forest functions: histogram aggregation, split selection and scoring.

This module is pickled by value with each task, so it imports nothing from its package.

A split is encoded as ``feature * BINS + bin`` and routes rows in higher bins to the right child.
Nodes are indexed from 0 within a level, and the children of node n at level l are n and n + 2 ** l.

A node's full histogram counts its rows by bin for all features, not just its candidate features.
This allows histogram subtraction: only the smaller child has to be counted, and its sibling's
histogram is the parent's minus the smaller child's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BINS = 32
NO_SPLIT = -1

# Maximum bin combinations in a bundle, a group of features counted jointly in a full histogram.
COMBINATIONS = 64

COUNTS_SCHEMA = "tree bigint, counts binary"
SPLITS_SCHEMA = "tree bigint, cuts array<bigint>, gains array<double>, children array<array<double>>"

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 40_000

# Smaller gains are floating-point rounding error.
_MIN_GAIN = 1e-14

# Maps 16 random bits to a Poisson(1) bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ForestSpec:
    """Forest configuration, fixed before training. All randomness is derived from the seed."""

    trees: int
    least_leaf_rows: int
    seed: int
    label_weights: np.ndarray
    thresholds: Sequence[np.ndarray]

    def copies(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count for a tree, derived from its random 64-bit hash."""
        mixed_hashes = row_hashes.view(np.uint64) * self._odd_factors[tree]
        mixed_hashes >>= 48
        return _POISSON_LOOKUP.take(mixed_hashes.view(np.int64), mode="wrap")

    def tried(self, tree: int, level: int) -> np.ndarray:
        """Return the candidate feature indices for a level, with one row per node."""
        width = len(self.thresholds)
        shuffled = self._random(tree, level + 1).random((2**level, width)).argsort()
        return shuffled[:, : feature_subset_size(width)]

    def impurity(self, labels: np.ndarray) -> np.ndarray:
        """Return the weighted Gini impurity of each pair of label counts, or 0 if both are 0."""
        weighted_counts = labels * self.label_weights
        return (
            2
            * weighted_counts.prod(-1)
            / np.maximum(weighted_counts.sum(-1) ** 2, 1e-300)
        )

    @cached_property
    def bundles(self) -> list[dict[int, int]]:
        """Groups of jointly counted features, each mapping feature index to number of bins."""
        bundles: list[dict[int, int]] = []
        bins_per_feature = [len(thresholds) + 1 for thresholds in self.thresholds]
        for feature, num_bins in sorted(
            enumerate(bins_per_feature), key=lambda entry: -entry[1]
        ):
            eligible_bundles = [
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * num_bins <= COMBINATIONS
            ]
            if eligible_bundles:
                eligible_bundles[0][feature] = num_bins
            else:
                bundles.append({feature: num_bins})
        return bundles

    @cached_property
    def _odd_factors(self) -> np.ndarray:
        return self._random(0, 0).integers(2**64, size=self.trees, dtype=np.uint64) | 1

    def _random(self, tree: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([tree, stream_id, self.seed % 2**64])


def feature_subset_size(width: int) -> int:
    """Return the number of candidate features per node, given ``width`` features in total."""
    return math.ceil(math.sqrt(width))


def count_rows(
    design: ForestSpec, levels: Sequence[np.ndarray], batches: Batches
) -> Batches:
    """Count each tree's sampled rows by candidate feature, node, bin and label.

    Input rows hold the features, the label and a row hash. ``levels`` holds the splits chosen so
    far, indexed by tree and node. The output follows ``COUNTS_SCHEMA``.
    """
    candidate_features = [
        design.tried(tree, len(levels)).T for tree in range(design.trees)
    ]
    counts = np.zeros(
        (design.trees, len(candidate_features[0]), 2 ** len(levels) * BINS * 2)
    )
    for block in _iter_blocks(batches):
        bins, labels, row_hashes, right_masks = _bin_block(design, block)
        cells = (2 * bins + labels).ravel()
        for tree, tree_counts in enumerate(counts):
            bootstrap_counts = design.copies(tree, row_hashes)
            row_indices = np.flatnonzero(bootstrap_counts > 0)
            # All indices are in range; "wrap" is used because it is the fastest mode.
            weights = bootstrap_counts.take(row_indices, mode="wrap").astype(float)
            node_indices, _ = _route_rows_to_nodes(
                right_masks, [splits[tree] for splits in levels]
            )
            sampled_nodes = node_indices.take(row_indices, mode="wrap").astype(np.intp)
            node_offsets = sampled_nodes * (BINS * 2)
            for histogram, feature_offsets in zip(
                tree_counts, candidate_features[tree] * len(block), strict=True
            ):
                flat_indices = feature_offsets[sampled_nodes]
                flat_indices += row_indices
                np.add(
                    node_offsets,
                    cells.take(flat_indices, mode="wrap"),
                    out=flat_indices,
                )
                np.add.at(histogram, flat_indices, weights)
    for tree, tree_counts in enumerate(counts):
        yield pa.record_batch({"tree": [tree], "counts": [tree_counts.tobytes()]})


def count_smaller_children(
    design: ForestSpec,
    levels: Sequence[np.ndarray],
    left_is_smaller: np.ndarray,
    batches: Batches,
) -> Batches:
    """Yield per-tree full histograms for the smaller child of each split in the latest level.

    Counts the root if there are no levels yet. Histograms are indexed by bundle, node, bin
    combination and label. The input is as for ``count_rows``; the output follows ``COUNTS_SCHEMA``.
    """
    num_parents = levels[-1].shape[1] if levels else 1
    counts = np.zeros(
        (design.trees, len(design.bundles), num_parents * COMBINATIONS * 2)
    )
    for block in _iter_blocks(batches):
        bins, labels, row_hashes, right_masks = _bin_block(design, block)
        bundle_bins = [
            np.ravel_multi_index(bins[[*bundle]], [*bundle.values()])
            for bundle in design.bundles
        ]
        cells = 2 * np.array(bundle_bins, np.uint8) + labels
        for tree, tree_counts in enumerate(counts):
            if levels:
                node_indices, node_masks = _route_rows_to_nodes(
                    right_masks, [splits[tree] for splits in levels[:-1]]
                )
                child_masks = right_masks[levels[-1][tree]]
                child_masks ^= np.uint8(255) * left_is_smaller[tree][:, None]
                child_masks &= node_masks
                in_smaller_child = np.unpackbits(
                    np.bitwise_or.reduce(child_masks), count=len(block)
                )
                row_indices = np.flatnonzero(in_smaller_child.view(bool))
            else:
                node_indices = np.zeros(len(block), np.uint8)
                row_indices = np.arange(len(block))
            bootstrap_counts = design.copies(
                tree, row_hashes.take(row_indices, mode="wrap")
            )
            sampled_indices = np.flatnonzero(bootstrap_counts > 0)
            row_indices = row_indices.take(sampled_indices, mode="wrap")
            weights = bootstrap_counts.take(sampled_indices, mode="wrap").astype(float)
            node_offsets = node_indices.take(row_indices, mode="wrap").astype(np.intp)
            node_offsets *= COMBINATIONS * 2
            for histogram, bundle_cells in zip(tree_counts, cells, strict=True):
                np.add.at(
                    histogram,
                    node_offsets + bundle_cells.take(row_indices, mode="wrap"),
                    weights,
                )
    for tree, tree_counts in enumerate(counts):
        yield pa.record_batch({"tree": [tree], "counts": [tree_counts.tobytes()]})


def complete_census(
    design: ForestSpec, left_is_smaller: np.ndarray, batches: Batches
) -> Batches:
    """Yield per-tree full histograms for a whole level, using histogram subtraction.

    The input is the union of the ``count_smaller_children`` output and the previous level's
    histograms, distinguished by ``is_parent``. The output follows ``COUNTS_SCHEMA``.
    """
    child_histograms, parent_histograms = {}, {}
    for batch in batches:
        for tree, counts, is_parent in zip(*batch.columns, strict=True):
            totals = parent_histograms if is_parent.as_py() else child_histograms
            partial_counts = np.frombuffer(counts.as_py()).reshape(
                len(design.bundles), -1, COMBINATIONS * 2
            )
            totals[tree.as_py()] = totals.get(tree.as_py(), 0) + partial_counts
    for tree, histograms in child_histograms.items():
        if tree in parent_histograms:
            left_counts = np.where(
                left_is_smaller[tree][:, None],
                histograms,
                parent_histograms[tree] - histograms,
            )
            histograms = np.concatenate(
                [left_counts, parent_histograms[tree] - left_counts], axis=1
            )
        yield pa.record_batch({"tree": [tree], "counts": [histograms.tobytes()]})


def choose_from_census(design: ForestSpec, level: int, batches: Batches) -> Batches:
    """Select splits as ``choose_cuts`` does, from the full histograms of ``complete_census``."""
    nodes = np.arange(2**level)
    for batch in batches:
        for tree, counts in zip(
            batch["tree"].to_pylist(), batch["counts"], strict=True
        ):
            histograms = np.frombuffer(counts.as_py()).reshape(
                -1, len(nodes), COMBINATIONS, 2
            )
            feature_counts = np.zeros((len(design.thresholds), len(nodes), BINS, 2))
            for bundle, bundle_counts in zip(design.bundles, histograms, strict=True):
                bins_per_feature = [*bundle.values()]
                joint_counts = bundle_counts[:, : math.prod(bins_per_feature)].reshape(
                    len(nodes), -1, 2
                )
                for position, (feature, num_bins) in enumerate(bundle.items()):
                    reshaped_counts = joint_counts.reshape(
                        len(nodes),
                        math.prod(bins_per_feature[:position]),
                        num_bins,
                        -1,
                        2,
                    )
                    feature_counts[feature, :, :num_bins] = reshaped_counts.sum((1, 3))
            candidate_counts = feature_counts[
                design.tried(tree, level).T, nodes
            ].tobytes()
            counts_batch = pa.record_batch(
                {"tree": [tree], "counts": [candidate_counts]}
            )
            yield from choose_cuts(design, level, iter([counts_batch]))


def choose_cuts(design: ForestSpec, level: int, batches: Batches) -> Batches:
    """Sum each tree's ``COUNTS_SCHEMA`` rows and yield each node's best split as ``SPLITS_SCHEMA``.

    ``children`` holds the label counts of the next level's nodes.
    """
    totals, nodes = {}, np.arange(2**level)
    for batch in batches:
        for tree, counts in zip(
            batch["tree"].to_pylist(), batch["counts"], strict=True
        ):
            totals[tree] = totals.get(tree, 0) + np.frombuffer(counts.as_py())
    for tree, counts in totals.items():
        histograms = counts.reshape(-1, len(nodes), BINS, 2).swapaxes(0, 1)
        left_counts = histograms.cumsum(2).reshape(len(nodes), -1, 2)
        parent_counts = left_counts[:, -1:]
        child_counts = np.array([left_counts, parent_counts - left_counts])
        child_fractions = (child_counts @ design.label_weights) / np.maximum(
            parent_counts @ design.label_weights, 1e-300
        )
        gains = design.impurity(parent_counts) - (
            child_fractions * design.impurity(child_counts)
        ).sum(0)
        gains[child_counts.sum(-1).min(0) < design.least_leaf_rows] = 0
        best_indices = gains.argmax(1)
        best_gains = gains.max(1)
        splits = (
            design.tried(tree, level)[nodes, best_indices // BINS] * BINS
            + best_indices % BINS
        )
        yield pa.record_batch(
            {
                "tree": [tree],
                "cuts": [np.where(best_gains > _MIN_GAIN, splits, NO_SPLIT)],
                "gains": [best_gains],
                "children": [
                    child_counts[:, nodes, best_indices].reshape(-1, 2).tolist()
                ],
            }
        )


def vote(
    design: ForestSpec,
    levels: Sequence[np.ndarray],
    shares: np.ndarray,
    inputs: Sequence[pa.Array],
) -> pa.Array:
    """Predict each row's class 1 probability by soft voting.

    ``shares`` holds the class probabilities by tree and final node. As in MLlib, the trees are
    summed in order, and missing feature values are routed to the right child.
    """
    _, right_masks = _bin_inputs(
        design, [column.to_numpy(zero_copy_only=False) for column in inputs]
    )
    votes = np.zeros((len(inputs[0]), 2))
    for tree, leaf_probabilities in enumerate(shares):
        node_indices, _ = _route_rows_to_nodes(
            right_masks, [splits[tree] for splits in levels]
        )
        votes += leaf_probabilities.take(
            node_indices[: len(votes)], axis=0, mode="wrap"
        )
    return pa.array(votes[:, 1] / votes.sum(1))


def _bin_block(design: ForestSpec, block: pa.Table) -> tuple[np.ndarray, ...]:
    """Return bins by feature, labels, row hashes and per-split bitmasks of rows routed right."""
    *inputs, labels, row_hashes = (column.to_numpy() for column in block.columns)
    if not (np.isfinite(inputs).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("a forest needs finite inputs and labels of 0 or 1")
    bins, right_masks = _bin_inputs(design, inputs)
    return bins, labels.astype(np.uint8), row_hashes, right_masks


def _bin_inputs(
    design: ForestSpec, inputs: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    # With so few thresholds, comparing against all of them is faster than a binary search.
    pairs = zip(inputs, design.thresholds, strict=True)
    bins = np.array(
        [
            (~(values <= thresholds[:, None])).sum(0, np.uint8)
            for values, thresholds in pairs
        ]
    )
    bin_indices = np.arange(BINS, dtype=np.uint8)[:, None]
    return bins, np.concatenate(
        [np.packbits(feature_bins > bin_indices, axis=1) for feature_bins in bins]
    )


def _route_rows_to_nodes(
    right_masks: np.ndarray, levels: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node index and a packed bitmask of each node's rows."""
    node_masks = np.empty((2 ** len(levels), right_masks.shape[1]), np.uint8)
    node_masks[0] = 255
    node_indices = np.zeros(
        8 * right_masks.shape[1], np.min_scalar_type(len(node_masks) - 1)
    )
    for splits in levels:
        left = node_masks[: len(splits)]
        right = node_masks[len(splits) : 2 * len(splits)]
        np.bitwise_and(left, right_masks[splits], out=right)
        left ^= right
        node_indices += np.unpackbits(
            np.bitwise_or.reduce(right)
        ) * node_indices.dtype.type(len(splits))
    return node_indices, node_masks


def _iter_blocks(batches: Batches) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
