"""Histogram-based random forest training for large tables, with one scan per tree level.

During training, MLlib stores a bootstrap count and a node ID for every row and tree, which takes
kilobytes per row. Here tasks recompute both in each scan, and only histograms are shuffled. The
algorithm follows MLlib: a Poisson bootstrap of all rows per tree, 32 bins, sqrt(num_features)
candidate features per node, and Gini impurity. The result is a standard MLlib model that can be
saved and applied as usual.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablegate.models import forest_tasks
from tablegate.models.forest_tasks import (
    BINS,
    SPLITS_SCHEMA,
    COMBINATIONS,
    COUNTS_SCHEMA,
    NO_SPLIT,
    ForestSpec,
)
from tablegate.session import collect_bounded, create_local_df
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize, create_scratch_folder, scratch_scope

cloudpickle.register_pickle_by_value(forest_tasks)

# As in MLlib, bin thresholds are quantiles of a sample of roughly this many rows.
_BINNING_SAMPLE_ROWS = 10_000

# Each task holds a whole level's histograms in memory and visits every tree node to route its rows.
_MAX_HISTOGRAM_CELLS = 2**25
_MAX_DEPTH = 10

# Histogram subtraction counts at most half of the rows, but covers all features and materializes
# the histograms at every level.
_MAX_BUNDLES_PER_SAMPLED_FEATURE = 2
_LEAST_CENSUS_ROWS = 3_000_000

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class BatchScoringForestModel(RandomForestClassificationModel):
    """A random forest model that adds vectorized scoring to MLlib's row-by-row tree traversal."""

    vote: Callable[[Sequence[pa.Array]], pa.Array]

    def probability(self, feature_cols: Sequence[Column]) -> Column:
        """Return exactly the class 1 probability ``transform`` gives for these double columns."""
        vote = self.vote

        @F.arrow_udf("double")
        def forest_vote(*batch: pa.Array) -> pa.Array:
            return vote(batch)

        return forest_vote(*feature_cols)


def can_fit_forest(forest: RandomForestClassifier, width: int) -> bool:
    """Check that the depth and last-level histograms for ``width`` features meet task limits."""
    depth = forest.getMaxDepth()
    num_cells = (
        forest.getNumTrees() * 2**depth * forest_tasks.feature_subset_size(width) * BINS
    )
    return depth <= _MAX_DEPTH and num_cells <= _MAX_HISTOGRAM_CELLS


def fit_forest(
    forest: RandomForestClassifier,
    rows: DataFrame,
    feature_exprs: Sequence[str],
    label_counts: Sequence[int],
) -> BatchScoringForestModel:
    """Fit a class-balanced forest on SQL feature expressions, using the estimator's params.

    A row's position in its partition determines which trees sample it.
    """
    spark = rows.sparkSession
    num_rows = sum(label_counts)
    num_trees = forest.getNumTrees()
    row_hash = F.xxhash64(F.lit(forest.getSeed()), F.monotonically_increasing_id())
    select_exprs = [
        f"double({sql}) AS _input_{i}" for i, sql in enumerate(feature_exprs)
    ]
    with scratch_scope():
        hashed_df = materialize(rows.withColumn("_draw", row_hash))
        sample_df = hashed_df.where(
            f"pmod(xxhash64(_draw), {num_rows}) < {_BINNING_SAMPLE_ROWS}"
        ).selectExpr(*select_exprs)
        sample_values = np.array(
            collect_bounded(sample_df, 2 * _BINNING_SAMPLE_ROWS, "sampled rows"), float
        )
        design = ForestSpec(
            num_trees,
            forest.getMinInstancesPerNode(),
            forest.getSeed(),
            num_rows / (2 * np.maximum(label_counts, 1)),
            list(map(_compute_bin_thresholds, sample_values.T)),
        )
        encoded = hashed_df.selectExpr(*select_exprs, forest.getLabelCol(), "_draw")
        depth = forest.getMaxDepth()
        fit_levels = (
            _fit_levels_by_subtraction
            if _should_use_histogram_subtraction(design, depth, num_rows)
            else _levels_by_tries
        )
        levels = fit_levels(design, encoded, depth)
        nodes_by_tree = [
            _build_node_data(design, tree) for tree in zip(*levels, strict=True)
        ]
        model = _to_mllib_model(spark, forest, len(feature_exprs), nodes_by_tree)
    leaf_probabilities = np.array(
        [_leaf_class_probabilities(tree, depth) for tree in nodes_by_tree]
    )
    model.vote = partial(
        forest_tasks.vote, design, _splits_by_level(levels), leaf_probabilities
    )
    return model


def _should_use_histogram_subtraction(
    design: ForestSpec, depth: int, size: int
) -> bool:
    num_bundles = len(design.bundles)
    subset_size = forest_tasks.feature_subset_size(len(design.thresholds))
    num_cells = design.trees * 2 ** (depth - 1) * num_bundles * COMBINATIONS
    is_narrow = num_bundles <= _MAX_BUNDLES_PER_SAMPLED_FEATURE * subset_size
    return (
        size >= _LEAST_CENSUS_ROWS and is_narrow and num_cells <= _MAX_HISTOGRAM_CELLS
    )


def _levels_by_tries(
    design: ForestSpec, encoded: DataFrame, depth: int
) -> list[list[Row]]:
    """Return each level's ``SPLITS_SCHEMA`` rows from candidate feature histograms of all rows."""
    levels = []
    for level in range(depth):
        counts_df = encoded.mapInArrow(
            partial(forest_tasks.count_rows, design, _splits_by_level(levels)),
            COUNTS_SCHEMA,
        )
        choose_splits = partial(forest_tasks.choose_cuts, design, level)
        levels.append(
            sorted(
                _repartition_by_tree(design, counts_df)
                .mapInArrow(choose_splits, SPLITS_SCHEMA)
                .collect()
            )
        )
    return levels


def _fit_levels_by_subtraction(
    design: ForestSpec, encoded: DataFrame, depth: int
) -> list[list[Row]]:
    """Return the same splits as ``_levels_by_tries``, using histogram subtraction.

    Only the smaller child of each split is counted, across all features.
    """
    levels = []
    histograms_df = None
    left_is_smaller = np.empty(0, bool)
    for level in range(depth):
        count_children = partial(
            forest_tasks.count_smaller_children,
            design,
            _splits_by_level(levels),
            left_is_smaller,
        )
        counts_df = encoded.mapInArrow(count_children, COUNTS_SCHEMA).selectExpr(
            "*", "false AS is_parent"
        )
        if histograms_df is not None:
            counts_df = counts_df.union(histograms_df.selectExpr("*", "true"))
        complete_histograms = partial(
            forest_tasks.complete_census, design, left_is_smaller
        )
        histograms_df = materialize(
            _repartition_by_tree(design, counts_df).mapInArrow(
                complete_histograms, COUNTS_SCHEMA
            )
        )
        choose_splits = partial(forest_tasks.choose_from_census, design, level)
        levels.append(
            sorted(histograms_df.mapInArrow(choose_splits, SPLITS_SCHEMA).collect())
        )
        left_counts, right_counts = np.hsplit(
            np.sum([tree.children for tree in levels[-1]], axis=2), 2
        )
        # A node without a split routes all of its rows to the left child.
        left_is_smaller = (left_counts < right_counts) & (
            _splits_by_level(levels)[-1] != NO_SPLIT
        )
    return levels


def _splits_by_level(levels: Sequence[Sequence[Row]]) -> list[np.ndarray]:
    return [np.array([tree.cuts for tree in level_rows]) for level_rows in levels]


def _repartition_by_tree(design: ForestSpec, counts: DataFrame) -> DataFrame:
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    return counts.repartition(min(design.trees, parallelism), "tree")


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, using equal-frequency binning if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    # When one value spans several bins, shift the duplicate thresholds to neighbouring values.
    offsets = np.arange(BINS - 1)
    quantile_indices = np.searchsorted(
        counts.cumsum(), (offsets + 1) * len(values) / BINS
    )
    return midpoints[
        np.maximum.accumulate(quantile_indices - offsets).clip(max=len(distinct) - BINS)
        + offsets
    ]


def _build_node_data(design: ForestSpec, levels: Sequence[Row]) -> list[tuple]:
    """Build a tree's ``nodeData`` in preorder, merging same-class sibling leaves as MLlib does."""

    def build_subtree(
        node_id: int, level: int, node_index: int, label_counts: np.ndarray
    ) -> list[tuple]:
        weighted_counts = label_counts * design.label_weights
        prediction = float(weighted_counts.argmax())
        impurity = float(design.impurity(label_counts))
        node_fields = (
            node_id,
            prediction,
            impurity,
            weighted_counts.tolist(),
            int(label_counts.sum()),
        )
        leaf = [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
        if level == len(levels) or levels[level].cuts[node_index] == NO_SPLIT:
            return leaf
        _, splits, gains, child_counts = levels[level]
        right_index = node_index + 2**level
        left = build_subtree(
            node_id + 1, level + 1, node_index, np.array(child_counts[node_index])
        )
        right = build_subtree(
            node_id + 1 + len(left),
            level + 1,
            right_index,
            np.array(child_counts[right_index]),
        )
        if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
            return leaf
        feature, split_bin = divmod(splits[node_index], BINS)
        split = feature, [design.thresholds[feature][split_bin]], -1
        return [
            (*node_fields, gains[node_index], left[0][0], right[0][0], split),
            *left,
            *right,
        ]

    return build_subtree(0, 0, 0, np.sum(levels[0].children, axis=0))


def _leaf_class_probabilities(nodes: Sequence[tuple], depth: int) -> np.ndarray:
    """Return, for each node position at ``depth``, the class probabilities of its covering leaf."""
    probabilities = np.zeros((2**depth, 2))
    stack = [(0, 0, 0)]
    while stack:
        node_id, level, node_index = stack.pop()
        _, _, _, weighted_counts, _, _, left, right, _ = nodes[node_id]
        if left >= 0:
            stack += [
                (left, level + 1, node_index),
                (right, level + 1, node_index + 2**level),
            ]
        elif any(weighted_counts):
            probabilities[node_index :: 2**level] = np.divide(
                weighted_counts, np.sum(weighted_counts)
            )
    return probabilities


def _to_mllib_model(
    spark: SparkSession,
    forest: RandomForestClassifier,
    width: int,
    trees: list[list[tuple]],
) -> BatchScoringForestModel:
    """Save the trees in MLlib's format and load them, as MLlib has no other way to import trees."""

    def build_metadata(
        model_type: str, uid: str, params: dict, **dimensions: int
    ) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        base_metadata = {
            "class": class_name,
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {"impurity": "gini"}}
        return json.dumps(base_metadata | param_maps | dimensions)

    model_path = create_scratch_folder(spark)
    params = {p.name: forest.getOrDefault(p) for p in forest.params if forest.isSet(p)}
    dimensions = {"numFeatures": width, "numClasses": 2, "numTrees": len(trees)}
    metadata_json = build_metadata("RandomForest", forest.uid, params, **dimensions)
    Location(spark, f"{model_path}/metadata/part-00000").write_text(metadata_json)
    tree_metadata = [
        (n, build_metadata("DecisionTree", f"tree_{n}", {}), 1.0)
        for n in range(len(trees))
    ]
    nodes = [(n, node) for n, tree in enumerate(trees) for node in tree]
    tables = {
        "treesMetadata": create_local_df(
            spark, tree_metadata, "_1 int, _2 string, _3 double"
        ),
        "data": create_local_df(spark, nodes, _NODE_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{model_path}/{name}")
    java_model = getattr(spark._jvm, json.loads(metadata_json)["class"]).load(
        model_path
    )
    return forest._copyValues(BatchScoringForestModel(java_model))
