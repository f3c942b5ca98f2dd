"""Compare sets in candidate groups by exact Jaccard similarity, without a row for every pair.

Each set belongs to one cluster, identified by ``home``, the representative of one of its groups. A
small cluster is a single cell. A large one has a centroid (the shingles present in most of its
sets) and one cell per ring of Jaccard distance from it. By the triangle inequality, all pairs from
two inner rings are similar and can be counted from ring sizes, while no pairs from two distant
rings are. Other cells that share a group are split into blocks of bounded size. Two blocks form a
tile, whose pairs are compared by matrix multiplication. No pair is compared twice, tight clusters
take linear work, and loose clusters are distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.arrays import list_offsets, offsets_to_row_indices, run_offsets
from tablegate.llm.tasks import Columns, map_batches, rebatch_by_key
from tablegate.operators.relational import aggregate, compute_once
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.sources.scratch import materialize

# When sizing blocks, each set is weighted by its shingle count divided by this, rounded up.
_SHINGLES_PER_SET = 1024
_COLUMNS_PER_BATCH = 2048

# Number of rings spanning the maximum Jaccard distance between two similar sets.
_RINGS = 4


@dataclass(frozen=True)
class Links:
    """The similar pairs of a tile, as row indices into ``sets``, which is ordered by ``node``."""

    sets: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def assign_cells(
    members: DataFrame, max_distance: Fraction, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each member a ``cell`` and return the materialized assignments and per-cell totals.

    ``members`` must be materialized, with ``set_id``, ``home``, ``node``, ``copies``, ``shingles``
    and ``n_shingles``. ``max_distance`` is 1 minus the similarity threshold; 0 disables rings.
    """
    rows = members.selectExpr("*", f"ceil(n_shingles / {_SHINGLES_PER_SET}) AS load")
    clusters = aggregate(rows, ["home"], size="count(*)", load="sum(load)")
    large_clusters = materialize(clusters.where(f"load > {block_size}").drop("load"))
    ring_expr = "bigint(NULL)"
    if max_distance and not large_clusters.isEmpty():
        rows = join_salted(
            rows,
            _compute_centroids(members, large_clusters),
            ["home"],
            large_clusters,
            "left",
            salt="set_id",
        )
        rows = compute_once(
            rows, {"shared": "array_size(array_intersect(centre, shingles)) + 0L"}
        )
        union_size = "(n_shingles + array_size(centre) - shared)"
        scaled_distance = (
            f"{_RINGS * max_distance.denominator} * ({union_size} - shared)"
        )
        ring_expr = f"({scaled_distance} + {max_distance.numerator} * {union_size} - 1) DIV ({max_distance.numerator} * {union_size})"
    with_rings = rows.selectExpr(
        "set_id", "node", "copies", "load", "home", f"{ring_expr} AS ring"
    )
    assignments = materialize(
        with_rings.selectExpr("*", "xxhash64(home, ring) AS cell")
    )
    totals = {
        "size": "count(*)",
        "load": "sum(load)",
        "total": "sum(copies)",
        "first": "min(node)",
    }
    return assignments, materialize(
        aggregate(assignments, ["cell", "home", "ring"], **totals)
    )


def links_in_rings(assignments: DataFrame, cells: DataFrame) -> DataFrame:
    """Count each node's ``links`` implied by ring bounds; ``parent`` is the minimum linked node."""
    inner_cells = cells.where(f"ring <= {_RINGS}")
    neighbours = inner_cells.selectExpr(
        "home", "total", "first", f"explode(sequence(0, {_RINGS} - ring)) ring"
    )
    by_ring = aggregate(
        neighbours, ["home", "ring"], reached="sum(total)", parent="min(first)"
    )
    by_cell = by_ring.selectExpr("xxhash64(home, ring) AS cell", "reached", "parent")
    members = assignments.where(f"ring <= {_RINGS}")
    return join_salted(
        members, by_cell, ["cell"], sizes=cells, salt="set_id"
    ).selectExpr(
        "node", "parent", f"reached - IF(2 * ring <= {_RINGS}, copies, 0) AS links"
    )


def _compute_centroids(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each cluster's centroid: the shingles present in more than half of its sets.

    A centroid is always smaller than twice the cluster's mean set size.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = batch.select(["home", "size"]).take(
                offsets_to_row_indices(list_offsets(batch["shingles"]))
            )
            exploded = pa.table(sets).append_column(
                "shingle", batch["shingles"].flatten()
            )
            counts = exploded.group_by(group_keys, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield {name: counts[name].combine_chunks() for name in counts.column_names}

    group_keys = ["home", "size", "shingle"]
    cluster_members = join_salted(
        members, clusters, ["home"], sizes=clusters, salt="set_id"
    )
    schema = "home bigint, size bigint, shingle bigint, count_all bigint"
    partial_counts = map_batches(
        cluster_members.select("home", "size", "shingles"), count_shingles, schema
    )
    majority = aggregate(partial_counts, group_keys, holders="sum(count_all)").where(
        "2 * holders > size"
    )
    return materialize(aggregate(majority, ["home"], centre="collect_list(shingle)"))


def tiled(
    members: DataFrame,
    assignments: DataFrame,
    cells: DataFrame,
    groups: DataFrame,
    block_size: int,
) -> DataFrame:
    """Replicate each member to every tile of its block, partitioned and sorted by tile.

    Groups are first reduced to their distinct cells. This keeps the self-join small, because most
    sets in a dense group share a cluster and other groups have few sets.
    """
    group_cells = groups.join(
        with_join_hint(assignments.select("set_id", "cell")), "set_id"
    )
    group_cells = group_cells.select("group", "cell").distinct()
    cell_pairs = group_cells.join(
        group_cells.withColumnRenamed("cell", "other_cell"), "group"
    ).drop("group")
    left_cells = cells.selectExpr(
        "home", "cell", "ring", f"ceil(load / {block_size}) AS blocks"
    )
    right_cells = left_cells.toDF(*(f"other_{name}" for name in left_cells.columns))
    pairs = (
        cell_pairs.distinct()
        .join(with_join_hint(left_cells), "cell")
        .join(with_join_hint(right_cells), "other_cell")
    )
    needs_comparison = (
        f"ring + other_ring > {_RINGS} AND abs(ring - other_ring) <= {_RINGS}"
    )
    candidates = pairs.where(
        f"home <> other_home OR ring IS NULL OR {needs_comparison}"
    )
    pairs_to_compare = materialize(
        candidates.select("cell", "blocks", "other_cell", "other_blocks")
    )

    set_blocks = join_salted(
        assignments, pairs_to_compare, ["cell"], sizes=cells, salt="set_id"
    ).selectExpr(
        "set_id",
        "other_cell",
        "other_blocks",
        "xxhash64(cell, pmod(set_id, blocks)) AS block",
    )
    rows = members.join(set_blocks, "set_id")
    rows = rows.selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS slice")
    block_pair = "block, xxhash64(other_cell, slice)"
    rows = rows.selectExpr(
        "node",
        "copies",
        "shingles",
        f"xxhash64(least({block_pair}), greatest({block_pair})) AS tile",
        f"block = least({block_pair}) AS is_left",
        f"block = greatest({block_pair}) AS is_right",
    )
    return rows.repartition("tile").sortWithinPartitions("tile", "node")


def links_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Links]:
    """Yield the similar pairs in the output of ``tiled``. Small tiles are batched together."""
    for batch in rebatch_by_key(batches, "tile", 256):
        shingles = batch["shingles"].flatten().to_numpy()
        offsets = list_offsets(batch["shingles"])
        side_masks = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_left", "is_right")
        ]
        matches = []
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            left, right = (np.flatnonzero(mask[start:end]) for mask in side_masks)
            bounds = offsets[start : end + 1]
            intersection_sizes = _count_intersections(
                shingles[bounds[0] : bounds[-1]], bounds, left, right
            )
            union_sizes = (
                np.add.outer(np.diff(bounds)[left], np.diff(bounds)[right])
                - intersection_sizes
            )
            is_similar = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            i, j = np.nonzero(
                np.triu(is_similar, 1) if np.array_equal(left, right) else is_similar
            )
            similarity = intersection_sizes[i, j] / union_sizes[i, j]
            matches.append((start + left[i], start + right[j], similarity))
        yield Links(batch, *map(np.concatenate, zip(*matches, strict=True)))


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left/right pair of sets. Not valid for self-pairs."""
    order = np.argsort(shingles)
    frequencies = np.diff(run_offsets(shingles[order]))
    rows = offsets_to_row_indices(offsets)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(frequencies > 1)), frequencies[frequencies > 1]
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(run_offsets(columns // _COLUMNS_PER_BATCH)):
        incidence = np.zeros(
            (len(offsets) - 1, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes.astype(np.int64)
