"""Join documents with each other on the Jaccard similarity of their word n-grams.

Words lie between ASCII white space and have A-Z in lower case. A text of fewer words than a
shingle is one shingle, so all null, empty and blank texts are copies of each other. Shingles and
whole sets are identified by 64-bit hashes.

Documents with equal sets are collapsed first. Chosen paths find candidates among the distinct
sets, and every candidate is compared exactly. So each link is true, and a true link is missed
with a chance of at most 1 - ``target_recall``, which falls steeply above the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.errors import ConfigurationError
from tablegate.functions.sql import quoted
from tablegate.llm.arrays import list_array
from tablegate.llm.chosen_path import SearchConfig, candidate_groups
from tablegate.llm.components import component_labels, component_roots
from tablegate.llm.set_tiles import assign_cells, links_in_rings, links_in_tiles, tiled
from tablegate.llm.shingles import SKETCH_SIZE, shingle_sets, minhash_sketches
from tablegate.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    iter_chunks,
    join_on_row_key,
    select_with_row_key,
    map_batches,
    make_column_aliases,
)
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.sources.scratch import materialize, materialize_result

# A set is known in the graph of links by its first row.
_NODE = "struct(doc_id IS NULL AS has_no_id, doc_id, row_no)"
_NODE_TYPE = "struct<has_no_id: boolean, doc_id: bigint, row_no: bigint>"


@dataclass(frozen=True)
class SimilarityJoinPolicy:
    """What counts as similar. The last two settings only say how the work is divided."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999
    small_bucket: int = 1024
    block_sets: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ConfigurationError(
                "the threshold lies in (0, 1] and the target recall in (0, 1)"
            )
        if min(self.shingle_words, self.small_bucket, self.block_sets) < 1:
            raise ConfigurationError(
                "shingles, buckets and blocks have a size of at least 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def similarity_classes(
    docs: DataFrame, policy: SimilarityJoinPolicy | None = None
) -> DataFrame:
    """Each row's ``doc_id``, its ``class_id`` and its ``n_links``.

    ``n_links`` counts the other rows that are similar to it, copies and repeated rows included.
    A class has the rows that chains of links connect, and is named by its smallest ``doc_id``.
    """
    return _assign_classes(docs, policy or SimilarityJoinPolicy()).selectExpr(
        "doc_id",
        "coalesce(root.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    policy: SimilarityJoinPolicy | None = None,
    carry: Sequence[str] = ("text",),
) -> DataFrame:
    """One row of each class: that of the smallest ``doc_id``, then of the least hash of its text.

    Of rows that are equal in both, any one stays.
    """

    def surplus() -> DataFrame:
        linked = _assign_classes(docs, policy or SimilarityJoinPolicy()).where(
            "n_links > 0"
        )
        keys = aggregate(
            linked, ROW_KEY, is_first=f"any(root = {_NODE})", size="count(*)"
        )
        return keys.where("size > 1 OR NOT is_first").drop("size")

    findings = materialize_result(surplus)
    carried = make_column_aliases(carry)
    rows = select_with_row_key(
        docs, {inner: quoted(name) for inner, name in carried.items()}
    )
    kept = [join_on_row_key(rows, findings, "left_anti")]
    repeated = findings.where("is_first")
    if not repeated.isEmpty():
        # Stored apart, a few repeated rows are seen to be few, and cost no shuffle of all texts.
        copies = join_on_row_key(rows, materialize(repeated), "left_semi")
        kept.append(copies.dropDuplicates(list(ROW_KEY)))
    return union_all(kept).select(*carried).toDF(*carried.values())


def similar_pairs(
    docs: DataFrame, policy: SimilarityJoinPolicy | None = None
) -> DataFrame:
    """The links themselves: ``doc_id``, a ``first_id`` that comes before it, and ``similarity``.

    Of rows with equal sets only the first is linked to other sets; each of the others has one
    link, to that first row. Even so, a large class of different texts has very many links.
    """
    policy = policy or SimilarityJoinPolicy()
    rows, sets = _build_sketch_tables(docs, policy)
    groups, members = _find_candidates(docs, sets, policy)
    placed, cells = assign_cells(members, Fraction(0), policy.block_sets)
    tiles = tiled(members, placed, cells, groups, policy.block_sets)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for links in links_in_tiles(batches, policy.exact_threshold):
            doc_ids = links.sets["node"].field("doc_id")
            yield {
                "doc_id": doc_ids.take(np.maximum(links.left, links.right)),
                "first_id": doc_ids.take(np.minimum(links.left, links.right)),
                "similarity": links.similarity,
            }

    copied = sets.where("copies > 1").selectExpr("set_id", "node", "copies AS size")
    copies = join_salted(rows, copied, ["set_id"], sizes=copied).where(
        f"node <> {_NODE}"
    )
    different = map_batches(
        tiles, work, "doc_id bigint, first_id bigint, similarity double"
    )
    return different.union(copies.selectExpr("doc_id", "node.doc_id", "1D"))


def _assign_classes(docs: DataFrame, policy: SimilarityJoinPolicy) -> DataFrame:
    """Every row's key, with the ``root`` of its class and its ``n_links`` if it has any."""
    rows, sets = _build_sketch_tables(docs, policy)
    verdicts = materialize_result(lambda: _summarize_set_links(docs, sets, policy))
    return join_salted(rows, verdicts, ["set_id"], sizes=verdicts, how="left")


def _build_sketch_tables(
    docs: DataFrame, policy: SimilarityJoinPolicy
) -> tuple[DataFrame, DataFrame]:
    """Stored tables of the set of each row, and of the distinct sets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            hashes, offsets = shingle_sets(texts, policy.shingle_words)
            flat = minhash_sketches(hashes, offsets).view(np.int32).ravel()
            yield {
                **{name: chunk[name] for name in ROW_KEY},
                "set_id": np.add.reduceat(hashes, offsets[:-1]).view(np.int64),
                "sketch": list_array(flat, SKETCH_SIZE * np.arange(len(offsets))),
            }

    schema = f"{ROW_KEY_SCHEMA}, set_id bigint, sketch array<int>"
    rows = materialize(map_batches(select_with_row_key(docs), work, schema))
    totals = {
        "node": f"min({_NODE})",
        "copies": "count(*)",
        "sketch": "any_value(sketch)",
    }
    return rows.drop("sketch"), materialize(aggregate(rows, ["set_id"], **totals))


def _find_candidates(
    docs: DataFrame, sets: DataFrame, policy: SimilarityJoinPolicy
) -> tuple[DataFrame, ...]:
    """The candidate groups, and their members with the shingles, which only these need."""
    search = SearchConfig(policy.threshold, policy.target_recall, policy.small_bucket)
    groups = candidate_groups(sets, search)
    home = "coalesce(min(leader) FILTER (WHERE is_dense), min(leader))"
    homes = aggregate(groups, ["set_id"], home=home).join(sets, "set_id")
    passed = ["set_id", "home", "copies", "node"]
    wanted = materialize(homes.select("node.doc_id", "node.row_no", *passed))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            hashes, offsets = shingle_sets(texts, policy.shingle_words)
            yield {
                **{name: chunk[name] for name in passed},
                "shingles": list_array(hashes.view(np.int64), offsets),
                "n_shingles": np.diff(offsets),
            }

    chosen = join_on_row_key(select_with_row_key(docs), wanted, "inner").dropDuplicates(
        ["set_id"]
    )
    schema = f"""set_id bigint, home bigint, copies bigint, node {_NODE_TYPE},
        shingles array<bigint>, n_shingles bigint"""
    return groups, materialize(map_batches(chosen, work, schema))


def _summarize_set_links(
    docs: DataFrame, sets: DataFrame, policy: SimilarityJoinPolicy
) -> DataFrame:
    """For each set with links, their number and the root of its class."""
    groups, members = _find_candidates(docs, sets, policy)
    placed, cells = assign_cells(members, 1 - policy.exact_threshold, policy.block_sets)
    tiles = tiled(members, placed, cells, groups, policy.block_sets)
    count = partial(_count_links, threshold=policy.exact_threshold)
    in_tiles = map_batches(
        tiles, count, f"node {_NODE_TYPE}, parent {_NODE_TYPE}, links bigint"
    )
    links = materialize(union_all([in_tiles, links_in_rings(placed, cells)]))
    edge = "greatest(node, parent) AS node", "least(node, parent) AS parent"
    roots = component_roots(links.where("parent <> node").selectExpr(*edge))
    totals = aggregate(links, ["node"], links="sum(links)").join(
        with_join_hint(roots), "node", "left"
    )
    verdicts = sets.join(totals, "node", "left").selectExpr(
        "set_id",
        "copies AS size",
        "coalesce(root, node) AS root",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return verdicts.where("n_links > 0")


def _count_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """In place of a tile's pairs: the rows that each set is linked to, and a spanning forest."""
    for links in links_in_tiles(batches, threshold):
        nodes = links.sets["node"]
        copies = links.sets["copies"].to_numpy()
        counts = np.zeros(len(nodes), np.int64)
        np.add.at(counts, links.left, copies[links.right])
        np.add.at(counts, links.right, copies[links.left])
        linked = np.flatnonzero(counts)
        parents = component_labels(len(nodes), links.left, links.right)[linked]
        yield {
            "node": nodes.take(linked),
            "parent": nodes.take(parents),
            "links": counts[linked],
        }
