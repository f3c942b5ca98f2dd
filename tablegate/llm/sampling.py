"""Bounded training samples, determined by document ids and independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.tasks import VALID_TEXT
from tablegate.operators.relational import aggregate

_SAMPLE_BUCKETS = 1 << 48
_SAMPLE_BUCKET_EXPR = f"pmod(xxhash64(doc_id), {_SAMPLE_BUCKETS})"


def sample_documents(docs: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for a sample of at most ``size`` distinct document ids."""
    ids = _downsample(docs.select("doc_id"), size).distinct()
    return _join_sampled_texts(docs, ids, size)


def sample_labelled(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample documents labelled 0 or 1, up to ``size`` distinct ids, excluding label conflicts."""
    valid_labels = labels.where("label IN (0, 1)").selectExpr(
        "doc_id", "CAST(label AS int) AS label"
    )
    label_ranges = aggregate(
        _downsample(valid_labels, size),
        ["doc_id"],
        label="min(label)",
        other="max(label)",
    )
    return _join_sampled_texts(
        docs, label_ranges.where("label = other").drop("other"), size
    )


def _downsample(df: DataFrame, size: int) -> DataFrame:
    """Filter by id hash to slightly more than ``size`` rows, so that few remain to be sorted."""
    fraction = min(1.0, (size + 6 * math.sqrt(size)) / max(df.count(), 1))
    return df.where(
        f"doc_id IS NOT NULL AND {_SAMPLE_BUCKET_EXPR} < {math.ceil(fraction * _SAMPLE_BUCKETS)}"
    )


def _join_sampled_texts(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    sampled_ids = ids.orderBy(F.expr(_SAMPLE_BUCKET_EXPR), "doc_id").limit(size)
    texts = docs.selectExpr("doc_id", f"coalesce({VALID_TEXT}, '') AS text")
    return texts.join(F.broadcast(sampled_ids), "doc_id")
