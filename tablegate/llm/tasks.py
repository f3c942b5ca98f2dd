"""Helpers for running vectorized code over a DataFrame of documents in bounded-size chunks."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from uuid import UUID, uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.functions.sql import alias_columns, quoted
from tablegate.llm.arrays import lengths_to_offsets, run_offsets
from tablegate.llm.texts import Texts
from tablegate.operators.relational import spread
from tablegate.operators.skew import with_join_hint
from tablegate.session import SMALLEST_SPLIT_BYTES, estimated_bytes, is_small
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import new_scratch_path

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20

# Identifies a row. ``row_no`` is a hash of id and text, so only duplicate rows share a key.
ROW_KEY = ("doc_id", "row_no")
ROW_KEY_SCHEMA = "doc_id bigint, row_no bigint"

VALID_TEXT = "make_valid_utf8(CAST(text AS string))"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Columns = Mapping[str, Any]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()

# Objects cached across tasks in a Python worker. Only the most recent job's entry is retained.
_worker_cache: dict[UUID, dict[Callable, Any]] = {}


def map_batches(
    table: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy arrays or Arrow arrays."""
    return _map_batches(table, work, StructType.fromDDL(schema))


def get_or_build_cached[T](factory: Callable[..., T], *args: Any) -> T:
    """Return an object cached per worker and shared by the tasks of the current ``map_batches`` call.

    Only valid inside ``map_batches``. Spark reuses workers, so the object is evicted as soon as
    the worker runs a different job.
    """
    [job_cache] = _worker_cache.values()
    if factory not in job_cache:
        job_cache[factory] = factory(*args)
    return job_cache[factory]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Split batches into chunks of at most ``CHUNK_BYTES`` of text, plus one document."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(offsets // CHUNK_BYTES)):
            chunk = batch.slice(start, end - start)
            yield Texts.of(chunk[column]), chunk


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``rows`` rows without splitting a group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_offsets(pending[key].to_numpy())[:-1]
        start = 0
        while (index := np.searchsorted(bounds, start + rows)) < len(bounds):
            yield pending.slice(start, bounds[index] - start)
            start = bounds[index]
        pending = pending.slice(start)
    if pending:
        yield pending


def select_with_row_key(
    docs: DataFrame, others: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``ROW_KEY``, the text and the expressions in ``others``, aliased by their keys."""
    doc_id = "CAST(doc_id AS bigint)"
    columns = {
        "doc_id": doc_id,
        "row_no": f"xxhash64({doc_id}, text)",
        "text": VALID_TEXT,
    }
    return ensure_parallelism(
        docs.selectExpr(*alias_columns({**(others or {}), **columns}))
    )


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too large for one task but too small to yield many input splits."""
    return docs if docs.isStreaming or is_small(docs) else spread(docs)


def row_keys(chunk: pa.RecordBatch, rows: Sequence[int] | np.ndarray) -> Columns:
    """Return the ``ROW_KEY`` columns of a chunk at the given row indices."""
    return {name: chunk[name].take(np.asarray(rows, np.int64)) for name in ROW_KEY}


def join_on_row_key(
    rows: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``select_with_row_key`` output to a materialized table with at most one row per ``ROW_KEY``."""
    renamed_df = lookup_df.withColumnsRenamed(
        {name: f"found_{name}" for name in ROW_KEY}
    )
    join_condition = F.expr("doc_id <=> found_doc_id AND row_no = found_row_no")
    return rows.join(with_join_hint(renamed_df), join_condition, how).drop(
        "found_doc_id", "found_row_no"
    )


def make_column_aliases(
    carry: Iterable[str], result_cols: Sequence[str] = ()
) -> dict[str, str]:
    """Map collision-free internal aliases to ``doc_id`` and the passthrough columns in ``carry``."""
    names = [
        name
        for name in dict.fromkeys(["doc_id", *carry])
        if name.lower() not in result_cols
    ]
    return {
        name if name in ("doc_id", "text") else f"carried_{index}": name
        for index, name in enumerate(names)
    }


def annotate(
    docs: DataFrame,
    compute: Callable[[Texts, pa.RecordBatch], Columns],
    schema: str,
    carry: Sequence[str] = (),
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document with its id, the passthrough columns and the computed columns.

    ``compute`` receives each chunk's texts and rows, including columns joined from ``lookup_df``.
    """
    result_schema = StructType.fromDDL(schema)
    aliases = make_column_aliases(carry, result_schema.names)
    df, lookup_cols = (
        select_with_row_key(
            docs, {alias: quoted(name) for alias, name in aliases.items()}
        ),
        [],
    )
    if lookup_df is not None:
        df, lookup_cols = join_on_row_key(df, lookup_df), lookup_df.columns
    df = df.select(*dict.fromkeys([*aliases, "text", *lookup_cols]))

    def annotate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            yield {
                **{alias: chunk[alias] for alias in aliases},
                **compute(texts, chunk),
            }

    fields = [*(df.schema[alias] for alias in aliases), *result_schema.fields]
    return _map_batches(df, annotate_chunks, StructType(fields)).toDF(
        *aliases.values(), *result_schema.names
    )


def task_count(table: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if the table is too small to fill them."""
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions, estimated_bytes(table) // SMALLEST_SPLIT_BYTES + 1)


def _map_batches(table: DataFrame, work: Callable, schema: StructType) -> DataFrame:
    _ship_package(table.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    job_id = uuid4()

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [_as_arrow(columns[field.name], field.type) for field in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _switch_job_cache(job_id)
        yield from map(to_record_batch, work(batches))
        _release_memory()

    return table.mapInArrow(process_partition, schema)


def _switch_job_cache(job_id: UUID) -> None:
    if job_id not in _worker_cache:
        had_cached_objects = any(_worker_cache.values())
        _worker_cache.clear()
        _worker_cache[job_id] = {}
        if had_cached_objects:
            gc.collect()


def _release_memory() -> None:
    """Release unused memory to the OS so idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _as_arrow(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once, unless it was itself loaded from an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    location = Location(spark, f"{new_scratch_path(spark, 'package')}.zip")
    location.write_bytes(buffer.getvalue())
    location.delete_on_exit()
    spark.sparkContext.addPyFile(str(location))
    _contexts_with_package.add(spark.sparkContext)
