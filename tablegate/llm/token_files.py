"""Write a corpus as one ordered stream of token ids in compact binary files, and read it back."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.errors import StoreError, UnreadableInputError
from tablegate.llm.arrays import binary_array, lengths_to_offsets
from tablegate.llm.byte_bpe import TextEncoder
from tablegate.llm.tasks import (
    Columns,
    iter_chunks,
    get_or_build_cached,
    select_with_row_key,
    map_batches,
)
from tablegate.llm.token_frames import Frame, decode_frame, encode_frame
from tablegate.llm.word_cache import broadcast_file
from tablegate.operators.running import with_running_aggregates, sum_before
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize, scratch_scope

FRAME_TOKENS = 1 << 20
MANIFEST = "manifest"

_MANIFEST_SCHEMA = "part int, file string, offset bigint, size bigint, checksum bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new directory in ``doc_id`` order.

    A null text produces only ``end_id``. Rows with a null ``doc_id`` sort last, ties are broken
    by a hash of the text, and duplicate rows are preserved.

    Each task writes one uniquely named ``.s8b`` file. The ``manifest`` table is written last and
    lists only frames from successful task attempts, so a lost executor at worst leaves an orphan
    file that is never read. Empty input produces an empty manifest.
    """
    location = Location(docs.sparkSession, output_dir)
    if (location / MANIFEST).exists():
        raise StoreError(f"{output_dir} already holds token files")
    location.make_folder()
    uri = location.arrow_uri()
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = get_or_build_cached(TextEncoder, tokenizer_broadcast.value)
        frames = _iter_frames(batches, encoder, end_id, frame_tokens)
        if first_frame := next(frames, None):
            yield _write_part(
                chain([first_frame], frames), uri, TaskContext.get().partitionId()
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.asc("row_no")
    sorted_df = (
        select_with_row_key(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope():
        frames_df = materialize(
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
        )
        manifest_df = with_running_aggregates(
            frames_df, [], ["part", "offset"], start=sum_before("n_tokens")
        )
        manifest_df.write.parquet(str(location / MANIFEST))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` holds packed little-endian uint32 values, the layout a training loop memory-maps.
    A corrupt frame fails the job.
    """
    location = Location(spark, input_dir)
    uri = location.arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                frame_bytes = file.read_at(entry["size"], entry["offset"])
            if zlib.crc32(frame_bytes) != entry["checksum"]:
                raise UnreadableInputError(
                    f"{entry['file']} is damaged at {entry['offset']}"
                )
            frame = decode_frame(frame_bytes)
            offsets = lengths_to_offsets(frame.lengths)
            yield {
                "doc_id": frame.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": frame.lengths,
                "ids": binary_array(frame.ids, 4 * offsets),
            }

    manifest_df = spark.read.parquet(str(location / MANIFEST))
    num_partitions = min(
        manifest_df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        manifest_df.repartitionByRange(max(num_partitions, 1), "start"),
        read_partition,
        schema,
    )


def _iter_frames(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    frame_tokens: int,
) -> Iterator[Frame]:
    pending: list[Frame] = []
    for texts, chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        pending.append(Frame(chunk["doc_id"], np.diff(offsets) + 1, ids_with_eos))
        if sum(len(frame.ids) for frame in pending) >= frame_tokens:
            yield _concat_frames(pending)
            pending = []
    if pending:
        yield _concat_frames(pending)


def _concat_frames(frames: list[Frame]) -> Frame:
    doc_ids, lengths, ids = zip(*frames, strict=True)
    return Frame(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
    )


def _write_part(frames: Iterable[Frame], uri: str, partition_id: int) -> Columns:
    """Write a partition's frames to one file and return its manifest rows."""
    filesystem, root = FileSystem.from_uri(uri)
    filename = f"tokens-{partition_id:06d}-{uuid4().hex}.s8b"
    entries = []
    with filesystem.open_output_stream(f"{root}/{filename}") as file:
        for frame in frames:
            frame_bytes = encode_frame(frame)
            entries.append(
                (file.tell(), len(frame_bytes), zlib.crc32(frame_bytes), len(frame.ids))
            )
            file.write(frame_bytes)
    columns = zip(
        ("offset", "size", "checksum", "n_tokens"), np.array(entries).T, strict=True
    )
    return {
        "part": [partition_id] * len(entries),
        "file": [filename] * len(entries),
        **dict(columns),
    }
