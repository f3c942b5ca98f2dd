"""The token file format: a sequence of frames, each containing complete documents.

A frame consists of ``MAGIC``, the section lengths as 64-bit integers, and the sections in
``_SECTIONS`` order, each padded to an 8-byte boundary. All values are little-endian.
Token ids are encoded as their frequency rank within the frame, because small integers pack better.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablegate.errors import UnreadableInputError
from tablegate.llm import simple8b

MAGIC = b"TOKS8B01"

_SECTIONS = {
    "doc_ids": "<i8",
    "has_no_id": "?",
    "lengths": "<u4",
    "ids_by_rank": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escaped": "<u4",
    "words": "<u8",
}


class Frame(NamedTuple):
    """Document ids, per-document token counts, and the concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def encode_frame(frame: Frame) -> bytes:
    frequencies = np.bincount(frame.ids)
    ids_by_rank = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    ranks = np.zeros(len(frequencies), np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    arrays = {
        "doc_ids": frame.doc_ids.fill_null(0).to_numpy(),
        "has_no_id": frame.doc_ids.is_null().to_numpy(zero_copy_only=False),
        "lengths": frame.lengths,
        "ids_by_rank": ids_by_rank,
        **simple8b.pack(ranks[frame.ids])._asdict(),
    }
    header = np.array([len(arrays[name]) for name in _SECTIONS], "<u8").tobytes()
    sections = (
        arrays[name].astype(dtype).tobytes() for name, dtype in _SECTIONS.items()
    )
    return b"".join(
        [MAGIC, header, *(section + bytes(-len(section) % 8) for section in sections)]
    )


def decode_frame(frame_bytes: bytes) -> Frame:
    if not frame_bytes.startswith(MAGIC):
        raise UnreadableInputError("this is not a frame of a token file")
    lengths = np.frombuffer(frame_bytes, "<u8", len(_SECTIONS), len(MAGIC))
    arrays, offset = {}, len(MAGIC) + lengths.nbytes
    for (name, dtype), length in zip(_SECTIONS.items(), lengths.tolist(), strict=True):
        arrays[name] = np.frombuffer(frame_bytes, dtype, length, offset)
        offset += arrays[name].nbytes + -arrays[name].nbytes % 8
    ranks = simple8b.unpack(
        simple8b.PackedBlocks(*(arrays[name] for name in simple8b.PackedBlocks._fields))
    )
    doc_ids = pa.array(arrays["doc_ids"], mask=arrays["has_no_id"])
    return Frame(doc_ids, arrays["lengths"], arrays["ids_by_rank"][ranks])
