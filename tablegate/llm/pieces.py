"""Encode documents with a SentencePiece model, tracking the source byte span of each piece."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablegate.llm.arrays import list_array, list_offsets, lengths_to_offsets
from tablegate.llm.piece_model import read_normalizer_rules, disable_normalizer
from tablegate.llm.piece_normalizer import WORD_MARK, Normalizer
from tablegate.llm.tasks import Columns, annotate, get_or_build_cached, map_batches
from tablegate.llm.texts import Texts
from tablegate.llm.word_cache import WordCache, broadcast_file

_SPANS_SCHEMA = "starts array<int>, ends array<int>"

# SentencePiece encodes a word in a few microseconds, so only frequent words are worth caching.
_WORD_CACHE_SIZE = 1 << 17


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    round_trip: bool = False,
    digest_spans: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Encode each document as token ``ids`` with source byte offsets ``starts`` and ``ends``.

    The ids match the sentencepiece library's output with the EOS id appended, so a null or empty
    text yields only EOS. Spans are contiguous. When one source character produces several pieces,
    the last piece covers its bytes and the others have empty spans. The EOS span is also empty.
    With ``round_trip``, a ``decoded`` column holds the text decoded from the ids.

    The spans are three times the size of the text. With ``digest_spans``, they are replaced by
    ``spans_sha256``, a digest of each piece's start and end as little-endian 32-bit integers.
    """
    model = broadcast_file(docs.sparkSession, model_path)
    read_normalizer_rules(model.value)

    def encode_chunk(texts: Texts, _: pa.RecordBatch) -> Columns:
        codec = get_or_build_cached(PieceCodec, model.value)
        columns = dict(codec.encode(texts))
        if round_trip:
            columns["decoded"] = codec.decode(columns["ids"])
        if digest_spans:
            columns["spans_sha256"] = _span_digests(columns["starts"], columns["ends"])
        return columns

    spans_schema = "spans_sha256 string" if digest_spans else _SPANS_SCHEMA
    schema = f"ids array<int>, {spans_schema}{', decoded string' * round_trip}"
    return annotate(docs, encode_chunk, schema, carry)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ids yield empty text."""
    model = broadcast_file(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = get_or_build_cached(PieceCodec, model.value).decode(batch["ids"])
            yield {"doc_id": batch["doc_id"], "text": texts}

    return map_batches(
        encoded.select("doc_id", "ids"), decode_batches, "doc_id bigint, text string"
    )


class PieceCodec:
    """Normalises text, encodes its words with SentencePiece, and maps pieces to source offsets."""

    def __init__(self, model: bytes) -> None:
        self._normalizer = Normalizer(read_normalizer_rules(model))
        self._library = SentencePieceProcessor(model_proto=model)
        self._cutter = SentencePieceProcessor(model_proto=disable_normalizer(model))
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        sizes = (
            1 if self._library.is_byte(i) else len(p.encode())
            for i, p in enumerate(pieces)
        )
        self._sizes = np.fromiter(sizes, np.int32)
        self._within_words = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._cache = WordCache(self._encode_words, _WORD_CACHE_SIZE)

    def encode(self, texts: Texts) -> Columns:
        aligned = self._normalizer.normalize(texts)
        words, word_offsets = aligned.texts.cut(self._word_starts(aligned.texts.data))
        ids, id_offsets = self._cache.ids_of(words)
        offsets, is_unknown = id_offsets[word_offsets], ids < 0
        sizes = np.where(is_unknown, -ids, self._sizes.take(ids, mode="clip"))
        ids = np.where(is_unknown, self._library.unk_id(), ids)

        ids = np.insert(ids, offsets[1:], self._library.eos_id())
        starts = np.insert(
            aligned.sources[lengths_to_offsets(sizes)[:-1]], offsets[1:], aligned.stops
        )
        offsets = offsets + np.arange(len(offsets))
        starts -= np.repeat(texts.offsets[:-1].astype(np.int32), np.diff(offsets))
        ends = np.roll(starts, -1)
        ends[offsets[1:] - 1] = starts[offsets[1:] - 1]
        columns = {"ids": ids, "starts": starts, "ends": ends}
        return {name: list_array(values, offsets) for name, values in columns.items()}

    def decode(self, ids: pa.Array) -> list[str]:
        flat_ids = ids.flatten().to_numpy()
        bounds = pairwise(list_offsets(ids))
        return [
            self._library.decode(flat_ids[start:end]) if start < end else ""
            for start, end in bounds
        ]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start of each ``WORD_MARK`` run, or no offsets if pieces can span words."""
        marks = np.flatnonzero(data == WORD_MARK[0])
        marks = marks[
            (data[marks + 1] == WORD_MARK[1]) & (data[marks + 2] == WORD_MARK[2])
        ]
        return marks[(np.diff(marks, prepend=-4) > len(WORD_MARK)) & self._within_words]

    def _encode_words(self, words: Texts) -> Texts:
        """Encode each word as token ids.

        Unknown pieces vary in length, so their negated byte length is stored instead of the id.
        """
        word_strings = [word.decode() for word in words]
        unk_id = self._library.unk_id()
        rows = self._cutter.encode(word_strings, num_threads=1)
        for word_string, ids in zip(word_strings, rows, strict=True):
            if unk_id in ids:
                pieces = zip(
                    ids, self._cutter.encode_as_pieces(word_string), strict=True
                )
                ids[:] = [
                    -len(piece.encode()) if i == unk_id else i for i, piece in pieces
                ]
        flat_ids = np.fromiter(chain.from_iterable(rows), np.int32)
        return Texts(
            flat_ids.tobytes(),
            4 * lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
        )


def _span_digests(starts: pa.Array, ends: pa.Array) -> list[str]:
    spans = np.stack([starts.flatten(), ends.flatten()], axis=1).astype("<i4")
    return [
        sha256(spans[start:end]).hexdigest()
        for start, end in pairwise(list_offsets(starts))
    ]
