"""Parse the normalization rules from a SentencePiece model protobuf."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from tablegate.errors import ConfigurationError

# Protobuf field numbers for the model, normalizer spec, trainer spec and piece messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_SPACE_AS_SUFFIX_FIELD = 24
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4

# Protobuf wire types, and the byte sizes of the two fixed-width types.
_VARINT = 0
_DELIMITED = 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class NormalizerRules:
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    protected_symbols: tuple[bytes, ...]


def read_normalizer_rules(model: bytes) -> NormalizerRules:
    """Parse the normalizer rules from a serialized model.

    Raises ``ConfigurationError`` unless the model marks the start of each word with U+2581.
    """
    specs: dict[int, dict] = {_TRAINER: {}, _NORMALIZER: {}}
    pieces = []
    for field_number, value in _fields(model):
        if field_number in specs:
            specs[field_number].update(_fields(value))
        elif field_number == _PIECES:
            pieces.append(dict(_fields(value)))
    rules = specs[_NORMALIZER]
    if specs[_TRAINER].get(_SPACE_AS_SUFFIX_FIELD) or not rules.get(
        _ESCAPE_SPACES, True
    ):
        raise ConfigurationError(
            "only models that mark the beginnings of words are supported"
        )
    return NormalizerRules(
        rules.get(_CHARACTER_MAP, b""),
        bool(rules.get(_ADD_DUMMY_PREFIX, True)),
        bool(rules.get(_REMOVE_EXTRA_SPACES, True)),
        tuple(
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ),
    )


def disable_normalizer(model: bytes) -> bytes:
    """Return the model with normalization disabled, for text that is already normalized.

    The settings are appended because later protobuf fields override earlier ones.
    """
    overrides = [_CHARACTER_MAP << 3 | _DELIMITED, 0]
    overrides += [
        _ADD_DUMMY_PREFIX << 3 | _VARINT,
        0,
        _REMOVE_EXTRA_SPACES << 3 | _VARINT,
        0,
    ]
    return model + bytes([_NORMALIZER << 3 | _DELIMITED, len(overrides), *overrides])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = _FIXED_SIZES.get(tag & 7)
            size, start = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[start : start + size]
            offset = start + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
