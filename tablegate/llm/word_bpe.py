"""Fast encoding for BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

Their tokens never cross whitespace or a letter-to-punctuation boundary, so texts are split at those
boundaries and only uncached words are passed to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from tablegate.llm.arrays import lengths_to_offsets
from tablegate.llm.byte_bpe import TextEncoder
from tablegate.llm.texts import Texts, byte_class
from tablegate.llm.word_cache import WordCache

# The normalizer and pre-tokenizer settings that identify a supported tokenizer.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = byte_class(_PUNCTUATION.encode())
_IS_ASCII_LETTER = bytes(bytes([value]).isalpha() for value in range(256))

# These words are fully normalized once lowercased, and _WORD_PATTERN never splits them.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORDS_PER_INPUT = 64


def encoder_for(definition: bytes) -> WordEncoder | TextEncoder:
    """Return the fastest encoder that reproduces the library's token ids for this tokenizer."""
    return (
        WordEncoder if _is_end_of_word_bpe(json.loads(definition)) else TextEncoder
    )(definition)


class WordEncoder:
    """Reproduces ``Tokenizer.encode(text, add_special_tokens=False)`` ids, without truncation."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocab = self._merger.get_vocab()
        suffix = self._merger.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets into them."""
        spans = texts.words()
        segments = Texts.of(spans.contents())
        is_boundary = (
            segments.flags(_IS_ASCII_LETTER)[:-1] & segments.flags(_IS_PUNCTUATION)[1:]
        )
        words, word_offsets = segments.cut(np.flatnonzero(is_boundary) + 1)
        ids, id_offsets = self._cache.ids_of(words)
        return ids, id_offsets[word_offsets[spans.offsets]]

    def _encode_words(self, words: Texts) -> list[bytes]:
        decoded_words = [word.decode() for word in words]
        latin_words = [word for word in decoded_words if _LATIN_WORD.fullmatch(word)]
        ids_by_word = dict(zip(latin_words, self._merge_only(latin_words), strict=True))
        other_words = [word for word in decoded_words if word not in ids_by_word]
        encodings = self._tokenizer.encode_batch_fast(
            other_words, add_special_tokens=False
        )
        ids_by_word |= zip(
            other_words,
            (np.array(e.ids, np.int32).tobytes() for e in encodings),
            strict=True,
        )
        return [ids_by_word[word] for word in decoded_words]

    def _merge_only(self, words: list[str]) -> Texts:
        """Encode words without the normalizer and regex split, which take half the library's time."""
        inputs = [" ".join(group).lower() for group in batched(words, _WORDS_PER_INPUT)]
        encodings = self._merger.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return Texts(ids.tobytes(), 4 * lengths_to_offsets(token_counts))


def _is_end_of_word_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config.get("added_tokens", ())
    suffix = model.get("end_of_word_suffix")
    unsupported_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        (config.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("type") == "BPE"
        and bool(suffix)
        and not model.get("dropout")
        and all(
            char + suffix in model["vocab"]
            for char in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token[option] for token in added_tokens for option in unsupported_options
        )
        and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]*>", token["content"])
            for token in added_tokens
        )
    )
