"""Encode text as token ids, calling the tokenizers library only for uncached words."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tablegate.llm.arrays import lengths_to_offsets
from tablegate.llm.texts import NOT_SPACE, Texts
from tablegate.llm.word_cache import WordCache

_WORDS_PER_INPUT = 128

# No whitespace character has a UTF-8 lead byte between this value and 0xE0.
_MIN_NON_SPACE_LEAD_BYTE = 0xC3


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cache = (
            WordCache(self._encode_words) if _splits_at_spaces(config) else None
        )
        self._sizes = _token_sizes(config) if self._cache else None

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        if self._cache is None:
            return self._ask_library(texts)
        words, word_offsets = texts.cut(_find_safe_boundaries(texts))
        ids, id_offsets = self._cache.ids_of(words)
        return ids, id_offsets[word_offsets]

    def _ask_library(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        inputs = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _encode_words(self, words: Texts) -> Texts:
        """Concatenate words at safe boundaries, encode them, then split the ids by word."""
        split_mask = ~np.isin(
            words.offsets, _find_safe_boundaries(words), assume_unique=True
        )
        split_mask[::_WORDS_PER_INPUT] = True
        ids, _ = self._ask_library(Texts(words.raw, words.offsets[split_mask]))
        offsets = np.searchsorted(lengths_to_offsets(self._sizes[ids]), words.offsets)
        return Texts(ids.tobytes(), 4 * offsets)


def _find_safe_boundaries(texts: Texts) -> np.ndarray:
    """Return the positions where ASCII whitespace follows a known non-whitespace character."""
    data = texts.data
    positions = np.flatnonzero(~texts.flags(NOT_SPACE)[2:]) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    return positions[
        (prev_byte > 0x20) & (prev_byte < 0x7F)
        | (lead_byte >= _MIN_NON_SPACE_LEAD_BYTE)
    ]


def _splits_at_spaces(config: dict) -> bool:
    """Check whether this is plain byte-level BPE, in which no token crosses a safe boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_plain_added_token, config.get("added_tokens", ())))
    )


def _is_plain_added_token(added: dict) -> bool:
    depends_on_context = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not depends_on_context and added["content"].split() == [added["content"]]


def _token_sizes(config: dict) -> np.ndarray:
    """Return the byte length of each token. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        added["id"]: len(added["content"].encode())
        for added in config.get("added_tokens", ())
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
