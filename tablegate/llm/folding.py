"""Normalize text that has been obfuscated to evade word filters."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np

# Maps lowercase Cyrillic and Greek letters to their Latin lookalikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw", strict=True)),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmvoptux", strict=True)),
    "ı": "i",
}

# Maps leetspeak digits and symbols to the letters they replace.
_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
_SUBSTITUTION_PATTERN = re.compile("[0-9@$!][0-9@$!]*")

# Higher code points are ideographs, private-use or unassigned, and are left unchanged.
_TABLE_SIZE = 0x20000
_SPACE, _INVISIBLE = ord(" "), 0


def fold_text(text: str) -> str:
    """Return the normalized words of ``text``, separated and surrounded by single spaces.

    Normalizes case, compatibility forms, homoglyphs and leetspeak, and removes invisible
    characters. Accents and standalone numbers are preserved because they distinguish words.
    """
    normalized = unicodedata.normalize("NFKC", f" {text} ").casefold()
    code_points = np.frombuffer(
        _SUBSTITUTION_PATTERN.sub(_decode_leetspeak, normalized).encode("utf-32-le"),
        "<u4",
    )
    code_points = np.where(
        code_points < _TABLE_SIZE, _table().take(code_points, mode="clip"), code_points
    )
    code_points = code_points[code_points != _INVISIBLE]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return " " + code_points[keep_mask].tobytes().decode("utf-32-le")


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits next to a letter, symbols between letters, and ``$`` before a letter."""
    run = match[0]
    after_letter = match.string[match.start() - 1].isalpha()
    before_letter = match.string[match.end()].isalpha()
    if not (after_letter or before_letter):
        return run
    if not before_letter:
        run = run.rstrip("@$!") + " "
    if not after_letter:
        run = " " + run.lstrip("@!")
    return run.translate(_SUBSTITUTIONS)


@cache
def _table() -> np.ndarray:
    def fold_character(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Cf":
            return _INVISIBLE
        return (
            ord(_HOMOGLYPHS.get(character, character))
            if category[0] in "LMN"
            else _SPACE
        )

    return np.fromiter(
        (fold_character(chr(code_point)) for code_point in range(_TABLE_SIZE)), "<u4"
    )
