"""Sentence and keyword normalisation.

A text is lower-cased, the ligatures oe and ae are spelled out, letters with
diacritics lose them, and the result is split into maximal runs of letters
and digits. Every other character, apostrophes included, separates tokens.
Keyword terms go through the same steps, so matching compares like with like.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

#: Ligatures that fold to two letters (after lower-casing).
LIGATURES = (("œ", "oe"), ("æ", "ae"))

# Latin blocks scanned for letters with diacritics: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _fold_table() -> tuple[str, str]:
    """Pairs (letter with diacritics, base letter) derived from Unicode
    canonical decomposition: a letter whose decomposition is one base letter
    followed only by combining marks maps to that base letter."""
    source, target = [], []
    for start, stop in _LATIN_RANGES:
        for code in range(start, stop):
            char = chr(code)
            parts = unicodedata.normalize("NFD", char)
            if len(parts) > 1 and parts[0].isalpha() and all(
                    unicodedata.combining(mark) for mark in parts[1:]):
                source.append(char)
                target.append(parts[0])
    return "".join(source), "".join(target)


FOLD_FROM, FOLD_TO = _fold_table()


def fold_text(value: str | None) -> str | None:
    """Plain-Python form of :func:`normalise`, for tests and small helpers."""
    if value is None:
        return None
    out = value.lower()
    for ligature, spelled in LIGATURES:
        out = out.replace(ligature, spelled)
    return out.translate(str.maketrans(FOLD_FROM, FOLD_TO))


def normalise(col: Column | str) -> Column:
    """Lower-case, spell out ligatures and remove diacritics."""
    out = F.lower(F.col(col) if isinstance(col, str) else col)
    for ligature, spelled in LIGATURES:
        out = F.replace(out, F.lit(ligature), F.lit(spelled))
    return F.translate(out, FOLD_FROM, FOLD_TO)


def tokens(col: Column | str) -> Column:
    """The normalised token array of a text; null for a null text."""
    return F.regexp_extract_all(normalise(col), F.lit(TOKEN_PATTERN), 0)
