"""Normalize and tokenize error messages so that recurring errors can be grouped."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.basics import ColumnOrName

_QUOTED_PATTERN = r"'[^']*+'"
_WORD_WITH_DIGIT_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+"


def signature(message: ColumnOrName) -> Column:
    """Mask single-quoted spans with ``?`` and words that contain a digit with ``#``.

    Whitespace is collapsed and ASCII letters are lowercased; other characters are unchanged.
    """
    masked = F.regexp_replace(
        F.regexp_replace(message, _QUOTED_PATTERN, "?"), _WORD_WITH_DIGIT_PATTERN, "#"
    )
    collapsed = F.trim(F.regexp_replace(masked, r"\s+", " "))
    return F.translate(collapsed, ascii_uppercase, ascii_lowercase)


def words(message: ColumnOrName) -> Column:
    """Return the distinct lowercase words. In scripts without spaces, each character is a word."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(message), F.lit(_WORD_PATTERN), 0)
    )
