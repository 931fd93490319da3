"""Column expressions for matching words and symbols in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.basics import (
    ColumnOrName,
    to_column,
    coalesce_empty_array,
    coalesce_zero,
)

# A word is a run of characters other than ASCII whitespace. Symbols are characters typical of
# leftover markup and spam.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def split_words(text: ColumnOrName) -> Column:
    """Return the words of ``text`` in order, or an empty array if it is null."""
    return coalesce_empty_array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))


def has_word(text: ColumnOrName) -> Column:
    return F.regexp_instr(to_column(text), F.lit(WORD_PATTERN)) > 0


def symbol_count(text: ColumnOrName) -> Column:
    return coalesce_zero(
        F.array_size(F.regexp_extract_all(text, F.lit(SYMBOL_PATTERN), 0))
    )
