"""Text rules: words, and case-insensitive substrings used by content matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_word(text: Column) -> Column:
    """Text up to its first space ('' when the text starts with a space)."""
    return F.split_part(text, F.lit(" "), F.lit(1))


def words(text: Column) -> Column:
    """Words of a text in lower case: its longest runs of letters, marks and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
