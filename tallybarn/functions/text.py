"""Cleaning and matching functions for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\s*\z"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace, including tabs and no-break spaces. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_ignore_case(text: ColumnOrName, phrase: str) -> Column:
    """Return whether the text contains the phrase, ignoring case. Null input gives false."""
    return F.coalesce(F.lower(text).contains(phrase.lower()), F.lit(False))


def contains_word(text: ColumnOrName, word: str) -> Column:
    """Match a word case-insensitively, with no adjacent letter, digit or underscore. Null input gives null."""
    return column(text).rlike(
        rf"(?iu)(?<!{_WORD_CHARACTER})\Q{word}\E(?!{_WORD_CHARACTER})"
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize the entire text into lowercase sequences of letters. Null input gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a spreadsheet cell as a double. Unlike a plain cast, return null for values like ``NaN`` or ``5d``."""
    text = column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
