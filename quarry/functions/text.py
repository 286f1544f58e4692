"""Column expressions for text fields: splitting, integer checks and edit similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as written in the raw files: an optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A signed 64-bit integer has at most 19 digits.
LONG_PATTERN = r"^-?[0-9]{1,19}\z"
BLANKS = " \t\n\x0b\f\r"


def trimmed(col: Column | str) -> Column:
    """The text without white space at its ends: blanks, tabs and line breaks."""
    return F.trim(col, F.lit(BLANKS))


def split_literal(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(F.col(col) if isinstance(col, str) else col, pattern, -1)


def is_integer_text(col: Column) -> Column:
    """True when the text is an integer that fits a signed 64-bit value."""
    return col.rlike(LONG_PATTERN) & col.try_cast("long").isNotNull()


def text_similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, in code points and case-sensitive.

    0 when either side is null or both are empty.
    """
    longest = F.greatest(F.length(a), F.length(b))
    return (
        F.when(a.isNull() | b.isNull() | (longest == 0), F.lit(0.0))
        .otherwise(1.0 - F.levenshtein(a, b) / longest)
    )


def tokens_on_space(col: Column) -> Column:
    """Tokens of a line split on the single space character, empty tokens kept."""
    return F.split(col, " ", -1)
