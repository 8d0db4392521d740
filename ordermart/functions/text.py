"""Text cleanup expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell values that mean "missing" once surrounding whitespace is stripped.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

# The Unicode White_Space characters: U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space from a string column.

    Spark's one-argument ``trim`` removes only ASCII spaces; trimming the whole set
    of white-space characters is exact and much cheaper than a regular expression.
    """
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def blank_to_null(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the value is one of the missing-value tokens, else the value."""
    toks = MISSING_TOKENS if tokens is None else tokens
    return F.when(~c.isin(toks), c)


def clean_text(c: Column, tokens: list[str] | None = None) -> Column:
    """Strip Unicode white space, then turn missing-value tokens into NULL."""
    return blank_to_null(strip_unicode_space(c), tokens)


def header_name(c: Column) -> Column:
    """Snake-case column name of a free-form header field.

    Every run of characters outside ASCII A-Za-z0-9 (a byte-order mark included)
    becomes one underscore, edge underscores go, and the rest is lower-cased.
    Camel case is not split, so ``OrderDate`` gives ``orderdate``.
    """
    underscored = F.regexp_replace(c, "[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(underscored, "^_+|_+$", ""))


def header_name_py(name: str) -> str:
    """Snake-case name of one header field, for DataFrame column names (same rule as
    :func:`header_name`)."""
    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", name)).lower()
