"""Lenient parsers for text cells; a value that does not parse becomes NULL.

Values that do parse but do not fit the target type are *not* hidden as NULL:
the strict ANSI cast raises, so an overflowing amount fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as people write it: optional sign, digits with an optional point,
# optional exponent (7, 7.0, .5, 1e3).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain signed decimal: no exponent, no currency sign, no percent.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Wide exact type used between the text and the final narrow type. Eighteen
# fraction digits keep the text exact, so the final rounding happens once.
_WIDE = "decimal(38,18)"

# Accepted date shapes and their Spark patterns, tried in this order.
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]


def strict_cast(c: Column, to: str, what: str = "value") -> Column:
    """Cast ``c`` to ``to``; a non-NULL value that does not fit fails the job.

    Written with ``try_cast`` and ``raise_error`` so the failure does not depend on the
    session's ANSI setting: an overflow is never turned into NULL. The cast is
    evaluated once; the error branch only runs when it came out NULL.
    """
    failure = F.raise_error(F.concat(F.lit(f"{what} does not fit {to}: "), c.cast("string")))
    return F.coalesce(c.try_cast(to), F.when(c.isNotNull(), failure.cast(to)))


def wide_number(c: Column) -> Column:
    """Exact decimal(38,18) of text that is a number (7, 7.0, .5, 1e3), else NULL."""
    return F.when(c.rlike(_NUMBER), strict_cast(c, _WIDE, "number"))


def wide_plain_decimal(c: Column) -> Column:
    """Exact decimal(38,18) of a plain signed decimal after removing thousands commas, else NULL."""
    text = F.translate(c, ",", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), strict_cast(text, _WIDE, "amount"))


def whole_from_wide(d: Column, to: str = "bigint") -> Column:
    """``d`` cast to ``to`` when its value is whole, else NULL; too large for ``to`` fails."""
    return F.when(d == F.floor(d), strict_cast(d, to, "whole number"))


def amount_from_wide(d: Column, scale: int, to: str | None = None) -> Column:
    """``d`` rounded half away from zero to ``scale`` places, cast to ``to``; overflow fails."""
    return strict_cast(F.round(d, scale), to or f"decimal(38,{scale})", "amount")


def is_whole_number(c: Column) -> Column:
    """True when the text is a number whose value is whole (7, 7.0, 1e3)."""
    d = F.when(c.rlike(_NUMBER), c.try_cast(_WIDE))
    return F.coalesce(d == F.floor(d), F.lit(False))


def parse_whole_number(c: Column, to: str = "bigint") -> Column:
    """Number whose value is whole, cast to ``to``; anything else is NULL.

    ``7``, ``7.0`` and ``1e3`` parse; ``7.5`` and ``1,000`` do not. A whole value
    too large for ``to`` raises instead of becoming NULL.
    """
    return whole_from_wide(wide_number(c), to)


def parse_plain_decimal(c: Column, scale: int, to: str | None = None) -> Column:
    """Plain signed decimal with thousands commas removed, rounded half away from zero.

    ``1,200.50`` and ``.2`` parse; ``$5``, ``20%`` and ``1e3`` do not. The value is
    rounded once, from the exact text, to ``scale`` places and cast to ``to`` (by
    default ``decimal(38, scale)``); an overflow of ``to`` raises.
    """
    return amount_from_wide(wide_plain_decimal(c), scale, to)


def parse_date(c: Column, formats: list[tuple[str, str]] | None = None) -> Column:
    """Date from the first matching shape that is also a real calendar day, else NULL."""
    fmts = DATE_FORMATS if formats is None else formats
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for shape, fmt in fmts])
