"""Money measures: rounded sums, an exact ratio, and discount buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import MONEY_SUM_TYPE, RATIO_TYPE


def money_sum(c: Column | str) -> Column:
    """Sum of a two-place amount as decimal(22,2); NULL when every value is NULL.

    Rounding half away from zero to two places is exact here: the inputs already
    carry two places, so the sum is never re-rounded.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM_TYPE)


def exact_ratio(num: Column, den: Column, scale: int = 4, input_places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly and once.

    Both arguments are decimals (or integers) with at most ``input_places`` decimal
    places. The quotient is taken on whole units of 10^-input_places with an exact
    integer division, so no intermediate rounding can move the last digit. NULL when
    ``den`` is 0 or NULL.
    """
    unit = 10 ** scale
    shift = 10 ** input_places
    p = (num * shift).cast("decimal(38,0)")
    s = (den * shift).cast("decimal(38,0)")
    # |p/s| rounded half up = floor((2|p|*unit + |s|) / (2|s|))
    numer = (F.abs(p) * (2 * unit) + F.abs(s)).cast("decimal(38,0)")
    denom = (F.abs(s) * 2).cast("decimal(38,0)")
    floor_q = ((numer - numer % denom) / denom).cast("decimal(38,0)")
    signed = floor_q * F.signum(p).cast("decimal(1,0)") * F.signum(s).cast("decimal(1,0)")
    return F.when(s != 0, (signed / unit).cast(RATIO_TYPE))


# Discount buckets, first match wins: (label, upper bound inclusive). The dash
# in the labels is an en dash (U+2013). Everything above 0.30, and NULL, is '30%+'.
DISCOUNT_BUCKETS = [
    ("0%", None),
    ("0–10%", "0.10"),
    ("10–20%", "0.20"),
    ("20–30%", "0.30"),
]
DISCOUNT_TOP_BUCKET = "30%+"


def discount_bucket_rank(discount: Column) -> Column:
    """Position 1..5 of the discount's bucket; a negative discount lands in 2, NULL in 5."""
    expr = F.when(discount == F.lit(0).cast("decimal(6,4)"), F.lit(1))
    for i, (_, bound) in enumerate(DISCOUNT_BUCKETS[1:], start=2):
        expr = expr.when(discount <= F.lit(bound).cast("decimal(6,4)"), F.lit(i))
    return expr.otherwise(F.lit(len(DISCOUNT_BUCKETS) + 1))


def discount_bucket(rank: Column) -> Column:
    """Label of a bucket position from :func:`discount_bucket_rank`."""
    labels = [label for label, _ in DISCOUNT_BUCKETS] + [DISCOUNT_TOP_BUCKET]
    expr = F.when(rank == 1, F.lit(labels[0]))
    for i, label in enumerate(labels[1:], start=2):
        expr = expr.when(rank == i, F.lit(label))
    return expr
