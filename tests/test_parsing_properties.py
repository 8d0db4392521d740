"""Column functions against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.money import exact_ratio
from ordermart.functions.parsing import parse_date, parse_plain_decimal, parse_whole_number
from ordermart.functions.text import MISSING_TOKENS, UNICODE_WHITE_SPACE, clean_text

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def py_clean(v):
    if v is None:
        return None
    t = v.strip(UNICODE_WHITE_SPACE)
    return None if t in MISSING_TOKENS else t


def py_whole(t):
    if t is None or not NUMBER.fullmatch(t):
        return None
    d = Decimal(t)
    if abs(d) >= Decimal(10) ** 18:
        return "overflow"
    return int(d) if d == d.to_integral_value() else None


def py_amount(t, places):
    if t is None:
        return None
    t = t.replace(",", "")
    if not PLAIN.fullmatch(t):
        return None
    return Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def py_date(t):
    if t is None:
        return None
    for shape, fmt in ((r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


pad = st.sampled_from(["", " ", "\t", "\xa0", "　", "\r", "  "])
digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
numberish = st.one_of(
    st.builds(lambda a, b: f"{a}.{b}", digits, digits),
    st.builds(lambda s, a: f"{s}{a}", st.sampled_from(["", "-", "+"]), digits),
    st.builds(lambda a, e: f"{a}e{e}", digits, st.integers(0, 3)),
    st.builds(lambda a: f"{a[:1]},{a}", digits),
    st.builds(lambda a: f".{a}", digits),
    st.sampled_from(["$5", "20%", "#VALUE!", "x", "NA", "n/a", "None", "", "1.", "7.5"]),
)
cell = st.one_of(st.none(), st.builds(lambda p, v, q: p + v + q, pad, numberish, pad))
datey = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2025)),
    st.builds(lambda y, m, d: f"{y}-{m:02d}-{d:02d}", st.integers(1999, 2025), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["junk", "1/5/20", "2020-1-5", "3/6/2021 10:00", "NULL"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(cell, min_size=1, max_size=40))
def test_numbers_match_python_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string").select(clean_text(F.col("c")).alias("t"))
    rows = df.select("t", parse_plain_decimal(F.col("t"), 2).alias("a2"), parse_plain_decimal(F.col("t"), 4).alias("a4")).collect()
    for r, c in zip(rows, cells):
        assert r["t"] == py_clean(c)
        assert r["a2"] == py_amount(r["t"], 2) and r["a4"] == py_amount(r["t"], 4)
    safe = [c for c in cells if py_whole(py_clean(c)) != "overflow"]
    if safe:
        got = spark.createDataFrame([(c,) for c in safe], "c string").select(parse_whole_number(clean_text(F.col("c")), "bigint")).collect()
        assert [r[0] for r in got] == [py_whole(py_clean(c)) for c in safe]


@settings(max_examples=6, deadline=None)
@given(st.lists(datey, min_size=1, max_size=40))
def test_dates_match_python_rules(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date(F.col("t"))).collect()]
    assert got == [py_date(t) for t in texts]


cents = st.integers(-10**15, 10**15)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(p).scaleb(-2), Decimal(s).scaleb(-2)) for p, s in pairs]
    df = spark.createDataFrame(rows, "p decimal(22,2), s decimal(22,2)")
    got = [r[0] for r in df.select(exact_ratio(F.col("p"), F.col("s"))).collect()]
    ctx = Context(prec=80)
    for (p, s), g in zip(rows, got):
        want = None if s == 0 else ctx.divide(p, s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP, context=ctx)
        assert g == want, (p, s, g, want)
