"""Text parsers agree with a direct Python reading of the number rules on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions import parsing as P

blank = st.sampled_from(["", " ", "  "])
sign = st.sampled_from(["", "-", "+"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=9)
fraction = st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text(alphabet="0123456789", min_size=1, max_size=6)))
plain_number = st.builds(lambda a, s, d, f, b: a + s + d + f + b, blank, sign, digits, fraction, blank)
junk = st.sampled_from(["", "n/a", "bad", "-", "$-", "1,024", "12.0", "1 000", "--1", "4.2.1"])
texts = st.one_of(plain_number, junk, st.none())


def reference_decimal(text, precision, scale, currency=False):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "") if currency else text
    t = t.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal(10) ** (precision - scale) else value


def reference_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=20, max_size=60))
def test_parsers_match_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select(
        "i",
        P.parse_decimal("t", 6, 4).alias("rate"),
        P.parse_decimal("t", 8, 4).alias("roi"),
        P.parse_currency("t").alias("cost"),
        P.parse_int("t").alias("n"),
    ).collect()
    for r in got:
        text = values[r["i"]]
        assert r["rate"] == reference_decimal(text, 6, 4), text
        assert r["roi"] == reference_decimal(text, 8, 4), text
        assert r["cost"] == reference_decimal(text, 12, 2, currency=True), text
        assert r["n"] == reference_int(text), text


def reference_date(text):
    import datetime

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


day_text = st.builds(
    lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
    st.integers(min_value=1900, max_value=2100),
    st.integers(min_value=0, max_value=13),
    st.integers(min_value=0, max_value=32),
    st.sampled_from(["-", "-", "-", "/"]),
)
other_dates = st.sampled_from(["", "15/03/2021", "2021-3-5", "2021", "2021-02-30", "2020-02-29", "2021-02-29"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(day_text, other_dates, st.none()), min_size=20, max_size=60))
def test_date_parser_accepts_real_iso_dates_only(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    for r in df.select("i", P.parse_date("t").alias("d")).collect():
        assert r["d"] == reference_date(values[r["i"]]), values[r["i"]]


def reference_days(text):
    if text is None:
        return None
    token = text.split(" ", 1)[0]
    if not re.fullmatch(r"\+?[0-9]+", token):
        return None
    value = int(token)
    return value if value < 2**31 else None


duration_text = st.builds(
    lambda lead, n, unit: lead + n + unit,
    st.sampled_from(["", "", " "]),
    st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=11), st.sampled_from(["unknown", "-3", "+7", "1.5"])),
    st.sampled_from(["", " days", " Days ", " weeks", "days"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(duration_text, st.none()), min_size=20, max_size=60))
def test_duration_days_reads_the_leading_count(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, duration string")
    for r in df.select("i", P.duration_days("duration").alias("d")).collect():
        assert r["d"] == reference_days(values[r["i"]]), values[r["i"]]
