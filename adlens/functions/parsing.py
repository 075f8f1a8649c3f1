"""Parse raw campaign text into typed values.

Every parser is a Column expression evaluated inside whole-stage codegen. Bad
text becomes NULL instead of failing the job, so one malformed record can
never stop a load; the quality jobs count such values separately.

The parsers are written as SQL expression text and wrapped once with
`F.expr`, which keeps building a plan cheap: one call per column instead of one
per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A whole number: optional sign and digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# An unsigned count of days at the start of a duration such as '30 days'.
DAY_COUNT_TEXT = r"^[+]?[0-9]+$"
# Currency decoration removed from acquisition cost before it is read.
CURRENCY_MARKS = "$,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ident(name: str) -> str:
    return f"`{name}`"


# ---- SQL text of the parsers, for a column name ----

def currency_text_sql(name: str) -> str:
    return f"translate({_ident(name)}, '{CURRENCY_MARKS}', '')"


def decimal_sql(text_sql: str, precision: int, scale: int) -> str:
    """try_cast of trimmed text: plain numbers are read and rounded half up; anything else is NULL."""
    return f"try_cast({text_sql} AS DECIMAL({precision},{scale}))"


def int_sql(text_sql: str) -> str:
    return f"try_cast({text_sql} AS INT)"


def date_sql(text_sql: str, fmt: str = "yyyy-MM-dd") -> str:
    return f"try_to_date({text_sql}, '{fmt}')"


def duration_days_sql(name: str = "duration") -> str:
    token = f"substring_index({_ident(name)}, ' ', 1)"
    return f"CASE WHEN {token} RLIKE '{DAY_COUNT_TEXT}' THEN try_cast({token} AS INT) END"


# ---- Column versions ----

def strip_currency(text: Column | str) -> Column:
    """Remove every '$' and ',' from currency text such as '$16,174.00'."""
    return F.translate(_col(text), CURRENCY_MARKS, "")


def is_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_TEXT)


def is_integer_text(text: Column | str) -> Column:
    return _col(text).rlike(INTEGER_TEXT)


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Read a plain decimal number, rounded half up to `scale` places.

    NULL for NULL, empty or malformed text and for values that overflow
    decimal(precision, scale). Surrounding white space is ignored.
    """
    if isinstance(text, str):
        return F.expr(decimal_sql(_ident(text), precision, scale))
    return text.try_cast(f"decimal({precision},{scale})")


def parse_currency(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Currency text such as '$16,174.00' as decimal(12,2); NULL when it does not parse."""
    if isinstance(text, str):
        return F.expr(decimal_sql(currency_text_sql(text), precision, scale))
    return strip_currency(text).try_cast(f"decimal({precision},{scale})")


def parse_int(text: Column | str) -> Column:
    """Read a whole number that fits 32 bits; NULL otherwise."""
    if isinstance(text, str):
        return F.expr(int_sql(_ident(text)))
    return text.try_cast("int")


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Read a date in pattern `fmt`; NULL for impossible dates and other layouts."""
    if isinstance(text, str):
        return F.expr(date_sql(_ident(text), fmt))
    return F.try_to_date(text, fmt)


def duration_days(duration: Column | str = "duration") -> Column:
    """Days from duration text: the token before the first space as a whole number.

    The unit is ignored ('2 weeks' gives 2). NULL when the token is not an
    unsigned whole number within 32 bits.
    """
    if isinstance(duration, str):
        return F.expr(duration_days_sql(duration))
    token = F.substring_index(duration, " ", 1)
    return F.when(token.rlike(DAY_COUNT_TEXT), token.try_cast("int"))


def month_label(date: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(_col(date), "yyyy-MM")
