"""Number parsing, null-aware aggregates and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import clean_text, col_of

_INTEGER_TEXT = r"^-?[0-9]+$"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_integer(c: Column | str, cleaned: bool = False) -> Column:
    """Cleaned text of an optional minus sign and ASCII digits as bigint, else null.

    Spark's integral cast already rejects everything else except a leading '+', which is
    excluded explicitly (no regular expression on the hot path).
    """
    text = col_of(c) if cleaned else clean_text(c)
    return F.when(~text.startswith("+"), text.try_cast("bigint"))


def parse_decimal_comma(c: Column | str, cleaned: bool = False) -> Column:
    """Published decimal form: drop every '.', read ',' as the decimal point.

    '1.234,5' -> 1234.5; '12.5' -> 125.0; unreadable text -> null.
    """
    normalized = F.translate(col_of(c) if cleaned else clean_text(c), ",.", ".")
    return F.when(normalized.rlike(_DECIMAL_TEXT), normalized.try_cast("double"))


def zero_sum(c: Column | str) -> Column:
    """Sum that is 0 instead of null when there is no value."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))


def count_true(c: Column | str) -> Column:
    """Rows where the condition is true (null conditions are skipped); 0 if none."""
    return F.coalesce(F.count_if(col_of(c)), F.lit(0)).cast("bigint")


def any_true(c: Column | str) -> Column:
    """True if some row has the condition, false otherwise (also for no rows)."""
    return F.coalesce(F.bool_or(col_of(c)), F.lit(False))


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct values counting a null as one value of its own."""
    value = col_of(c)
    return (F.count_distinct(value)
            + F.coalesce(F.max(value.isNull().cast("int")), F.lit(0))).cast("bigint")


def safe_ratio(num: Column | str, den: Column | str, factor: float = 1.0) -> Column:
    """num / den · factor when both are present and den > 0, else null."""
    n, d = col_of(num), col_of(den)
    return F.when(n.isNotNull() & d.isNotNull() & (d > 0),
                  n.cast("double") / d.cast("double") * F.lit(float(factor)))


def ratio_nonzero(num: Column | str, den: Column | str, factor: float = 1.0) -> Column:
    """num / den · factor when den is present and not zero (negative allowed)."""
    n, d = col_of(num), col_of(den)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0),
                  n.cast("double") / d.cast("double") * F.lit(float(factor)))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """(current − previous) / previous · 100; null on a null or zero base."""
    cur, prev = col_of(current), col_of(previous)
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0),
                  (cur.cast("double") - prev.cast("double")) / prev.cast("double") * F.lit(100.0))


def growth_ratio_percent(current: Column | str, previous: Column | str) -> Column:
    """(current / previous − 1) · 100 for a positive base, else null."""
    cur, prev = col_of(current), col_of(previous)
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev > 0),
                  (cur.cast("double") / prev.cast("double") - F.lit(1.0)) * F.lit(100.0))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month, null unless the year is 1..9999 and the month 1..12."""
    y, m = col_of(year), col_of(month)
    ok = y.isNotNull() & m.isNotNull() & y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
