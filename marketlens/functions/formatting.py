"""Display and export formatting as Column expressions (Brazilian Portuguese locale)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import col_of, formula_safe

MISSING = "—"
NO_INFORMATION = "Sem informação"
# Month abbreviations, January to December.
MONTHS_PT = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def _swap_marks(text: Column) -> Column:
    """'1,234.5' (en) -> '1.234,5' (pt-BR)."""
    return F.translate(text, ",.", ".,")


def format_integer(c: Column | str) -> Column:
    """Rounded half-even to an integer, '.' as thousands mark: 1234567 -> '1.234.567'."""
    v = col_of(c)
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(_swap_marks(F.format_number(v.cast("double"), 0)))


def format_decimal(c: Column | str, decimals: int = 1) -> Column:
    v = col_of(c)
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(
        _swap_marks(F.format_number(v.cast("double"), decimals)))


def format_percent(c: Column | str, decimals: int = 1) -> Column:
    v = col_of(c)
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(F.concat(format_decimal(v, decimals), F.lit("%")))


def format_compact(c: Column | str) -> Column:
    """Magnitude with two decimals: ' bi', ' mi', ' mil'; below a thousand as integer."""
    v = col_of(c).cast("double")
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(MISSING))
            .when(a >= 1e9, F.concat(format_decimal(v / 1e9, 2), F.lit(" bi")))
            .when(a >= 1e6, F.concat(format_decimal(v / 1e6, 2), F.lit(" mi")))
            .when(a >= 1e3, F.concat(format_decimal(v / 1e3, 2), F.lit(" mil")))
            .otherwise(format_integer(v)))


def format_month(c: Column | str) -> Column:
    """'jul/2026' for a date; missing for null."""
    v = col_of(c)
    names = F.array(*[F.lit(m) for m in MONTHS_PT])
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(
        F.concat(F.element_at(names, F.month(v)), F.lit("/"), F.year(v).cast("string")))


def format_period(start: Column | str, end: Column | str) -> Column:
    """Both months of a range: 'ago/2021 — jul/2026'."""
    return F.concat(format_month(start), F.lit(f" {MISSING} "), format_month(end))


def format_full_number(c: Column | str) -> Column:
    """All digits of a number, or words where there is none."""
    return F.when(col_of(c).isNull(), F.lit(NO_INFORMATION)).otherwise(format_integer(c))


def plain_double_text(c: Column | str) -> Column:
    """Shortest digits of a double in plain notation ('1.5', '12345678.0', '0.001')."""
    text = col_of(c).cast("double").cast("string")  # such as '1.2345678E7' from ten million on and below a thousandth
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(text, r"^-|[.]0(?=E)|[.](?=\d*E)|E.*", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(exponent.isNull(), text).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))


def csv_quote(text: Column) -> Column:
    """Quote a field holding ';', '"' or a line break, doubling inner quotes."""
    return F.when(text.rlike('[;"\\r\\n]'),
                  F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_field(c: str, data_type: T.DataType, decimal_comma: bool = True, formula_guard: bool = True) -> Column:
    """A column's value as one CSV field: null empty, doubles with a decimal comma,
    dates ISO, text guarded against spreadsheet formulas and quoted when needed."""
    v = F.col(f"`{c}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = plain_double_text(v)
        if decimal_comma:
            text = F.translate(text, ".", ",")
    elif isinstance(data_type, T.StringType):
        text = formula_safe(v) if formula_guard else v
    elif isinstance(data_type, T.BooleanType):
        text = F.when(v, F.lit("true")).when(~v, F.lit("false"))
    else:
        text = v.cast("string")
    return F.coalesce(csv_quote(text), F.lit(""))
