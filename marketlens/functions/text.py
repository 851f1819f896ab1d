"""Text cleaning, title case and display-name expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, next line, no-break
# space, ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space). Spark's plain trim()
# only removes U+0020.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Alternating runs of letters and non-letters, used for title case.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# Markers after which a company's legal name is cut for display, in the order tried.
COMPANY_NAME_MARKERS = [" LINHAS AÉREAS", " - VIAÇÃO", " SERVIÇOS DE"]
COMPANY_FALLBACK = "Companhia"
DISPLAY_NAME_MAX_CHARS = 24


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null.

    A character-set trim (no regular expression), so it stays cheap inside codegen.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Strip Unicode whitespace and turn the empty string into null."""
    return F.nullif(strip_unicode(c), F.lit(""))


def clean_with_null_markers(c: Column | str, markers: list[str]) -> Column:
    """Strip, then map the empty string and the given placeholder texts to null."""
    stripped = strip_unicode(c)
    return F.when(~stripped.isin(["", *markers]), stripped)


def record_digest(columns: list[str]) -> Column:
    """SHA-256 of a record's values, 32 bytes that stand for all of them when records are compared.

    Each value has its length before it and a null has none, so no two records give the same text.
    """
    values = F.array(*[F.col(c).cast("string") for c in columns])
    marked = F.transform(values, lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.coalesce(F.unhex(F.sha2(F.array_join(marked, ""), 256)), F.lit(b""))  # never null, which joins needn't check then


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter after every non-letter and lower the other letters.

    'SÃO JOSÉ-DO NORTE' -> 'São José-Do Norte'; null and '' are kept.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def has_only_upper_cased_letters(c: Column | str) -> Column:
    """At least one cased letter and none in lower case."""
    value = col_of(c)
    return (F.upper(value) == value) & (F.lower(value) != value)


def company_display_name(code: Column | str, name: Column | str) -> Column:
    """Short readable name of a company from its code and registered name."""
    code_c = col_of(code)
    cleaned = clean_text(name)
    cut = reduce(
        lambda acc, marker: acc.when(cleaned.contains(marker), F.substring_index(cleaned, marker, 1)),
        COMPANY_NAME_MARKERS[1:],
        F.when(cleaned.contains(COMPANY_NAME_MARKERS[0]),
               F.substring_index(cleaned, COMPANY_NAME_MARKERS[0], 1)),
    ).otherwise(cleaned)
    return (
        F.when(cleaned.isNull(), F.coalesce(code_c, F.lit(COMPANY_FALLBACK)))
        .when((F.length(cut) > DISPLAY_NAME_MAX_CHARS) & code_c.isNotNull(), code_c)
        .when(has_only_upper_cased_letters(cut), title_case(cut))
        .otherwise(cut)
    )


def formula_safe(c: Column | str) -> Column:
    """Prefix an apostrophe to text a spreadsheet would read as a formula."""
    value = col_of(c)
    return F.when(value.rlike(r"(?U)^\s*[=+@\-]"), F.concat(F.lit("'"), value)).otherwise(value)
