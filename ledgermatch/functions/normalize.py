"""Column expressions that clean raw ledger cells.

Every function takes and returns a ``Column`` built from Spark's built-in
expressions, so the work stays inside whole-stage code generation and runs
wherever the column lives. Null handling and ANSI-safe parsing (``try_``
functions) are part of each rule.
"""

from __future__ import annotations

import functools
import unicodedata
from decimal import Decimal

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode separators,
# tab to carriage return, the information separators U+001C..U+001F and NEL.
WHITESPACE_CHARS = "".join(
    ch for ch in map(chr, range(0x110000))
    if unicodedata.category(ch) in ("Zs", "Zl", "Zp") or "\t" <= ch <= "\r"
    or "\x1c" <= ch <= "\x1f" or ch == "\x85")
DIGITS = "0123456789"

# Plain decimal text: optional sign, digits with at most one point (at least
# one digit) and an optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY_TYPE = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_BUILT: dict = {}


def _reused(rule):
    """Build a rule's expression once per column name and Spark context.

    Each function call of an expression is a round trip to the JVM, and the
    cleaning rules are made of dozens of them; an unresolved expression can
    be reused by every DataFrame of the same context.
    """
    @functools.wraps(rule)
    def build(c, *args):
        if not isinstance(c, str):
            return rule(c, *args)
        key = (rule.__name__, c, args, id(SparkContext._active_spark_context))
        if key not in _BUILT:
            _BUILT[key] = rule(c, *args)
        return _BUILT[key]
    return build


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and no-break spaces included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def remove_blanks(c: Column | str) -> Column:
    """Remove every white-space character."""
    return F.translate(_col(c), WHITESPACE_CHARS, "")


def digit_shape(c: Column | str) -> Column:
    """The text with every ASCII digit written as 9, to test layouts such as
    ``9999-99-99`` without a regular expression."""
    return F.translate(_col(c), DIGITS, "9" * len(DIGITS))


@_reused
def normalize_document(c: Column | str) -> Column:
    """Document identifier: null gives ''; otherwise strip outer blanks and
    leading zeros, and an identifier made only of zeros or blanks gives '0'.
    Case, inner spaces and other characters are kept."""
    c = _col(c)
    unpadded = F.ltrim(strip_blanks(c), F.lit("0"))
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.coalesce(F.nullif(unpadded, F.lit("")), F.lit("0")))


@_reused
def normalize_series(c: Column | str) -> Column:
    """Series: null gives ''; otherwise upper-case without any white space.

    Plain numbers (ASCII digits, at most one point) are rewritten so the
    spellings of both systems agree: a whole number loses leading and trailing
    zeros (700, 70000, 007 and 700.0 all give 7; nothing left gives 0), and a
    number with a non-zero fraction gets its shortest decimal form (10.50 gives
    10.5, .5 gives 0.5). Anything else is kept as it is.
    """
    c = _col(c)
    s = remove_blanks(F.upper(c))
    not_digits = F.translate(s, DIGITS, "")
    is_plain = (((not_digits == "") | (not_digits == "."))
                & (F.length(s) > F.length(not_digits)))
    whole_unpadded = F.ltrim(F.substring_index(s, ".", 1), F.lit("0"))
    fraction = F.rtrim(F.when(s.contains("."), F.substring_index(s, ".", -1))
                       .otherwise(F.lit("")), F.lit("0"))
    as_whole = F.coalesce(F.nullif(F.rtrim(whole_unpadded, F.lit("0")), F.lit("")), F.lit("0"))
    as_decimal = F.concat(F.coalesce(F.nullif(whole_unpadded, F.lit("")), F.lit("0")),
                          F.lit("."), fraction)
    numeric_form = F.when(fraction == "", as_whole).otherwise(as_decimal)
    return (F.when(c.isNull(), F.lit(""))
            .when(is_plain, numeric_form)
            .otherwise(s))


def match_key(document: Column | str, series: Column | str) -> Column:
    """Display and search key ``document|series``; grouping never uses it."""
    return F.concat(_col(document), F.lit("|"), _col(series))


def _plain_number(text: Column) -> Column:
    """Exact decimal value of plain number text, null when it is not one or
    needs more than 18 integer digits."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


@_reused
def coerce_amount(c: Column | str) -> Column:
    """Amount as the reconciliation reads it by default: the exact value of a
    plain number after trimming, and 0 for anything else (null included)."""
    return F.coalesce(_plain_number(strip_blanks(c)), F.lit(Decimal(0)).cast(MONEY_TYPE))


@_reused
def parse_br_amount(c: Column | str) -> Column:
    """Amount written Brazilian style: drop every 'R$' and space; when a comma
    remains, dots are thousands separators and the comma is the decimal mark.
    Unreadable or blank text gives null."""
    text = F.translate(F.replace(strip_blanks(c), F.lit("R$"), F.lit("")), " ", "")
    decimal_comma = F.translate(F.replace(text, F.lit("."), F.lit("")), ",", ".")
    candidate = F.when(text.contains(","), decimal_comma).otherwise(text)
    return _plain_number(candidate)


def amount_reader(locale: str | None):
    """The amount rule for a ledger: the default plain-number reading, or the
    Brazilian one with unreadable values counted as 0."""
    if locale is None:
        return coerce_amount
    if locale == "pt_BR":
        return lambda c: F.coalesce(parse_br_amount(c), F.lit(Decimal(0)).cast(MONEY_TYPE))
    raise ValueError(f"unsupported amount locale: {locale!r}")


# Posting-time layouts accepted by default: ISO date and time, ISO date, day-first date.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")
_DATE_FIELDS = (("yyyy", "year"), ("MM", "month"), ("dd", "day"), ("HH", "hour"),
                ("mm", "minute"), ("ss", "second"))


def date_layout(pattern: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """The digit shape of a fixed-width numeric date pattern and the 1-based
    position and width of each field (``dd/MM/yyyy`` gives ``99/99/9999``)."""
    shape, fields = pattern, {}
    for token, field in _DATE_FIELDS:
        at = pattern.find(token)
        if at >= 0:
            fields[field] = (at + 1, len(token))
            shape = shape.replace(token, "9" * len(token))
    if not {"year", "month", "day"} <= fields.keys() or any(ch.isalpha() for ch in shape):
        raise ValueError(f"unsupported date format {pattern!r}; use yyyy, MM, dd, HH, mm, ss")
    return shape, fields


@_reused
def coerce_date(c: Column | str, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """Posting time without a time zone, read with the first of ``formats``
    whose layout the trimmed text has; each must be a real calendar date and
    time, and a date-only format gives midnight. By default: ISO date and
    time, ISO date, and day-first ``dd/MM/yyyy`` (so ``03/04/2026`` is 3
    April). Anything else, bare spreadsheet serials included, gives null."""
    t = strip_blanks(c)
    shape = digit_shape(t)
    zero = F.lit(0)
    result = None
    for pattern in formats:
        layout, fields = date_layout(pattern)

        def part(field: str) -> Column:
            if field not in fields:
                return zero
            start, width = fields[field]
            return F.substring(t, start, width).try_cast("int")

        # A timestamp accepts second 60 and year 0; neither is a real time here.
        value = F.when((part("year") >= 1) & (part("second") < 60), F.try_make_timestamp_ntz(
            part("year"), part("month"), part("day"), part("hour"), part("minute"), part("second")))
        result = (F.when(shape == layout, value) if result is None
                  else result.when(shape == layout, value))
    return result
