"""Report formatting for Brazilian readers and archive path building.

All expressions are built-in Spark functions. Times are rendered in UTC
whatever the session time zone is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import strip_blanks


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column | str) -> Column:
    """The UTC date and time of an instant as ``yyyy-MM-dd HH:mm:ss``. It is built
    without a time zone, so no session zone or daylight saving changes it."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")) / F.lit(Decimal(1_000_000))).cast("decimal(18,6)")
    wall_clock = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.substring(wall_clock.cast("string"), 1, 19)


def format_br_number(c: Column | str) -> Column:
    """``1234567.891`` as ``1.234.567,89``: two decimals rounded half-even,
    '.' between thousands groups and ',' as decimal mark. Null gives ''."""
    rounded = F.bround(_col(c), 2)
    return F.coalesce(F.translate(F.format_number(rounded, 2), ",.", ".,"), F.lit(""))


def format_br_money(c: Column | str) -> Column:
    """Currency text: ``R$ 1.234.567,89``, ``R$ -5,00``; null gives ''."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit("R$ "), format_br_number(c)))


def format_br_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` with one decimal, rounded half-even on
    the exact ratio, ',' as decimal mark and a trailing '%' (2 of 3 gives
    ``66,7%``). Integer arithmetic keeps the rounding exact."""
    n = _col(numerator).cast("long") * F.lit(1000)
    d = _col(denominator).cast("long")
    r = n % d
    q = ((n - r) / d).cast("long")
    tenths = (F.when(r * 2 > d, q + 1)
              .when((r * 2 == d) & (q % 2 == 1), q + 1)
              .otherwise(q))
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit(","),
                    (tenths % 10).cast("string"), F.lit("%"))


def format_iso_date(ts: Column | str) -> Column:
    return F.substring(utc_text(ts), 1, 10)


def format_br_date(ts: Column | str) -> Column:
    text = utc_text(ts)
    return F.concat(F.substring(text, 9, 2), F.lit("/"), F.substring(text, 6, 2), F.lit("/"), F.substring(text, 1, 4))


def format_br_minute(ts: Column | str) -> Column:
    """Day-first date and time to the minute; seconds are dropped, not rounded."""
    return F.concat(format_br_date(ts), F.substring(utc_text(ts), 11, 6))


# Characters that may not appear in an archived file name, each replaced by '_'.
UNSAFE_NAME_CHARACTERS = '<>:"/\\|?*'
SIDE_FOLDERS = {"finance": "financeiro", "receipt": "recebimento"}


def archive_file_name(path: Column | str) -> Column:
    """The text after the last '/', with unsafe characters replaced by '_';
    an empty name becomes ``arquivo.xlsx``."""
    name = F.translate(F.substring_index(_col(path), "/", -1), UNSAFE_NAME_CHARACTERS,
                       "_" * len(UNSAFE_NAME_CHARACTERS))
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("arquivo.xlsx"))


def archive_period_folder(period: Column | str) -> Column:
    """The period trimmed, with '/' and '\\' turned into '-'; empty gives ``sem-periodo``."""
    folder = F.translate(strip_blanks(_col(period)), "/\\", "--")
    return F.coalesce(F.nullif(folder, F.lit("")), F.lit("sem-periodo"))


def archive_path(branch: Column | str, period: Column | str, side: Column | str,
                 uploaded_at: Column | str, path: Column | str) -> Column:
    """``branch/period-folder/side-folder/yyyyMMdd_HHmmss_name`` for one upload."""
    side = _col(side)
    side_folder = (F.when(side == "finance", F.lit(SIDE_FOLDERS["finance"]))
                   .when(side == "receipt", F.lit(SIDE_FOLDERS["receipt"])))
    stamp = F.translate(utc_text(uploaded_at), " -:", "_")
    return F.concat(_col(branch), F.lit("/"), archive_period_folder(period), F.lit("/"),
                    side_folder, F.lit("/"), stamp, F.lit("_"), archive_file_name(path))
