"""Column rules on individual values, including odd spellings."""

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgermatch.functions import locale_br as br
from ledgermatch.functions import normalize as fn


# The values below are made up for the test.


def apply(spark, rule, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r.x for r in df.select(rule(F.col("v")).alias("x")).collect()]


def test_documents(spark):
    values = [None, "000123", " 123 ", "000", "  ", "", "00ab-1", "0.5", "1200", "12 3", "123.0",
              "\t0042 ", " 007　"]
    assert apply(spark, fn.normalize_document, values) == [
        "", "123", "123", "0", "0", "0", "ab-1", ".5", "1200", "12 3", "123.0", "42", "7"]


def test_series(spark):
    cases = {None: "", "  ": "", "700": "7", "70000": "7", "700.0": "7", "007": "7", "7 00": "7",
             "9": "9", "900": "9", "1": "1", "10": "1", "010": "1", "1.000": "1", "0": "0",
             "000": "0", "0.0": "0", "1.50": "1.5", "10.50": "10.5", ".5": "0.5", "5.": "5",
             " a 1": "A1", "a10": "A10", "1e3": "1E3", "101": "101", "1.000.000": "1.000.000",
             ".": ".", "-700": "-700", "7,0": "7,0", "0.00001": "0.00001"}
    assert apply(spark, fn.normalize_series, list(cases)) == list(cases.values())


def test_amounts(spark):
    cases = {" 12.5 ": Decimal("12.5"), "1e3": Decimal("1000"), "1.234568e+03": Decimal("1234.568"),
             "-5": Decimal("-5"), None: Decimal(0), "": Decimal(0), "n/d": Decimal(0),
             "NaN": Decimal(0), "#VALOR!": Decimal(0), "1.234,56": Decimal(0),
             "R$ 1.234,56": Decimal(0), "1234567890123456789": Decimal(0), "+.5": Decimal("0.5")}
    assert apply(spark, fn.coerce_amount, list(cases)) == list(cases.values())


def test_brazilian_amounts(spark):
    cases = {"0,02": Decimal("0.02"), "R$ 1.234,56": Decimal("1234.56"),
             "1234.56": Decimal("1234.56"), "-R$ 5,00": Decimal("-5"), "1.234": Decimal("1.234"),
             "1,234.56": Decimal("1.23456"), None: None, "": None, "abc": None, "1.234.567": None,
             "(5,00)": None, "NaN": None, "#VALOR!": None, " 1 234,5 ": Decimal("1234.5"),
             "1\u00a0234": None, "1\t2": None}
    assert apply(spark, fn.parse_br_amount, list(cases)) == list(cases.values())


def test_dates(spark):
    cases = {"2026-07-01": dt.datetime(2026, 7, 1), "03/04/2026": dt.datetime(2026, 4, 3),
             " 2026-07-01 09:05:59 ": dt.datetime(2026, 7, 1, 9, 5, 59), None: None, "": None,
             "46204": None, "31/02/2026": None, "00/00/0000": None, "2026-13-01": None,
             "sem data": None, "2026-7-1": None, "2026-07-01 24:00:00": None,
             "##/##/####": None}
    assert apply(spark, fn.coerce_date, list(cases)) == list(cases.values())


def test_money_and_rates(spark):
    money = apply(spark, br.format_br_money, [Decimal("1234567.891"), Decimal("-5"),
                                               Decimal("-1234.5"), Decimal("0"), Decimal("0.125"),
                                               None], "decimal(18,3)")
    assert money == ["R$ 1.234.567,89", "R$ -5,00", "R$ -1.234,50", "R$ 0,00", "R$ 0,12", ""]
    df = spark.createDataFrame([(2, 3), (3, 3), (0, 4), (1, 8), (1, 16)], "ok long, n long")
    rates = [r.x for r in df.select(br.format_br_rate("ok", "n").alias("x")).collect()]
    assert rates == ["66,7%", "100,0%", "0,0%", "12,5%", "6,2%"]


def test_dates_and_paths(spark):
    ts = dt.datetime(2026, 7, 3, 9, 5, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(br.format_iso_date("t").alias("a"), br.format_br_date("t").alias("b"),
                    br.format_br_minute("t").alias("c")).first()
    assert (row.a, row.b, row.c) == ("2026-07-03", "03/07/2026", "03/07/2026 09:05")
    up = dt.datetime(2026, 8, 1, 9, 0, 0, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [("101", "07/2026", "finance", up, "tmp/a:b?.xlsx"), ("101", "  ", "receipt", up, "x/"),
         ("101", " 07\\2026 ", "receipt", up, "in\\box<1>.xlsx")],
        "branch string, period string, side string, uploaded_at timestamp, path string")
    paths = [r.p for r in files.select(
        br.archive_path("branch", "period", "side", "uploaded_at", "path").alias("p")).collect()]
    assert paths == ["101/07-2026/financeiro/20260801_090000_a_b_.xlsx",
                     "101/sem-periodo/recebimento/20260801_090000_arquivo.xlsx",
                     "101/07-2026/recebimento/20260801_090000_in_box_1_.xlsx"]


def test_configured_date_formats(spark):
    month_first = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyyMMdd")
    got = apply(spark, lambda c: fn.coerce_date(c, month_first),
                ["03/04/2026", "2026-07-01", "20260701", "31/12/2026", "2026-07-01 10:00:00"])
    assert got == [dt.datetime(2026, 3, 4), dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1),
                   None, None]
    with pytest.raises(ValueError):
        fn.date_layout("dd/MMM/yyyy")


def test_impossible_times_are_no_dates(spark):
    from ledgermatch.functions.normalize import coerce_date
    raw = ["2026-07-01 10:00:60", "2026-12-31 23:59:60", "01/01/0000", "0000-01-01", "2026-07-01 10:00:59"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string").select(coerce_date("raw").isNull().alias("none"))
    assert [r.none for r in df.collect()] == [True, True, True, True, False]


def test_report_times_are_utc_in_every_session_zone(spark):
    from ledgermatch.functions.locale_br import format_br_date, utc_text
    from pyspark.sql import functions as F
    try:
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            moments = spark.sql("select timestamp_seconds(s) t from values (1772937000L), (1793500200L), (1793503800L) v(s)")
            shown = moments.select(F.substring(utc_text("t"), 1, 16), format_br_date("t")).collect()
            assert [tuple(r) for r in shown] == [("2026-03-08 02:30", "08/03/2026"), ("2026-11-01 02:30", "01/11/2026"),
                                                 ("2026-11-01 03:30", "01/11/2026")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
