"""Why the amounts of a key differ: faulty input, or a real gap.

Equal lines are first brought together, with their number; the sums that each
reading of the lines gives then come from one more aggregation. So every line is
read once, and a key with very many lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import coerce_amount, normalize_document, normalize_series, parse_br_amount
from ledgermatch.operators import reconcile as rec
from ledgermatch.operators.prepare import FINANCE_LAYOUT, RECEIPT_LAYOUT, SCOPE, RawLayout

KEY = (*SCOPE, "document", "series")


def _distinct_lines(lines: DataFrame, layout: RawLayout, is_finance: bool) -> DataFrame:
    """One row per key and set of lines that are equal in every column.

    Lines are told apart by a digest of all columns. Every line takes it through the
    shuffle, where it can't be compressed, so it is kept as 16 bytes."""
    digest = F.sha2(F.to_json(F.struct(*sorted(lines.columns))).cast("binary"), 256)
    line = F.substring(F.unhex(digest), 1, 16)
    return (lines.where(F.col(layout.document).isNotNull())
            .select(*SCOPE, normalize_document(layout.document).alias("document"), normalize_series(layout.series).alias("series"),
                    coerce_amount(layout.amount).alias("amount"), parse_br_amount(layout.amount).alias("notation"), line.alias("line"))
            .groupBy(*KEY, "line").agg(F.count("*").alias("n"), F.max("amount").alias("amount"), F.max("notation").alias("notation"))
            .withColumn("is_finance", F.lit(is_finance)))


def explain_mismatches(finance_lines: DataFrame, receipt_lines: DataFrame, tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """Every key whose amounts differ by more than ``tolerance``, with the difference that is
    left when amounts are also read in Brazilian notation (``notation_difference``) and
    when lines that are equal in every column count once (``single_difference``), the
    number of lines whose amount cannot be read at all, and the ``cause``: the first of
    NOTATION, REPEATED_LINES, UNREAD_AMOUNT and UNEXPLAINED that holds."""
    limit = rec.tolerance_literal(tolerance)
    lines = _distinct_lines(finance_lines, FINANCE_LAYOUT, True).unionByName(_distinct_lines(receipt_lines, RECEIPT_LAYOUT, False))

    def difference(amount: Column) -> Column:
        signed = F.when(F.col("is_finance"), amount).otherwise(-amount)
        return F.coalesce(F.sum(signed.cast("decimal(34,6)")), F.lit(0)).cast("decimal(35,6)")

    n = F.col("n").cast("decimal(12,0)")
    keys = lines.groupBy(*KEY).agg(
        F.bool_or("is_finance").alias("_in_finance"), F.bool_or(~F.col("is_finance")).alias("_in_receipt"),
        difference(F.col("amount") * n).alias("difference"),
        difference(F.col("notation") * n).alias("notation_difference"),
        difference(F.col("amount")).alias("single_difference"),
        F.coalesce(F.sum(F.when(F.col("notation").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unread_lines"))
    cause = (F.when(F.abs("notation_difference") <= limit, "NOTATION").when(F.abs("single_difference") <= limit, "REPEATED_LINES")
             .when(F.col("unread_lines") > 0, "UNREAD_AMOUNT").otherwise("UNEXPLAINED"))
    return keys.where(F.col("_in_finance") & F.col("_in_receipt") & (F.abs("difference") > limit)).select(
        *KEY, "difference", "notation_difference", "single_difference", "unread_lines", cause.alias("cause"))
