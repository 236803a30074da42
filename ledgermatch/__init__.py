"""Spark-native reconciliation of a finance ledger against a receipts ledger.

The package turns two loosely formatted ledgers (tabular exports or decoded
spreadsheet workbooks) into per-key reconciliations for any number of
branches and periods at once, and keeps a searchable history of stored runs.
Every job is a chain of DataFrame operations; nothing collects ledger rows to
the Spark driver.
"""

from ledgermatch.operators.reconcile import reconcile

__all__ = ["reconcile"]
