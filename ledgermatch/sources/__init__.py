"""Readers and writers: stored tables, workbook files and the run history store."""
