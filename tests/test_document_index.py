"""Searching through the document index finds what a scan of all divergences finds."""

import os
import re

import duckdb

from ledgermatch.plans import history
from ledgermatch.sources import document_index
from ledgermatch.sources.tables import read_table


def found(job, *args, **options):
    return sorted(r.run_id for r in job(*args, **options).select("run_id").collect())


def test_a_search_reads_few_entries(spark, sf_medium, tmp_path):
    history.index_documents(spark, sf_medium, index_dir=str(tmp_path))
    divergences = read_table(spark, sf_medium, "divergences")
    rare = divergences.groupBy("document").count().where("length(document) > 5").orderBy("count", "document").first().document
    assert document_index.candidates(divergences, str(tmp_path), rare).count() < divergences.count() / 20
    # Entries are sorted, so the statistics of the files tell where a run of characters lies.
    folder = next(f for f in os.listdir(tmp_path) if re.fullmatch("[0-9a-f]{32}", f))
    spans = duckdb.sql(f"SELECT min(characters), max(characters) FROM read_parquet('{tmp_path}/{folder}/entries/*.parquet', filename = true) "
                       "GROUP BY filename ORDER BY 1").fetchall()
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
