"""Job lookup and parameter parsing of the command line (no session needed)."""

import datetime as dt

import pytest

from ledgermatch.__main__ import find_job, job_parameters
from ledgermatch.plans import history, ledgers


def test_find_job():
    assert find_job("reconcile_ledgers") is ledgers.reconcile_ledgers
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_parameters():
    assert job_parameters(history.search_history, ["branch=101", "term=a=b"]) == {
        "branch": "101", "term": "a=b"}
    with pytest.raises(SystemExit):
        job_parameters(history.search_history, ["colour=red"])
