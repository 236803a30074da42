"""The estimated distinct-key profile against the exact one."""

import pytest

from ledgermatch.plans import ledgers


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_estimate_close_to_exact(spark, sf_medium, odd_dir, which):
    tables_dir = sf_medium if which == "medium" else odd_dir
    exact = {(r.branch, r.period, r.side): r for r in ledgers.input_quality(spark, tables_dir).collect()}
    approx = {(r.branch, r.period, r.side): r
              for r in ledgers.approx_input_quality(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.lines, a.bad_dates) == (e.lines, e.bad_dates)
        if e.keys < 100:
            assert a.keys_estimate == e.keys
        assert abs(a.keys_estimate - e.keys) <= 0.05 * e.keys
