"""Command line: run one job over a folder of tables and write its result.

    python -m ledgermatch JOB --tables DIR --out DIR [--tolerance 0.02]
                          [--param NAME=VALUE ...] [--master local[8]] [--checkpoint-dir DIR]

JOB is any job of ``ledgermatch.plans`` (for example reconcile_ledgers,
rank_divergences, run_record, reconcile_workbooks, search_history,
dashboard_kpis, reconcile_and_store). ``--param`` passes a job parameter
by name, for example ``--param branch=101 --param term=123456`` for
search_history. The result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import datetime, timezone
from decimal import Decimal

from ledgermatch.plans import exports, history, ledgers, store, streams, workbooks
from ledgermatch.session import build_session

MODULES = (ledgers, history, workbooks, store, streams, exports)


def _listed(kind):
    return lambda text: [kind(part.strip()) for part in text.split(",")]


def _moment(text: str) -> datetime:
    """An ISO date and time; without an offset it is in UTC."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


#: How parameters that are not text are written: lists with commas, filters as JSON.
PARAMETER_TYPES = {"run_ids": _listed(int), "run_id": int, "days": int, "executed_at": _moment, "tolerances": _listed(Decimal),
                   "columns": _listed(str), "filters": lambda text: [tuple(f) for f in json.loads(text)]}


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return job
    raise SystemExit(f"unknown job: {name}")


def job_parameters(job, pairs: list[str]) -> dict[str, str]:
    """``NAME=VALUE`` pairs checked against the job's parameters."""
    accepted = set(inspect.signature(job).parameters) - {"spark", "tables_dir"}
    kwargs = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in accepted:
            raise SystemExit(f"{job.__name__} takes {sorted(accepted)}; got {pair!r}")
        kwargs[name] = PARAMETER_TYPES.get(name, str)(value)
    return kwargs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgermatch", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    parser.add_argument("--out", required=True, help="where the result is written as Parquet")
    parser.add_argument("--tolerance", default=None, help="absolute money tolerance")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, repeatable")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for intermediate tables (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    kwargs = job_parameters(job, args.param)
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.tolerance is not None and "tolerance" in inspect.signature(job).parameters:
        kwargs["tolerance"] = args.tolerance
    job(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
