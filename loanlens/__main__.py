"""Run one job from the command line and write its result as a parquet table.

    python -m loanlens <job> <input> <output folder> [--month 2026-06 [--until 2026-06-15]]

The input is a folder that holds the nine tables as ``<name>.parquet``, or
``catalog:<database>`` for tables of the session's catalog. The output folder
must not exist yet, except for ``inflow_report_archive``, which adds to it.
``--month`` runs a report for another month than its default, ``--base-dates``
names the month ends to archive. ``python -m loanlens --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from loanlens.plans import history, inflow, migration, models, portfolio, quality, reconciliation, valuation
from loanlens.sources.sinks import write_table
from loanlens.streaming import fact_merge

MODULES = (valuation, migration, inflow, portfolio, history, quality, reconciliation, models, fact_merge)


def jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and not name.startswith("build_"):
                found[name] = fn
    return found


def month_settings(job: Callable, month: date, until: date | None = None) -> dict:
    """The arguments that make a job report on one month; none if it has no such setting."""
    hints = typing.get_type_hints(job)
    if "cfg" not in hints or "first_base" in hints:
        return {}
    return {"cfg": typing.get_args(hints["cfg"])[0].for_month(month, until)}


def main() -> None:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--month", type=lambda text: date.fromisoformat(f"{text}-01"), help="month to report on, as 2026-06")
    parser.add_argument("--until", type=date.fromisoformat, help="last day to read in that month")
    parser.add_argument("--base-dates", nargs="+", type=date.fromisoformat, help="month ends whose next months to archive")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not (args.input and args.output):
        parser.error("give a job from --list, an input and a new output folder")
    job = available[args.job]
    settings = month_settings(job, args.month, args.until) if args.month else {}
    if (args.month or args.until) and not settings:
        parser.error("--until needs --month, and the job must report on a month")
    if args.base_dates:
        if "base_dates" not in inspect.signature(job).parameters:
            parser.error("the job takes no base dates")
        settings["base_dates"] = tuple(args.base_dates)
    spark = SparkSession.builder.appName(f"loanlens-{args.job}").getOrCreate()
    if "path" in inspect.signature(job).parameters:
        job(spark, args.input, path=args.output, **settings)
    else:
        write_table(job(spark, args.input, **settings), args.output)


if __name__ == "__main__":
    main()
