"""Run one job over a table folder and write its result.

    spark-submit --py-files chargeready.zip chargeready/__main__.py JOB TABLES_DIR OUTPUT [--format parquet]
    python -m chargeready city_scores hdfs:///data/ev hdfs:///out/city_scores

``JOB`` is any job of :mod:`chargeready.plans.jobs` (``python -m chargeready
--list`` prints them). ``OUTPUT`` must not exist yet: nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chargeready.plans import jobs
from chargeready.session import build_session

_HELPERS = {"table_path"}


def available_jobs() -> dict:
    """The runnable jobs of :mod:`chargeready.plans.jobs`, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith(("_", "load_")) and name not in _HELPERS
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="chargeready", description="Run an EV charging-readiness job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(app_name=f"chargeready-{args.job}")
    found[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
