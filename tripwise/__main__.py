"""Command line: run one job over a folder of input tables.

    python -m tripwise list
    python -m tripwise JOB DATA_DIR [--show N] [--output PATH]

``--output`` writes the result as Parquet (replacing PATH); otherwise the first N rows are
printed. Jobs that write tables of their own put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripwise.plans import (
    drift,
    ingest,
    modelling,
    prediction_log,
    profiles,
    quality,
    refresh,
    requests,
    scoring,
    trip_reports,
)
from tripwise.streaming import jobs as streaming

MODULES = [trip_reports, profiles, quality, ingest, requests, prediction_log, modelling, scoring,
           drift, refresh, streaming]


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            returns = returns if isinstance(returns, str) else getattr(returns, "__name__", "")
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripwise")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data folder; jobs: {', '.join(sorted(jobs))}")
    from tripwise.session import build_session

    spark = build_session(f"tripwise-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
