"""Command line: list the jobs, or run one and write its result.

    python -m feedlab list
    python -m feedlab run insurance_network_report --tables /data/tables --out /data/out/report
    spark-submit feedlab/__main__.py run feed_cleansing_job --tables ... --out ...

A job's own outputs go under ``spark.feedlab.outputDir`` (or beside ``spark.checkpoint.dir``);
``--out`` receives the DataFrame the job returns, as Parquet unless ``--format`` says otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from feedlab.plans import chat, employees, exams, feed, insurance, keywords, party, sales
from feedlab.session import build_session
from feedlab.streaming import jobs as stream_jobs

MODULES = [feed, insurance, party, sales, chat, keywords, employees, exams, stream_jobs]


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules whose parameters are exactly (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlab")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet table per input")
    run.add_argument("--out", required=True, help="where to write the job's result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'python -m feedlab list'")
    spark = build_session()
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
