"""Command line: run one job over a data folder and write its result table.

    python -m kestrel list
    python -m kestrel run JOB --data DIR --out DIR [--master local[8]]

The folder of ``--out`` must not exist yet. Stage tables are deleted once the result is written.
"""

from __future__ import annotations

import argparse
import inspect

from kestrel.plans import chat, collectors, courses, dispatch, keyed_log, points
from kestrel.streaming import jobs as live
from kestrel.streaming import log_jobs, watch_jobs

MODULES = [courses, keyed_log, dispatch, collectors, chat, points, live, log_jobs, watch_jobs]


def available_jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan and stream modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.cmd == "list":
        print("\n".join(sorted(found)))
        return
    from kestrel.session import build_session, temporary_stages

    spark = build_session(args.master)
    with temporary_stages(spark):
        found[args.job](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
