"""Command line: list the jobs, or run one over a folder of tables and write the result.

    python -m deliverylens list
    python -m deliverylens run builds.unsuccessful_ci_jobs /data/lake /data/reports/unsuccessful --as-of 2026-01-01

    python -m deliverylens run loads.load_sync_records /data/new /data/reports/loaded --set store=/data/store-1 --set output=/data/store-2
    python -m deliverylens run reads.related_read /data/lake /data/reports/bugs --set 'where={"type.category": {"_eq": "Bug"}}' --set limit=100

``run`` takes ``<module>.<job>`` (the ``run_`` prefix is optional), the folder
holding the input tables and an output folder, and writes Parquet. ``--set`` gives
a parameter of the job, as JSON or plain text. Under
``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys

MODULES = ["builds", "pull_requests", "tasks", "epics", "sprints", "endpoints", "apply", "delivery", "sync", "store",
           "custom", "failure_model", "flow", "releases", "loads", "cicd_loads", "models", "reads", "changesets", "forecast", "store_loads", "sync_history"]


def jobs() -> dict[str, object]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"deliverylens.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn_name.startswith("run_") and fn.__module__ == module.__name__:
                found[f"{name}.{fn_name[4:]}"] = fn
    for name in ("jobs", "apply_stream"):
        module = importlib.import_module(f"deliverylens.streaming.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn_name.startswith("run_stream_") and fn.__module__ == module.__name__:
                found[f"streaming.{fn_name[4:]}"] = fn
    return found


def _summary(fn) -> str:
    target = fn
    doc = inspect.getdoc(target) or ""
    if not doc:
        # A run_ job without its own text takes the description of the job it runs.
        module = sys.modules[fn.__module__]
        inner = getattr(module, fn.__name__[4:], None)
        doc = inspect.getdoc(inner) or "" if inner else ""
    return doc.splitlines()[0] if doc else ""


def parameters(job, settings: list[str]) -> dict[str, object]:
    """The job's parameters from ``name=value`` texts; unknown names are rejected."""
    known, given = list(inspect.signature(job).parameters)[2:], {}
    for name, equals, value in (setting.partition("=") for setting in settings):
        if not equals or name not in known:
            raise ValueError(f"unknown parameter {name}; this job takes {', '.join(known) or 'none'}")
        try:
            given[name] = json.loads(value)
        except json.JSONDecodeError:
            given[name] = value
    return given


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="deliverylens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("output")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--set", dest="settings", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:45s} {_summary(available[name])}")
        return 0
    name = args.job.replace(".run_", ".")
    if name not in available:
        print(f"unknown job {args.job}; see 'list'", file=sys.stderr)
        return 2
    try:
        given = parameters(available[name], args.settings)
    except ValueError as problem:
        print(problem, file=sys.stderr)
        return 2
    from deliverylens.session import apply_recommended, build_session
    spark = apply_recommended(build_session(f"deliverylens {name}"))
    if args.as_of:
        spark.conf.set("deliverylens.asOf", args.as_of)
    available[name](spark, args.folder, **given).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
