"""Run one job from the command line.

    python -m tarmac list
    python -m tarmac run <job> <folder> [--out PATH] [--show N] [--master local[8]]

A job is any function of (spark, folder) in tarmac.plans that returns a
DataFrame.  With --out the result is written as Parquet to a new folder;
otherwise the first --show rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

import importlib

from tarmac.plans import dashboards, geometry, incidents, ingest, reports, segments, telemetry, traffic

MODULES = (traffic, segments, reports, ingest, incidents, telemetry, dashboards, geometry)


def describe(fn) -> str:
    """First docstring line of a job, or of the operator of the same name it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        operators = importlib.import_module(fn.__module__.replace(".plans.", ".operators."))
        op = getattr(operators, fn.__name__, None)
        doc = inspect.getdoc(op) if op is not None else ""
    return (doc or "").split("\n")[0]


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2 \
                    and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {describe(fn)}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try: python -m tarmac list", file=sys.stderr)
        return 2
    from tarmac.session import build_session
    spark = build_session(f"tarmac-{args.job}", master=args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
