"""Command line: run one job over a folder of landed tables and store its result.

    python -m tradelens list
    python -m tradelens run top_rca --source /data/landed --out /data/reports/top_rca [--format csv]

The session comes from the launcher (``spark-submit`` settings, or a local
session when run directly).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelens.plans import basket, bilateral, build, competitiveness, overview, reconciliation, technology, world_trade

PLAN_MODULES = [overview, bilateral, basket, competitiveness, technology, reconciliation, world_trade, build]


def jobs() -> dict:
    """Every job: a public plan function taking (spark, source_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder of landed tables")
    run.add_argument("--out", required=True, help="folder to store the result in")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from tradelens.session import get_session

    spark = get_session()
    result = registry[args.job](spark, args.source)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
