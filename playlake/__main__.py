"""Command line: list the jobs, or run one over a folder of input tables.

    python -m playlake list
    python -m playlake run dim_users --tables /data/tables --show 20
    python -m playlake run songplays_keyed --tables /data/tables --out /data/out/songplays \\
        --checkpoint-dir /shared/playlake
    python -m playlake run lake_star_build --tables /data/tables --target /lake/star

A job that reports quality checks exits with status 1 if one of them failed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from playlake.operators.quality import failed_checks
from playlake.plans import activity, immigration, loads, lookups, quality, star
from playlake.session import build_session

MODULES = [star, activity, lookups, immigration, quality, loads]


def jobs() -> dict:
    """Every job: a public function of (spark, root) defined in a plan module."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != m.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if sig.return_annotation not in ("DataFrame", DataFrame):
                continue
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in
                    list(inspect.signature(fn).parameters.values())[2:]):
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet input tables")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables and checkpoints")
    run.add_argument("--target", help="lasting folder or namespace for a job that stores tables")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    options = {}
    if args.target:
        places = {"target", "namespace"} & set(inspect.signature(table[args.job]).parameters)
        if not places:
            parser.error(f"{args.job} stores no lasting table")
        options = {places.pop(): args.target}
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions, extra_conf=extra)
    result = table[args.job](spark, args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    is_report = "passed" in result.columns or {"check_no", "status"} <= set(result.columns)
    return 1 if is_report and failed_checks(result) else 0


if __name__ == "__main__":
    raise SystemExit(main())
