"""Command line: run one job over a folder of input tables and write its result.

    python -m crossgrowth shared_growth_report --input /data/growth \\
        --output /data/out/report --as-of 2024-04-01 [--start 9 --end 13] [--master local[8]]

``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crossgrowth.config import as_date


def _jobs() -> dict:
    from crossgrowth.plans import followup, jobs, maintenance, refresh, weekly
    from crossgrowth.sources import loaders
    from crossgrowth.streaming import alerts
    from crossgrowth.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, followup, maintenance, refresh, weekly, loaders, stream_jobs, alerts):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "location"] and sig.return_annotation == "DataFrame":
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crossgrowth", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder holding <table>.parquet for each input")
    parser.add_argument("--output", help="folder to write the result to, as Parquet")
    parser.add_argument("--as-of", help="as-of day (YYYY-MM-DD, or yesterday); default 2024-04-01")
    parser.add_argument("--start", type=int, help="first comparison week (0 means 1)")
    parser.add_argument("--end", type=int, help="last comparison week (0 means the as-of week)")
    parser.add_argument("--master", help="Spark master, for local runs")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    available = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.input or not args.output:
        parser.error("a known job, --input and --output are required")

    from crossgrowth.plans.jobs import DEFAULT_CONFIG
    from crossgrowth.session import build_session

    fn = available[args.job]
    kwargs = {}
    if "config" in inspect.signature(fn).parameters:
        config = DEFAULT_CONFIG
        if args.as_of:
            config = config.with_(as_of=None if args.as_of == "yesterday" else as_date(args.as_of))
        if args.start is not None:
            config = config.with_(start_week=args.start)
        if args.end is not None:
            config = config.with_(end_week=args.end)
        kwargs["config"] = config
    elif args.as_of or args.start is not None or args.end is not None:
        parser.error(f"{args.job} has no as-of day or comparison weeks")
    spark = build_session(args.master)
    fn(spark, args.input, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
