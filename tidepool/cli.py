"""Run one job from the command line and show or store its result.

    python -m tidepool.cli hot_items_job --data /data/tables --out /data/results/hot_items
    python -m tidepool.cli --list

Results are written as Parquet (or CSV with ``--format csv``); without ``--out`` the first rows
are printed. ``--checkpoint-dir`` names the shared folder for checkpoints and stream state.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tidepool.plans import (delivery, hot_items, lateness, sensor_health, sensor_jobs, shopping, topic_jobs,
                            word_count)
from tidepool.streaming import alert_jobs, window_jobs
from tidepool.streaming import jobs as stream_jobs

# Stream forms come last and replace batch forms of the same name.
MODULES = (hot_items, shopping, sensor_health, sensor_jobs, lateness, word_count, topic_jobs, delivery,
           stream_jobs, window_jobs, alert_jobs)


def jobs() -> dict[str, Callable]:
    """Every public function of ``MODULES`` that turns the tables of a folder into one result."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            takes = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and takes[:2] == ["spark", "data_dir"]
                    and fn.__annotations__["return"] == "DataFrame"
                    and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared checkpoint folder")
    parser.add_argument("--run-dir", default=None,
                        help="folder of a stream job's run; naming an earlier one resumes it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {summary}")
        return 0
    if args.job not in known or not args.data:
        parser.error("give a known job name and --data")
    if args.run_dir and "root" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} is not a stream job, so it has no --run-dir")
    from tidepool.session import build_session
    spark = build_session(args.master, app_name=f"tidepool {args.job}")
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    options = {"root": args.run_dir} if args.run_dir else {}
    result = known[args.job](spark, args.data, **options)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
