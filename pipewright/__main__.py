"""Run one job from the command line, for example under spark-submit.

    spark-submit --py-files pipewright.zip pipewright/__main__.py velocity_report /data/crm --out /data/out
    python -m pipewright measures_with_stage_slicer /data/crm --stages "Closed Lost" --show 20

The job reads ``<data_dir>/<table>.parquet``; its result is written as
Parquet to ``--out`` (a new folder) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from pyspark.sql import SparkSession

from pipewright.plans import analytics, leads, pipeline_history, quality_jobs, refresh, reporting

MODULES = (reporting, analytics, quality_jobs, leads, pipeline_history, refresh)


def jobs() -> dict:
    """Every ``(spark, data_dir, ...)`` job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    table = jobs()
    parser = argparse.ArgumentParser(prog="pipewright", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--stages", action="append", help="stage slicer value (repeatable)")
    parser.add_argument("--ids", help="comma-separated lead ids to delete")
    parser.add_argument("--templates", help="JSON list of hook templates")
    parser.add_argument("--now", help="load time, ISO 8601, for filling missing creation times")
    parser.add_argument("--expected", help="JSON object of expected regression figures")
    parser.add_argument("--store", help="store folder for jobs that write (defaults under spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    fn = table[args.job]
    extra = {}
    params = inspect.signature(fn).parameters
    if "stages" in params:
        extra["stages"] = args.stages or []
    if "ids" in params:
        extra["ids"] = [int(x) for x in (args.ids or "").split(",") if x]
    if "templates" in params:
        extra["templates"] = json.loads(args.templates or "[]")
    if "now" in params:
        extra["now"] = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.timezone.utc)
    if "expected" in params:
        extra["expected"] = json.loads(args.expected or "{}")
    if "store_root" in params and args.store:
        extra["store_root"] = args.store
    if "scorer" in params:
        parser.error(f"{args.job} needs a scoring model; call it from Python with your scorer")

    spark = SparkSession.builder.appName(f"pipewright-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **extra)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
