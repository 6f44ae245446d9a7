"""Run one job from the command line, for spark-submit or a scheduler.

    python -m ledgerlake full_refresh /data/landing
    python -m ledgerlake inbox /data/inbox --store hdfs:///warehouse/retail
    python -m ledgerlake gold_daily_revenue /data/landing --output /data/out/daily

The session comes from the environment (spark-submit options or defaults);
``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "landing_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="a job name, or 'inbox' for a full refresh from an inbox folder",
                        choices=job_names() + ["inbox"])
    parser.add_argument("path", help="folder of landed tables (or the inbox folder)")
    parser.add_argument("--store", help="store root for 'inbox' (default: a fresh folder)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    if args.job == "inbox":
        result = jobs.full_refresh_from_inbox(spark, args.path, args.store)
        result.audit.show(100, truncate=False)
        if not result.ok:
            print(f"failed tables: {result.failed}", file=sys.stderr)
            return 1
        return 0
    df = getattr(jobs, args.job)(spark, args.path)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
