"""Command line: run one refresh, or one job, over a folder of tables.

    python -m sensorlake refresh --tables /data/tables --out /data/lake --run-ts "2025-03-02 23:00:00"
    python -m sensorlake job marts:hourly_metric_stats_ignore_case --tables /data/tables --out /data/out/hot

``job`` takes ``<module>:<function>`` of :mod:`sensorlake.plans` and writes the
result as Parquet. ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh_cmd = sub.add_parser("refresh", help="run one scheduled refresh")
    refresh_cmd.add_argument("--tables", required=True)
    refresh_cmd.add_argument("--out", required=True)
    refresh_cmd.add_argument("--run-ts", help="logical run time, yyyy-MM-dd HH:mm:ss (default: latest successful run)")
    job_cmd = sub.add_parser("job", help="run one job and write its result")
    job_cmd.add_argument("name", help="<module>:<function> in sensorlake.plans")
    job_cmd.add_argument("--tables", required=True)
    job_cmd.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sensorlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        from sensorlake.plans import refresh

        run_ts = (
            dt.datetime.strptime(args.run_ts, "%Y-%m-%d %H:%M:%S")
            if args.run_ts
            else refresh.latest_successful_run(spark, args.tables)
        )
        refresh.refresh(spark, args.tables, args.out, run_ts).show(truncate=False)
    else:
        module, function = args.name.split(":")
        job = getattr(importlib.import_module(f"sensorlake.plans.{module}"), function)
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
