"""Run one named job and write its result as Parquet.

    spark-submit --py-files rebound.zip rebound/__main__.py recovery_fleet /data/vessels /data/out/recovery_fleet
    python -m rebound --list

The session comes from ``SparkSession.builder.getOrCreate()``, so the cluster's settings
(master, ``spark.checkpoint.dir``, shuffle partitions) apply unchanged. The output path must
not exist yet: results are never written over an existing folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rebound.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n in jobs.__all__ if callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rebound", description="Run one job of the recovery study.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding pings, registry and raw_landings")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--partition-by", nargs="*", default=(), help="columns to partition the result by")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"rebound-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.input)
    writer = result.write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
