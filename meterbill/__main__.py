"""Command line: run the monthly billing of one run date.

    spark-submit --py-files meterbill.zip meterbill/__main__.py monthly-run \\
        --tables /data/billing --run-date 2024-03-27 --output s3://bucket/bills

or ``python -m meterbill …`` for a local session. The manifest of delivered
objects is written as JSON next to the deliveries; a one-line summary is printed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from meterbill.plans.delivery import OUTPUT_URI_CONF, monthly_billing_run, output_uri
from meterbill.policy import BillingPolicy


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterbill", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("monthly-run", help="bill one month and deliver its outputs")
    run.add_argument("--tables", required=True, help="folder with one Parquet file per billing table")
    run.add_argument("--run-date", required=True, help="run date, yyyy-mm-dd")
    run.add_argument("--output", help="where bills are delivered (default: session setting or shared folder)")
    run.add_argument("--policy", help="JSON file with billing policy settings")
    run.add_argument("--usage-table", help="ingested usage table partitioned by usage_date")
    run.add_argument("--home-store", help="home-location store kept up to date at ingestion")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("meterbill-monthly-run").getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_URI_CONF, args.output)
    policy = BillingPolicy.from_json(args.policy) if args.policy else None
    manifest = monthly_billing_run(
        spark, args.tables, run_date=args.run_date, policy=policy,
        usage_table=args.usage_table, home_store=args.home_store,
    )
    target = f"{output_uri(spark)}/{args.run_date}/manifest"
    manifest.write.mode("overwrite").json(target)
    stored = spark.read.json(target)
    summary = {
        "manifest": target,
        "bundles": stored.where("kind = 'bundle'").count(),
        "summary_files": stored.where("kind = 'summary'").count(),
    }
    sys.stdout.write(json.dumps(summary) + "\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
