"""Command-line entry points for a scheduler.

    python -m brewline.plans.cli silver --bronze s3a://lake/bronze --bronze-format json --root s3a://lake/listings --run-id 42
    python -m brewline.plans.cli gold --root s3a://lake/listings --run-id 42

``silver`` appends new bronze rows to silver, ``gold`` recomputes gold from all
of silver; each retries and records every try in the run log. ``incremental``
runs both, ``full`` rebuilds everything, and ``missed`` appends what incremental
loads skipped because it came late.

``loads`` appends whole landed loads (bronze with a ``landed_at`` column, Parquet)
and publishes gold with them; ``repair`` does the same for their late rows.

``produce`` asks a live directory for new pages and publishes their records,
``land`` brings them to bronze, ``curate`` to silver, and ``publish`` recounts
gold. Each does what has come up since it last ran, or goes on for ever with
``--follow``. With ``--brokers``, ``produce`` and ``land`` use a Kafka topic
(Spark's Kafka connector is needed), else files below the root folder. The exit code is non-zero when a step fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from brewline.plans import flow, jobs, loads
from brewline.sources import paged, tables

FROM_BRONZE = ("silver", "incremental", "full", "missed", "loads", "repair")
STAGES = ("produce", "land", "curate", "publish")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="brewline", description="Scheduled steps of the listing pipeline")
    p.add_argument("step", choices=["gold", *FROM_BRONZE, *STAGES])
    p.add_argument("--root", required=True, help="folder holding silver, gold, rankings and the run log")
    p.add_argument("--bronze", help=f"bronze folder (needed by {', '.join(FROM_BRONZE)})")
    p.add_argument("--url", help="address of a directory page, with {page} and {per_page} (needed by produce)")
    p.add_argument("--brokers", help="Kafka brokers, host:port separated by commas")
    p.add_argument("--follow", action="store_true", help="keep a stage running")
    p.add_argument("--bronze-format", default="json", choices=["json", "parquet"])
    p.add_argument("--run-id", type=int, default=0)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one step and return its final status (``ok``, ``skipped``)."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = spark or SparkSession.builder.appName(f"brewline-{args.step}").getOrCreate()
    if args.step in FROM_BRONZE and not args.bronze or args.step == "produce" and not args.url:
        raise SystemExit("--bronze or --url is required for this step")
    if args.step in STAGES:
        return _run_stage(spark, args)
    if args.step in ("loads", "repair"):
        landed = spark.read.schema(loads.LANDED_SCHEMA).parquet(args.bronze)
        if args.step == "repair":
            loads.repair_gaps(spark, landed, args.root)
        loads.run_scheduled(spark, landed, args.root)
        return "ok"
    paths = jobs.LakePaths(args.root)
    bronze = tables.read_bronze(spark, args.bronze, fmt=args.bronze_format) if args.bronze else None
    if args.step == "silver":
        return jobs.silver_stage_incremental(spark, bronze, paths, args.run_id)
    if args.step == "gold":
        return jobs.gold_stage(spark, paths, args.run_id)
    if args.step == "missed":
        return "ok" if jobs.append_missed(spark, bronze, paths.silver) else "skipped"
    if args.step == "incremental":
        jobs.incremental_refresh(spark, bronze, paths, args.run_id)
    else:
        jobs.full_refresh(spark, bronze, paths, args.run_id)
    return "ok"


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> str:
    kafka = {"kafka.bootstrap.servers": args.brokers} if args.brokers else None
    if args.step == "produce":
        spark.dataSource.register(paged.DirectoryRequestSource)
        flow.produce(spark.readStream.format("directory_requests").option("url", args.url).load(), args.root, not args.follow, kafka)
    elif args.step == "land":
        flow.land(spark, args.root, not args.follow, kafka)
    elif args.step == "curate":
        flow.curate(spark, args.root, not args.follow)
    else:
        flow.publish(spark, args.root)
    return "ok"


if __name__ == "__main__":
    try:
        print(main())
    except Exception:
        logging.getLogger("brewline").exception("step failed")
        sys.exit(1)
