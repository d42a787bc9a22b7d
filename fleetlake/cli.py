"""Command-line entry points: ``python -m fleetlake <command> ...`` (or via spark-submit).

Commands:

* ``ingest``  - validate payloads and land accepted readings in the lake;
* ``daily``   - roll up one arrival day and upsert it into the summary table;
* ``backfill``- reprocess a range of arrival days in one job;
* ``replay``  - run the daily job for every request of a launch log.

The daily job reads its day from ``--day``, else the ``PROCESS_DATE``
environment variable, else yesterday in UTC; its label from ``--env``, else
``ENV``, else ``dev``.  Each command prints its report rows as JSON lines.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import backfill_range, ingest_batches, run_daily, scheduled_runs
from fleetlake.session import as_date, use_utc
from fleetlake.sources.payloads import read_payloads


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(
            {k: v.isoformat() if isinstance(v, (date, datetime)) else v for k, v in row.asDict().items()}
        ))


def _payloads(spark: SparkSession, path: str, files: bool) -> DataFrame:
    """Payload rows from a Parquet table, or from a folder of ``<batch_id>.json`` files."""
    if files:
        return read_payloads(spark, path)
    return spark.read.parquet(path).select("batch_id", "received_at", "body")


def _day(value: str | None) -> date | None:
    text = value if value is not None else os.environ.get("PROCESS_DATE") or None
    return as_date(text) if text else None


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="land accepted readings and write receipts")
    ingest.add_argument("--payloads", required=True, help="Parquet payload table")
    ingest.add_argument("--payload-files", action="store_true",
                        help="--payloads names a folder of <batch_id>.json body files")
    ingest.add_argument("--lake", required=True, help="lake root")
    ingest.add_argument("--prefix", default="raw")
    ingest.add_argument("--receipts", help="folder for receipts (default: under the checkpoint folder)")

    for name, text in (("daily", "roll up one arrival day"), ("backfill", "reprocess a range of days")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--lake", required=True, help="lake root, or a Parquet readings table with --readings-table")
        cmd.add_argument("--readings-table", action="store_true", help="--lake names a Parquet readings table")
        cmd.add_argument("--target", required=True, help="summary table path")
        cmd.add_argument("--prefix", default="raw", help="lake folder prefix")
        cmd.add_argument("--env", default=None)
        cmd.add_argument("--job-id", default=None)
        if name == "daily":
            cmd.add_argument("--day", default=None, help="YYYY-MM-DD; default PROCESS_DATE or yesterday (UTC)")
        else:
            cmd.add_argument("--first", required=True)
            cmd.add_argument("--last", required=True)

    replay = sub.add_parser("replay", help="run every request of a launch log")
    replay.add_argument("--runs", required=True, help="Parquet launch log: run_id, requested_at, process_date, env")
    replay.add_argument("--lake", required=True)
    replay.add_argument("--readings-table", action="store_true")
    replay.add_argument("--target", required=True)
    replay.add_argument("--prefix", default="raw")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"fleetlake-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "ingest":
        payloads = _payloads(spark, args.payloads, args.payload_files)
        receipts = ingest_batches(spark, payloads, args.lake, args.prefix, args.receipts)
        _print_rows(receipts.groupBy("status").count())
        return 0
    raw = spark.read.parquet(args.lake) if args.readings_table else args.lake
    if args.command == "daily":
        env = args.env if args.env is not None else os.environ.get("ENV", "dev")
        job_id = args.job_id or f"daily-{uuid.uuid4().hex[:12]}"
        _print_rows(run_daily(spark, raw, args.target, _day(args.day), None, env, job_id, args.prefix))
    elif args.command == "backfill":
        env = args.env if args.env is not None else os.environ.get("ENV", "dev")
        job_id = args.job_id or f"backfill-{uuid.uuid4().hex[:12]}"
        _print_rows(
            backfill_range(spark, raw, args.target, args.first, args.last, None, env, job_id, args.prefix)
        )
    else:
        _print_rows(scheduled_runs(spark, spark.read.parquet(args.runs), raw, args.target, args.prefix))
    return 0


if __name__ == "__main__":
    sys.exit(main())
