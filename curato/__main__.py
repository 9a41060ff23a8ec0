"""Command line: run the daily curation, a backfill or the stream with spark-submit.

    spark-submit --py-files curato.zip curato/__main__.py daily --bronze ROOT --silver ROOT --quarantine ROOT --run-log ROOT --date 20240331
    spark-submit --py-files curato.zip curato/__main__.py backfill ... --first 20240301 --last 20240331
    spark-submit --py-files curato.zip curato/__main__.py stream --source FOLDER --work ROOT

The session comes from spark-submit's configuration; set spark.checkpoint.dir
to shared storage.  Exit status 1 when a run fails (its failure event is in
the run log).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="curato", description="Daily curation of customer reviews on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill"):
        s = sub.add_parser(name)
        s.add_argument("--bronze", required=True, help="root of the bronze folder layout")
        s.add_argument("--silver", required=True)
        s.add_argument("--quarantine", required=True)
        s.add_argument("--run-log", required=True)
        s.add_argument("--env", default="prod", help="'pre' also returns previews of both outputs")
        s.add_argument("--on-duplicate", default="reject", choices=["reject", "collapse"])
        if name == "daily":
            s.add_argument("--date", default=dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d"),
                           help="load day yyyyMMdd (default: today, UTC)")
        else:
            s.add_argument("--first", required=True)
            s.add_argument("--last", required=True)
            s.add_argument("--progress", help="folder where this backfill notes its finished days, to resume after a stop")
    s = sub.add_parser("stream")
    s.add_argument("--source", required=True, help="folder where raw Parquet files arrive")
    s.add_argument("--work", required=True, help="root for silver, quarantine, run log and progress")
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def main(argv: list[str] | None = None) -> int:
    from curato.plans.daily import CurationConfig, run_backfill, run_daily_curation
    from curato.streaming.curation import StreamingCuration, start_curation_stream

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"curato-{args.command}").getOrCreate()
    try:
        if args.command == "stream":
            names = ("silver", "quarantine", "run-log", "arrivals", "progress", "checkpoint")
            job = StreamingCuration(*(f"{args.work.rstrip('/')}/{n}" for n in names))
            start_curation_stream(spark, args.source, job, available_now=not args.continuous).awaitTermination()
            return 0
        cfg = CurationConfig(args.bronze, args.silver, args.quarantine, args.run_log, env=args.env,
                             on_duplicate=args.on_duplicate)
        if args.command == "daily":
            result = run_daily_curation(spark, cfg, args.date)
            result.report.select("run_date", "valid_count", "invalid_count", "success_count", "error_count").show()
            if result.preview is not None:
                result.preview.show(truncate=60)
        else:
            run_backfill(spark, cfg, args.first, args.last, args.progress)
        return 0
    except Exception as exc:
        print(f"curation failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
