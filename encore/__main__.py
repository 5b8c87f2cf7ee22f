"""Command line: list the jobs, or run one over a folder of Parquet tables.

    python -m encore list
    python -m encore run top_artists_per_user --tables /data/tables --show 20
    python -m encore run recap_outbox --tables /data/tables --out /data/outbox --param as_of=2025-12-21
    python -m encore daily --landed /data/landing --listeners /data/tables/listeners.parquet \
        --history /data/history --quarantine /data/quarantine/2025-12-28
    python -m encore week --history /data/history --listeners /data/tables/listeners.parquet \
        --templates /data/tables/templates.parquet --recaps /data/recaps --outbox /data/outbox --as-of 2025-12-21
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from encore.plans.jobs import all_jobs, run_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(all_jobs()))
    run.add_argument("--tables", required=True, help="folder of Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    daily = sub.add_parser("daily", help="load landed responses into the history table")
    daily.add_argument("--landed", required=True, help="landed responses (Parquet)")
    daily.add_argument("--listeners", required=True, help="listener table (Parquet)")
    daily.add_argument("--history", required=True, help="history table folder")
    daily.add_argument("--quarantine", required=True, help="folder for this run's set-aside rows")
    week = sub.add_parser("week", help="store recaps and messages of one recap date")
    week.add_argument("--history", required=True)
    week.add_argument("--listeners", required=True)
    week.add_argument("--templates", required=True)
    week.add_argument("--recaps", required=True)
    week.add_argument("--outbox", required=True)
    week.add_argument("--as-of", required=True)
    args = parser.parse_args(argv)

    if args.command in ("daily", "week"):
        return scheduled(args)

    if args.command == "list":
        for name, job in all_jobs().items():
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:24s} {summary}")
        return 0

    params = dict(p.split("=", 1) for p in args.param)
    for key in ("k", "slots", "step_ms", "limit"):
        if key in params:
            params[key] = int(params[key])
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = run_job(spark, args.job, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def scheduled(args) -> int:
    from encore import schemas
    from encore.plans import scheduled as jobs

    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    listeners = spark.read.schema(schemas.LISTENERS).parquet(args.listeners)
    if args.command == "daily":
        landed = spark.read.schema(schemas.PLAY_PAGES).parquet(args.landed)
        run = jobs.run_daily(spark, landed, listeners, args.history, args.quarantine)
        print(f"loaded {run.rows_loaded} new plays; set-aside rows under {run.quarantine_path}")
    else:
        templates = spark.read.schema(schemas.TEMPLATES).parquet(args.templates)
        run = jobs.run_recaps(spark, args.history, listeners, templates, args.recaps, args.outbox, args.as_of)
        print(f"stored {run.recaps} recaps and {run.messages} messages for {args.as_of}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
