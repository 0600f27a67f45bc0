"""Command line for the scheduled lake jobs; run with ``spark-submit -m`` or ``python -m retaillake``.

    python -m retaillake load     --lake L --landing DIR   load new and changed files <DIR>/.../<dataset>/<date>.parquet
    python -m retaillake daily    --lake L [--landing DIR] load, then promote every date that is not up to date
    python -m retaillake rebuild  --lake L [--exports E]   rebuild every Silver partition
    python -m retaillake resume   --lake L [--exports E]   promote every date that is not up to date
    python -m retaillake backfill --lake L --date D [--exports E]   repromote D and later dates
    python -m retaillake audit    --lake L                 show the counts recorded per date

Without ``--exports`` the jobs read the lake's partitioned Bronze store.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from retaillake.plans.lake import (
    Lake, read_audit, rebuild_history, repromote_from, resume_rebuild, store_raw_of,
)
from retaillake.plans.landing import load_landing
from retaillake.plans.tables import Tables
from retaillake.session import apply_job_conf


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retaillake")
    parser.add_argument("command", choices=["load", "daily", "rebuild", "resume", "backfill", "audit"])
    parser.add_argument("--lake", required=True, help="lake root folder (shared storage)")
    parser.add_argument("--landing", help="folder holding one landing folder per dataset")
    parser.add_argument("--exports", help="folder of bronze_<dataset>.parquet exports to read instead of the store")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="backfill date, YYYY-MM-DD")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"retaillake-{args.command}").getOrCreate()
    apply_job_conf(spark)
    lake = Lake(args.lake)
    raw_of = Tables(spark, args.exports).raw_of if args.exports else store_raw_of(spark, lake)

    if args.command == "load" and not args.landing:
        parser.error("load needs --landing")
    if args.command in ("load", "daily") and args.landing:
        load_landing(spark, args.landing, lake)
    if args.command == "load":
        out = None
    elif args.command == "rebuild":
        out = rebuild_history(spark, raw_of, lake)
    elif args.command in ("daily", "resume"):
        out = resume_rebuild(spark, raw_of, lake)
    elif args.command == "backfill":
        if not args.date:
            parser.error("backfill needs --date")
        out = repromote_from(spark, raw_of, lake, args.date)
    else:
        out = read_audit(spark, lake)
    if out is not None:
        out.orderBy("dataset", "partition_date").show(1000, truncate=False)


if __name__ == "__main__":
    main()
