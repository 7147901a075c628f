"""Command line for the KPI table jobs, for ``spark-submit`` or ``python -m daybook``.

    python -m daybook daily    --sources /data/portfolio --table /warehouse/kpi --as-of 2027-01-01
    python -m daybook backfill --sources /data/portfolio --table /warehouse/kpi --lo 2026-11-01 --hi 2026-12-31
    python -m daybook resume   --sources ... --table ... --lo ... --hi ... --work /shared/backfill-2026-11
    python -m daybook replay   --sources ... --table ... --first 2026-11-01 --last 2027-01-01

Each command prints the number of KPI rows it wrote for its days.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from daybook.plans import jobs
from daybook.session import configure


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="daybook", description="Daily product KPI jobs on Spark")
    commands = top.add_subparsers(dest="command", required=True)
    for name, help_text in (
        ("daily", "restate the three days before --as-of"),
        ("backfill", "recompute --lo..--hi in one job"),
        ("resume", "recompute --lo..--hi in restartable chunks"),
        ("replay", "replay daily runs --first..--last with the site events of each run"),
    ):
        cmd = commands.add_parser(name, help=help_text)
        cmd.add_argument("--sources", required=True, help="folder holding <table>.parquet for every source")
        cmd.add_argument("--table", required=True, help="root folder of the versioned KPI table")
        if name == "daily":
            cmd.add_argument("--as-of", required=True)
        elif name == "replay":
            cmd.add_argument("--first", required=True)
            cmd.add_argument("--last", required=True)
        else:
            cmd.add_argument("--lo", required=True)
            cmd.add_argument("--hi", required=True)
        if name == "resume":
            cmd.add_argument("--work", required=True, help="shared folder that records finished chunks")
            cmd.add_argument("--chunk-days", type=int, default=15)
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"daybook-{args.command}").getOrCreate())
    if args.command == "daily":
        rows = jobs.daily_kpis(spark, args.sources, as_of=args.as_of, table_root=args.table)
    elif args.command == "backfill":
        rows = jobs.kpi_backfill(spark, args.sources, lo=args.lo, hi=args.hi, table_root=args.table)
    elif args.command == "resume":
        rows = jobs.backfill_resume(
            spark, args.sources, lo=args.lo, hi=args.hi, work=args.work, table_root=args.table, chunk_days=args.chunk_days
        )
    else:
        rows = jobs.daily_run_replay(spark, args.sources, first=args.first, last=args.last, table_root=args.table)
    print(rows.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
