"""Run a named job from the command line.

    python -m polltally ranking /data/poll --show 20
    python -m polltally detail_report /data/poll --out /shared/reports/detail
    python -m polltally ingest_listing /data/poll --store /shared/store
    python -m polltally sql_to_csv /data/poll --store /shared/store --out /shared/top.csv \\
        --sql "SELECT ticker, count(*) AS c FROM votes GROUP BY ticker ORDER BY c DESC"

Jobs are looked up in ``polltally.plans`` (leaderboard, checks, loads,
storage, streams). With ``--out`` the result is written as Parquet, that of
``sql_to_csv`` as CSV. Jobs that load, merge, repair or report take ``--store``,
a folder that they share. The shared folder for stored tables comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from polltally.plans import checks, leaderboard, loads, storage, streams
from polltally.session import build_session

MODULES = (leaderboard, checks, loads, storage, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="polltally", description="Run a polltally job on a data folder.")
    parser.add_argument("job", help="job name, for example ranking or ingest_listing")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--store", help="snapshot store that the job reads or replaces")
    parser.add_argument("--sql", help="SELECT statement of sql_to_csv")
    args = parser.parse_args(argv)
    options = {k: v for k, v in (("store", args.store), ("statement", args.sql)) if v}
    if args.job == "sql_to_csv" and args.out:
        options["out"], args.out = args.out, None
    spark = build_session(f"polltally-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
