"""Command line: list the jobs, or run one over a tables folder.

    python -m strata list
    python -m strata run players_scd_backfill /data/tables --show 20
    python -m strata run web_sessions_batch /data/tables --write /data/out/sessions
"""

from __future__ import annotations

import argparse
import sys

from strata.plans.catalog import JOBS
from strata.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    run.add_argument("--checkpoint-dir", default=None)
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--write", default=None, help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)

    if args.command == "list":
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master, args.shuffle_partitions, args.checkpoint_dir, app_name=f"strata-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
