"""Command line: ``python -m eventide list`` or ``python -m eventide run JOB --data DIR --out PATH``."""

from __future__ import annotations

import argparse
import inspect

from eventide.jobs import all_jobs
from eventide.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, noop)")
    run.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    run.add_argument("--checkpoint-dir", default=None, help="shared checkpoint folder when the cluster sets none")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()[0]
            print(f"{name:34s} {doc}")
        return
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    df = jobs[args.job](spark, args.data)
    df.write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
