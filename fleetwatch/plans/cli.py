"""Command line for the daily jobs and single checks.

    python -m fleetwatch.plans.cli host-report    --tables ROOT --out OUT --date 2026-12-01
    python -m fleetwatch.plans.cli storage-report --tables ROOT --out OUT --date 2026-12-01
    python -m fleetwatch.plans.cli gap-report     --tables ROOT --out OUT --as-of 2026-11-30
    python -m fleetwatch.plans.cli validate       --tables ROOT --out OUT --date 2026-12-01 [--no-clean]
    python -m fleetwatch.plans.cli report-diff    --tables ROOT --out OUT --date 2026-11-30
    python -m fleetwatch.plans.cli check NAME     --tables ROOT --out OUT
    python -m fleetwatch.plans.cli stream NAME    --tables ROOT --table T --checkpoint C
                                                  [--every "5 minutes" | --once] [--files-per-trigger N]
    python -m fleetwatch.plans.cli stream-backlog --tables ROOT --base B --out OUT [--files-per-trigger N]

Under ``spark-submit`` the session comes from the submit settings; run
directly, a local session is started.  Each command prints the folder it
wrote.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from fleetwatch.plans import jobs, runs
from fleetwatch.session import build_session
from fleetwatch.streaming import streams

# Streams the command line can run, by name.
STREAMS = {spec.name: spec for spec in (streams.heartbeat_hourly, streams.store_state,
                                        streams.arrival_counts, streams.holds_current,
                                        streams.backlog_trend)}


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("host-report", "storage-report", "validate", "report-diff"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--date", required=True, type=_date)
    p = sub.add_parser("gap-report")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", required=True, type=_date)
    sub.choices["validate"].add_argument(
        "--no-clean", action="store_true",
        help="write only the counts and the quarantine, not clean copies of the tables")
    p = sub.add_parser("stream", help="keep a table up to date from files arriving under --tables")
    p.add_argument("name", choices=sorted(STREAMS))
    p.add_argument("--tables", required=True)
    p.add_argument("--table", required=True, help="folder of the maintained table")
    p.add_argument("--checkpoint", required=True, help="shared folder for the stream's state")
    p.add_argument("--every", default="1 minute", help="trigger interval")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p.add_argument("--files-per-trigger", type=int, default=None, help="most files taken in one batch")
    p = sub.add_parser("stream-backlog",
                       help="take in new observations and holds, then write the current storage backlog check")
    p.add_argument("--tables", required=True)
    p.add_argument("--base", required=True, help="shared folder kept between runs")
    p.add_argument("--out", required=True)
    p.add_argument("--files-per-trigger", type=int, default=None, help="most files taken in one batch")
    p = sub.add_parser("check")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master", default=None)
    for command in sub.choices.values():
        command.add_argument("--shuffle-partitions", type=int, default=None,
                             help="initial shuffle partitions; size for the largest table")
    args = parser.parse_args(argv)

    spark = build_session(master=getattr(args, "master", None),
                          shuffle_partitions=args.shuffle_partitions)
    if args.command == "host-report":
        print(jobs.run_host_health_report(spark, args.tables, args.out, args.date))
    elif args.command == "storage-report":
        print(jobs.run_storage_backlog_report(spark, args.tables, args.out, args.date))
    elif args.command == "gap-report":
        print(jobs.run_data_gap_report(spark, args.tables, args.out, args.as_of))
    elif args.command == "validate":
        print(jobs.run_validation(spark, args.tables, args.out, args.date,
                                  write_clean=not args.no_clean))
    elif args.command == "report-diff":
        print(jobs.run_storage_report_diff(spark, args.tables, args.out, args.date))
    elif args.command == "stream":
        query = streams.start_stream(spark, STREAMS[args.name], args.tables, args.table,
                                     args.checkpoint, available_now=args.once,
                                     processing_time=args.every,
                                     max_files_per_trigger=args.files_per_trigger)
        query.awaitTermination()
        print(args.table)
    elif args.command == "stream-backlog":
        rows = streams.run_store_backlog_stream(spark, args.tables, args.base, args.files_per_trigger)
        rows.write.mode("overwrite").parquet(args.out)
        print(args.out)
    else:
        fn = getattr(runs, args.name, None)
        if fn is None or args.name.startswith("_") or not callable(fn):
            parser.error(f"unknown check {args.name}")
        fn(spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
