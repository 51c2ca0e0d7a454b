"""Command line: run a sync, a catch-up or a replay for one replicated table.

    python -m lakesync sync    --lake LAKE --store STORE --table purchase [--cadence hourly] [--as-of ISO] [--buckets N]
    python -m lakesync catchup --lake LAKE --store STORE --table purchase --start ISO --end ISO [--cadence hourly]
    python -m lakesync replay  --lake LAKE --store STORE --table shopper
    python -m lakesync status  --store STORE

Times are ISO-8601; without a zone they are UTC.  The session comes from
``spark-submit`` settings (master, executors, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from lakesync.functions.calendar import period_start, step_period
from lakesync.plans.store import TableStore
from lakesync.plans.sync import Lake, catch_up, replay_all, sync_table
from lakesync.plans.tables import SPECS
from lakesync.session import build_session


def _time(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment


def _schedule(start: datetime, end: datetime, cadence: str) -> list[datetime]:
    """Run times: each period boundary after ``start`` up to ``end``."""
    runs, t = [], step_period(period_start(start, cadence), cadence, 1)
    while t <= end:
        runs.append(t)
        t = step_period(t, cadence, 1)
    return runs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakesync")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("sync", "catchup", "replay"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True)
        p.add_argument("--store", required=True)
        p.add_argument("--table", required=True, choices=sorted(SPECS))
        p.add_argument("--cadence", default="hourly", choices=["hourly", "daily", "monthly", "yearly"])
        p.add_argument("--as-of")
        p.add_argument("--start")
        p.add_argument("--end")
        p.add_argument("--buckets", type=int)
    status = sub.add_parser("status")
    status.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "status":
        for row in TableStore(spark, args.store).heads().collect():
            print(json.dumps({"table": row["table"], "version": row["version"], "last_id": row["last_id"],
                              "rows": row["row_count"], "as_of": row["as_of"]}))
        return 0
    store, lake, spec = TableStore(spark, args.store), Lake(args.lake), SPECS[args.table]
    if args.command == "sync":
        result = sync_table(spark, store, lake, spec, _time(args.as_of), args.cadence, buckets=args.buckets)
    elif args.command == "catchup":
        runs = _schedule(_time(args.start), _time(args.end), args.cadence)
        result = catch_up(spark, store, lake, spec, runs, args.cadence)
    else:
        result = replay_all(spark, store, lake, spec, _time(args.as_of) if args.as_of else None)
    print(json.dumps(result.__dict__))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
