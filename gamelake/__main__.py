"""Command-line entry point: ``python -m gamelake <command> ...``.

Commands
  show NAME --data DIR             run one job of gamelake.plans and print its rows
  publish-tables (--data DIR | --kafka SERVERS) --out DIR [--starting OFFSETS] [--ending OFFSETS]
                                   replay the topic once, write and register the typed tables
  rebuild-state --data DIR --out DIR
                                   write actions, rejects, roster and the status table
  publish-events --data DIR --out DIR [--kafka SERVERS] [--literal]
                                   publish accepted requests as events, quarantine the rest
  merge-store --data DIR --out DIR apply requests to the store export, write upserts and the new store
  stream-tables --out DIR --checkpoints DIR (--log PATH | --kafka SERVERS) [--starting earliest|latest]
                                   split the topic into typed Parquet folders
  stream-events --requests PATH --out DIR --checkpoints DIR [--kafka SERVERS] [--literal]
                                   publish requests as events, quarantine refused ones
  stream-state --requests PATH --out DIR --checkpoints DIR
                                   keep every player's status and the guild rosters current

Streaming commands work every ten seconds until stopped (Ctrl-C) or one of their queries
fails; with --once they take in all there is and end.

DIR is the folder holding requests.parquet, event_log.parquet and kv_dump.parquet.
OFFSETS is earliest, latest or an offset per partition, such as {"0": 1500, "1": 1420};
the start is included, the end is not.  --hive, before the command, registers tables in
the Hive metastore, where they outlive the session.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from gamelake.session import build_session


def _jobs() -> dict:
    from gamelake.plans import log_views, request_views, store_views
    found = {}
    for module in (request_views, log_views, store_views):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def _offsets(text: str) -> str | dict[int, int]:
    """A replay bound as given on the command line."""
    if text in ("earliest", "latest"):
        return text
    return {int(partition): int(offset) for partition, offset in json.loads(text).items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gamelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--hive", action="store_true", help="register tables in the Hive metastore")
    sub = parser.add_subparsers(dest="command", required=True)

    show = sub.add_parser("show")
    show.add_argument("name")
    show.add_argument("--data", required=True)
    show.add_argument("--rows", type=int, default=20)

    for command in ("publish-tables", "rebuild-state", "publish-events", "merge-store"):
        p = sub.add_parser(command)
        p.add_argument("--data", required=command != "publish-tables")
        p.add_argument("--out", required=True)
        if command in ("publish-tables", "publish-events"):
            p.add_argument("--kafka", default=None)
        if command == "publish-tables":
            p.add_argument("--starting", type=_offsets, default="earliest")
            p.add_argument("--ending", type=_offsets, default="latest")
        if command == "publish-events":
            p.add_argument("--literal", action="store_true")

    for command in ("stream-tables", "stream-events", "stream-state"):
        stream = sub.add_parser(command)
        stream.add_argument("--out", required=True)
        stream.add_argument("--checkpoints", required=True)
        stream.add_argument("--once", action="store_true")
        if command == "stream-tables":
            stream.add_argument("--log", default=None)
            stream.add_argument("--starting", default="earliest")
        else:
            stream.add_argument("--requests", required=True)
        if command != "stream-state":
            stream.add_argument("--kafka", default=None)
        if command == "stream-events":
            stream.add_argument("--literal", action="store_true")

    args = parser.parse_args(argv)
    if args.command == "publish-tables" and not (args.data or args.kafka):
        parser.error("publish-tables needs --data or --kafka")
    spark = build_session("gamelake", master=args.master, hive=args.hive)

    if args.command == "show":
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; one of: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.data).show(args.rows, truncate=False)
        return 0

    from gamelake.plans import write_jobs
    from gamelake.sources import tables
    from gamelake.sources.event_topic import read_topic

    if args.command == "publish-tables":
        log = read_topic(spark, kafka_servers=args.kafka, path=args.data and tables.table_path(args.data, "event_log"),
                         starting=args.starting, ending=args.ending)
        locations = write_jobs.publish_typed_tables(spark, log, args.out)
        for name, path in locations.items():
            print(f"{name}\t{path}")
    elif args.command == "rebuild-state":
        write_jobs.rebuild_player_state(spark, tables.read_requests(spark, args.data), args.out)
        print(f"player_status\t{args.out}/status")
    elif args.command == "publish-events":
        events = write_jobs.publish_request_events(spark, tables.read_requests(spark, args.data), args.out,
                                                   kafka_servers=args.kafka,
                                                   semantics="literal" if args.literal else "intended")
        print(f"published\t{events.count()}")
    elif args.command == "merge-store":
        paths = write_jobs.write_merged_store(spark, tables.read_kv_dump(spark, args.data),
                                              tables.read_requests(spark, args.data), args.out)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    else:
        from gamelake.session import apply_json_settings
        from gamelake.streaming import io, jobs
        apply_json_settings(spark)
        inside = lambda name: (os.path.join(args.out, name), os.path.join(args.checkpoints, name))
        if args.command == "stream-tables":
            if not (args.log or args.kafka):
                parser.error("stream-tables needs --log or --kafka")
            log = io.read_log_stream(spark, args.log, kafka_servers=args.kafka, starting=args.starting)
            queries = jobs.start_typed_event_streams(log, args.out, args.checkpoints, available_now=args.once)
        elif args.command == "stream-events":
            queries = jobs.start_request_publish(io.read_request_stream(spark, args.requests), inside("topic")[0], inside("rejects")[0], args.checkpoints,
                                                 "literal" if args.literal else "intended", args.once, args.kafka)
        else:
            requests = io.read_request_stream(spark, args.requests)
            queries = [jobs.start_player_state(requests, *inside("status"), available_now=args.once),
                       jobs.start_guild_roster(requests, *inside("rosters"), available_now=args.once)]
        try:
            io.run_all(queries)
        except KeyboardInterrupt:
            for q in queries:
                q.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
