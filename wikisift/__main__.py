"""Command line: ingest raw dumps into a lake, find experts, inspect a table.

  python -m wikisift ingest-history DUMP.xml LAKE [--tier test --pages N]
  python -m wikisift ingest-links DUMP.sql LAKE [--tier test --statements N] [--lossless]
  python -m wikisift find-experts TITLE LAKE [--tier full] [-k 3]
  python -m wikisift experts-batch REQUESTS LAKE OUT [--lenient | --recent-months N] [-k 3]
  python -m wikisift inspect LAKE [--tier full] [-n 10]

LAKE is the lake root: tables live in LAKE/<tier>/history and
LAKE/<tier>/pagelinks. spark-submit settings (master, memory,
spark.checkpoint.dir) come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from wikisift.config import build_session
from wikisift.operators import experts, revisions
from wikisift.plans import ingest
from wikisift.sources import history_dump, lake, pagelinks_dump


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wikisift")
    sub = p.add_subparsers(dest="command", required=True)
    fmt = {"choices": ["parquet", "avro"], "default": "parquet"}

    h = sub.add_parser("ingest-history", help="parse a stub-history XML dump")
    h.add_argument("dump")
    h.add_argument("lake")
    h.add_argument("--tier", choices=lake.TIERS, default="full")
    h.add_argument("--pages", type=int, default=1000, help="pages kept in the test tier")
    h.add_argument("--records-per-file", type=int, default=lake.DEFAULT_RECORDS_PER_FILE)
    h.add_argument("--format", **fmt)

    ln = sub.add_parser("ingest-links", help="parse a SQL page-link dump")
    ln.add_argument("dump")
    ln.add_argument("lake")
    ln.add_argument("--tier", choices=lake.TIERS, default="full")
    ln.add_argument("--statements", type=int, default=100, help="statements kept in the test tier")
    ln.add_argument("--records-per-file", type=int, default=lake.DEFAULT_RECORDS_PER_FILE)
    ln.add_argument("--lossless", action="store_true")
    ln.add_argument("--format", **fmt)

    for ingest_command in (h, ln):
        ingest_command.add_argument("--resume", action="store_true",
                                    help="go on with a stopped ingest of the same files into the full tier")

    e = sub.add_parser("find-experts", help="top human contributors around a subject")
    e.add_argument("title")
    e.add_argument("lake")
    e.add_argument("--tier", choices=lake.TIERS, default="full")
    e.add_argument("-k", type=int, default=3)
    e.add_argument("--format", **fmt)

    b = sub.add_parser("experts-batch", help="expert search for every request of a table")
    b.add_argument("requests", help="Parquet table of request_id, title, requested_at")
    b.add_argument("lake")
    b.add_argument("out", help="new folder for the Parquet result")
    b.add_argument("--tier", choices=lake.TIERS, default="full")
    b.add_argument("-k", type=int, default=3)
    b.add_argument("--format", **fmt)
    how = b.add_mutually_exclusive_group()
    how.add_argument("--lenient", action="store_true", help="also match titles typed in another case")
    how.add_argument("--recent-months", type=int, help="count only the whole months before each request")

    i = sub.add_parser("inspect", help="first pages and page count of a history table")
    i.add_argument("lake")
    i.add_argument("--tier", choices=lake.TIERS, default="full")
    i.add_argument("-n", type=int, default=10)
    i.add_argument("--format", **fmt)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"wikisift {args.command}")
    if args.command == "ingest-history":
        chunks = history_dump.read_history_xml_files(spark, args.dump)
        if args.tier == "test":
            path = ingest.build_history_test_tier(chunks, args.pages, args.lake, args.format,
                                                  args.records_per_file)
            print(f"wrote {path}")
        else:
            paths = ingest.ingest_history(chunks, f"{args.lake.rstrip('/')}/full", args.format,
                                          args.records_per_file, args.resume)
            print(f"wrote {paths['history']} (bad chunks in {paths['quarantine']})")
    elif args.command == "ingest-links":
        lines = pagelinks_dump.read_pagelinks_sql_files(spark, args.dump)
        if args.tier == "test":
            path = ingest.build_links_test_tier(lines, args.statements, args.lake, args.format,
                                                args.records_per_file)
            print(f"wrote {path}")
        else:
            paths = ingest.ingest_pagelinks(lines, f"{args.lake.rstrip('/')}/full", args.lossless,
                                            args.format, args.records_per_file, args.resume)
            print(f"wrote {paths['pagelinks']} (bad statements in {paths['quarantine']})")
    elif args.command == "find-experts":
        hist = lake.scan_history(spark, args.lake, args.tier, args.format)
        links = lake.scan_pagelinks(spark, args.lake, args.tier, args.format)
        subject = experts.find_subject(hist, args.title).first()
        if subject is None:
            print(f"no article titled {args.title!r}")
            return 1
        print(f"Page Id: {subject['pid']}, Title: {subject['ptitle']}")
        experts.find_experts(hist, links, args.title, args.k).show(truncate=False)
    elif args.command == "experts-batch":
        hist = lake.scan_history(spark, args.lake, args.tier, args.format)
        links = lake.scan_pagelinks(spark, args.lake, args.tier, args.format)
        requests = spark.read.parquet(args.requests)
        if args.lenient:
            result = experts.find_experts_batch_lenient(hist, links, requests, args.k)
        elif args.recent_months is not None:
            result = experts.recent_experts_batch(hist, links, requests, args.recent_months, args.k)
        else:
            result = experts.find_experts_batch(hist, links, requests, args.k)
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    elif args.command == "inspect":
        hist = lake.scan_history(spark, args.lake, args.tier, args.format)
        revisions.inspect_history(hist, args.n).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
