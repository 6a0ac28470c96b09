"""Command line: ``spark-submit -m lotdesk <command> --data-dir ... --out ...`` (or ``python -m lotdesk``).

Commands:
  daily-refresh  land, collect, combine and alert in one run (writes below --out)
  combine        write the combined table and its CSV for --as-of (below --out)
  load-exports   turn a folder of raw export files (--data-dir) into landed tables below --out
  ingest         run the streaming ingestion to the end of available files (state below --out)
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from lotdesk.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotdesk", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=("daily-refresh", "combine", "load-exports", "ingest"))
    parser.add_argument("--data-dir", required=True, help="folder of landed Parquet tables, or of export files for load-exports")
    parser.add_argument("--out", required=True, help="output root (shared storage on a cluster)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="evaluation day, YYYY-MM-DD (default: today)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, f"lotdesk-{args.command}", conf)
    from lotdesk.plans import outputs
    from lotdesk.streaming.ingest import ingest_snapshots_stream

    if args.command == "daily-refresh":
        outbox = outputs.daily_refresh(spark, args.data_dir, args.as_of, args.out)
        logging.info("outbox rows: %d", outbox.count())
    elif args.command == "combine":
        path = outputs.write_combined_snapshot(spark, args.data_dir, args.out, args.as_of)
        logging.info("combined CSV: %s", path)
    elif args.command == "load-exports":
        rows = outputs.load_export_folder(spark, args.data_dir, args.as_of, args.out)
        logging.info("loaded records: %d", rows.count())
    else:
        view = ingest_snapshots_stream(spark, args.data_dir, args.as_of, args.out)
        logging.info("latest combined rows: %d", view.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
