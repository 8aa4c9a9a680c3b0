"""Command line: ``python -m wardlake refresh|tables|export [--database NAME]``.

``refresh`` runs the bronze ingest and the silver build on the raw exports of one folder and
stores the tables in a catalog database under the shared folder of ``spark.checkpoint.dir``.
``tables`` and ``export`` open the tables that an earlier process has stored: the first counts
their rows, the second writes the bronze tables out for review.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from .plans.bronze import bronze_review_export, source_manifest
from .plans.refresh import full_refresh
from .sources.lakehouse import Lakehouse


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="bronze ingest then silver build")
    run.add_argument("--source", required=True, help="folder of raw exports named <table>.<format>")
    run.add_argument("--format", default="csv", choices=["csv", "parquet"])
    run.add_argument(
        "--single-line", action="store_true", help="no CSV field holds a line break, so large files can be split"
    )
    tables = sub.add_parser("tables", help="row counts of the stored tables")
    export = sub.add_parser("export", help="write the stored bronze tables as CSV for review")
    export.add_argument("--out", required=True, help="folder to write to, one dataset per table")
    for command in (run, tables, export):
        command.add_argument("--database", default="wardlake", help="catalog database of the stored tables")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(f"wardlake-{args.command}").getOrCreate()
    lake = Lakehouse.create(spark, database=args.database)
    if args.command == "refresh":
        result = full_refresh(spark, source_manifest(args.source, args.format), lake, multi_line=not args.single_line)
        rows = result.counts.collect()
        print(f"elapsed {result.elapsed_seconds:.2f} s")
    else:
        rows = (lake.row_counts() if args.command == "tables" else bronze_review_export(lake, args.out)).collect()
    for row in rows:
        print("\t".join(map(str, row)))


if __name__ == "__main__":
    main()
