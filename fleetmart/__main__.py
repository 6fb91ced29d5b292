"""Command line: build the star schema, run its data tests, or run one job.

    python -m fleetmart build SOURCE_DIR WAREHOUSE_DIR [--as-of YYYY-MM-DD] [--build-id ID]
    python -m fleetmart refresh SOURCE_DIR WAREHOUSE_DIR [--as-of YYYY-MM-DD]
    python -m fleetmart test WAREHOUSE_DIR
    python -m fleetmart run JOB SOURCE_DIR [--out DIR] [--show N]
    python -m fleetmart list

``SOURCE_DIR`` holds one Parquet dataset per raw source (``launches.parquet``
and so on). The Spark session comes from the environment (``spark-submit``
settings, or a local session when run directly).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from fleetmart.catalog import JOBS
from fleetmart.operators.quality import DataTestError, enforce
from fleetmart.plans import build
from fleetmart.session import configure


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fleetmart")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build and publish the 19 star tables")
    b.add_argument("source_dir")
    b.add_argument("warehouse")
    b.add_argument("--as-of", type=_date)
    b.add_argument("--build-id", help="resume the stopped build with this id")
    f = sub.add_parser("refresh", help="build and test the star tables; publish them only without errors")
    f.add_argument("source_dir")
    f.add_argument("warehouse")
    f.add_argument("--as-of", type=_date)
    t = sub.add_parser("test", help="test the published star tables; exit 1 on an error")
    t.add_argument("warehouse")
    r = sub.add_parser("run", help="run one job and show or save its result")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("source_dir")
    r.add_argument("--out", help="write the result as Parquet to this new folder")
    r.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = configure(SparkSession.builder.appName("fleetmart").getOrCreate())
    if args.command == "build":
        report = build.build_star_schema(
            spark, args.source_dir, args.warehouse, args.as_of, build_id=args.build_id
        )
        report.show(50, False)
    elif args.command == "refresh":
        build.refresh_warehouse(spark, args.source_dir, args.warehouse, args.as_of).show(50, False)
    elif args.command == "test":
        rows = build.check_warehouse(spark, args.warehouse).collect()
        for row in rows:
            print(row["status"].ljust(5), row["table_name"], row["column_name"], row["test"], row["failures"])
        try:
            enforce(rows)
        except DataTestError as err:
            print(err, file=sys.stderr)
            return 1
    else:
        df = JOBS[args.job](spark, args.source_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
