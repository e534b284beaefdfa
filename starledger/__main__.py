"""Command line for the batch jobs.

    python -m starledger refresh  --source DIR --warehouse DIR
    python -m starledger merge    --source DIR --warehouse DIR [--dump DIR]
    python -m starledger report   --source DIR --warehouse DIR --out DIR
    python -m starledger snapshot --source DIR --dump DIR
    python -m starledger forecast --source DIR --out DIR [--horizon 12] [--method linear]

Each command runs one Spark application step against the active session
(``spark-submit`` supplies the cluster settings) and prints the rows the
job returns. A failed step exits non-zero.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starledger.plans import forecast, jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starledger", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "merge", "report", "snapshot", "forecast"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--source", required=True, help="folder of the source tables")
        if name in ("refresh", "merge", "report"):
            cmd.add_argument("--warehouse", required=True, help="warehouse folder")
        if name in ("merge", "snapshot"):
            cmd.add_argument("--dump", required=name == "snapshot", help="CSV dump folder")
        if name in ("report", "forecast"):
            cmd.add_argument("--out", required=True, help="output folder")
        if name == "forecast":
            cmd.add_argument("--horizon", type=int, default=12)
            cmd.add_argument("--method", choices=("linear", "growth"), default="linear")
            cmd.add_argument("--base", choices=("all", "filtered"), default="all")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = (SparkSession.builder.appName(f"starledger-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "refresh":
        result = jobs.refresh_warehouse(spark, args.source, args.warehouse)
    elif args.command == "merge":
        result = jobs.merge_backoffice(spark, args.source, args.warehouse, args.dump)
    elif args.command == "report":
        result = jobs.publish_report_assets(spark, args.source, args.warehouse, args.out)
    elif args.command == "snapshot":
        result = jobs.snapshot_backoffice_tables(spark, args.source, args.dump)
    else:
        result = forecast.forecast_revenue(spark, args.source, args.horizon, args.method,
                                           args.base, output_dir=args.out)
    rows = result.collect()
    for row in rows:
        print("\t".join("" if v is None else str(v) for v in row))
    if args.command == "snapshot" and any(row.error for row in rows):
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
