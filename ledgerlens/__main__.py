"""Command line: list reports, run one report, or run the monthly actuals job.

    python -m ledgerlens list
    python -m ledgerlens report consolidate_actual_rollup --data /data/tables --out /data/out/rollup
    python -m ledgerlens monthly --data /data/tables --out /data/out/monthly --warehouses snowflake,hana
    python -m ledgerlens monthly --out /data/out/monthly
    python -m ledgerlens accounts --batch /landing/accounts.parquet --out /data/out/accounts
    python -m ledgerlens refresh swimlanes --out /data/out/monthly
    python -m ledgerlens stream gain-rollup --source /landing/ledger --out /state/rollup
    python -m ledgerlens consolidate snowflake=/exports/mtm_usage_snowflake.csv --out /data/out/files
    python -m ledgerlens explain consolidate_actual_rollup --data /data/tables
"""

from __future__ import annotations

import argparse
import logging
import sys

from ledgerlens.plans import catalog
from ledgerlens.plans.runs import (
    consolidate_files,
    monthly_actuals,
    publish_actuals,
    refresh_qc_findings,
    refresh_qc_report,
    refresh_swimlanes,
    update_current_accounts,
)
from ledgerlens.session import build_session
from ledgerlens.sources import sinks, tables
from ledgerlens.sources.rule_files import load_qc_settings
from ledgerlens.sources.warehouses import multi_source_extract
from ledgerlens.streaming import jobs

# Streaming jobs by command-line name.
STREAMS = {
    "gain-rollup": jobs.start_gain_rollup,
    "late-loads": jobs.start_late_loads,
    "meter-usage": jobs.start_meter_usage,
    "account-upserts": jobs.start_account_upserts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report and write it as CSV")
    rep.add_argument("name")
    rep.add_argument("--data", required=True, help="folder holding the tables as <name>.parquet")
    rep.add_argument("--out", help="new CSV output folder (never replaced); prints the first rows when absent")
    exp = sub.add_parser("explain", help="print a report's physical plan without running it")
    exp.add_argument("name")
    exp.add_argument("--data", required=True)
    mon = sub.add_parser("monthly", help="run the monthly actuals job")
    mon.add_argument("--data", help="folder of tables; without it the enabled warehouses are queried")
    mon.add_argument("--out", required=True, help="output location; each run is published when complete")
    mon.add_argument("--warehouses", default="snowflake,sqlserver,hana")
    acc = sub.add_parser("accounts", help="merge new account versions into the current-account table")
    acc.add_argument("--batch", required=True, help="Parquet file or folder of account versions")
    acc.add_argument("--out", required=True, help="location of the current-account table")
    ref = sub.add_parser("refresh", help="rebuild one output from the published rollup")
    ref.add_argument("step", choices=["swimlanes", "qc", "findings"])
    ref.add_argument("--out", required=True, help="output location of the monthly job")
    ref.add_argument("--rules", help="QC rule file (YAML or JSON) for the findings step")
    st = sub.add_parser("stream", help="keep a table current from files landing in a folder")
    st.add_argument("job", choices=sorted(STREAMS))
    st.add_argument("--source", required=True, help="landing folder of Parquet files")
    st.add_argument("--out", required=True, help="state and table location; reuse it to resume")
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")
    con = sub.add_parser("consolidate", help="roll up per-warehouse extract CSV files")
    con.add_argument("files", nargs="+", help="NAME=PATH of each extract file; absent files are skipped")
    con.add_argument("--out", required=True, help="output location; each run is published when complete")
    parser.add_argument("--master", help="Spark master, for runs outside a cluster")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    reports = catalog.reports()
    if args.command == "list":
        for name, fn in sorted(reports.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(master=args.master)
    if args.command == "explain":
        if args.name not in reports:
            print(f"unknown report {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        if catalog.writes(args.name):
            print(f"{args.name} is a job that writes its outputs, so it has no plan to show", file=sys.stderr)
            return 2
        reports[args.name](spark, args.data).explain("formatted")
        return 0
    if args.command == "report":
        if args.name not in reports:
            print(f"unknown report {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        df = reports[args.name](spark, args.data)
        if args.out:
            print(f"{args.name}: {sinks.write_csv(df, args.out)} rows written to {args.out}")
        else:
            df.show(20, truncate=False)
        return 0
    if args.command == "consolidate":
        paths = dict(item.split("=", 1) for item in args.files)
        try:
            written = consolidate_files(spark, paths, args.out)
        except FileNotFoundError as error:
            print(error)
            return 1
        for name, rows in written.items():
            print(f"{name}: {rows} rows")
        return 0
    if args.command == "stream":
        query = STREAMS[args.job](spark, args.source, args.out, available_now=args.once)
        jobs.run_to_end(query)
        return 0
    if args.command == "refresh":
        if args.step == "findings":
            settings = load_qc_settings(spark, args.rules) if args.rules else None
            rows = refresh_qc_findings(spark, args.out, settings)
        else:
            rows = {"swimlanes": refresh_swimlanes, "qc": refresh_qc_report}[args.step](spark, args.out)
        print(f"{args.step}: " + ("no published rollup; run the monthly job first" if rows is None else f"{rows} rows"))
        return 0
    if args.command == "accounts":
        print(f"accounts: {update_current_accounts(spark, spark.read.parquet(args.batch), args.out)} rows")
        return 0
    if args.data:
        out = monthly_actuals(spark, tables.ledger(spark, args.data), args.out, args.warehouses.split(","))
    else:
        out = publish_actuals(spark, multi_source_extract(spark), args.out)
    for row in out.collect():
        print(f"{row['output_name']}: {row['rows']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
