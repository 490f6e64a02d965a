"""Command-line launcher for the persisting jobs (works with spark-submit).

    spark-submit --py-files linesmith.zip linesmith/cli.py stock-report \
        --input /data/in --output /data/out/report
    python -m linesmith ingest --table price_lines --input /data/in --output /data/out/prices

``--input`` is a folder of ``<table>.parquet`` tables, or of folders ``<table>`` with plain text files; job outputs go to a
new version folder under ``--output``, whose path is printed.
"""

from __future__ import annotations

import argparse
import json

from linesmith.plans import jobs, records
from linesmith.plans.inputs import PARSERS
from linesmith.session import build_session
from linesmith.sinks.versions import mark_done, new_version
from linesmith.sources.lines import read_lines


def _parquet_job(run):
    def job(spark, args):
        version = new_version(args.output)
        run(spark, records.scan_keyed_records(spark, args.input), f"{version}/keyed_records", args)
        mark_done(spark, version)
        return version
    return job


JOBS = {
    "ingest": lambda spark, a: jobs.ingest_job(spark, a.input, a.table, a.output, strict=a.strict),
    "stock-report": lambda spark, a: jobs.stock_report_job(spark, a.input, a.output, a.company_delimiter),
    "top-scorer": lambda spark, a: jobs.top_scorer_job(spark, a.input, a.output),
    "monthly-min": lambda spark, a: jobs.monthly_min_temperature_job(spark, a.input, a.output),
    "monthly-positions": lambda spark, a: jobs.monthly_positions_job(spark, a.input, a.output),
    "sorted-temperatures": lambda spark, a: jobs.sorted_temperatures_job(spark, a.input, a.output),
    "merge-prices": lambda spark, a: jobs.merge_prices_job(
        spark, read_lines(spark, a.input), a.output, current_root=a.current),
    "dedupe-records": lambda spark, a: jobs.dedupe_records_job(spark, a.input, a.output),
    "parquet-to-csv": _parquet_job(lambda spark, df, out, a: records.export_csv(spark, df, out)),
    "recompress": _parquet_job(lambda spark, df, out, a: records.recompress(spark, df, out, a.codec)),
    "cluster": _parquet_job(lambda spark, df, out, a: records.cluster_records(
        spark, df, out, a.files, a.row_group_bytes)),
}


def parser() -> argparse.ArgumentParser:
    """Command-line arguments of the launcher."""
    p = argparse.ArgumentParser(prog="linesmith", description="Run a linesmith job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=True,
                   help="folder of <table>.parquet tables or <table> folders of text files (merge-prices: a raw price line table)")
    p.add_argument("--output", required=True, help="output root; each run writes a new version folder")
    p.add_argument("--table", choices=sorted(PARSERS), help="line table to ingest")
    p.add_argument("--strict", action="store_true", help="ingest: fail when any line is rejected")
    p.add_argument("--company-delimiter", default="\t",
                   help="stock-report: separator of symbol and name in the company list (tab)")
    p.add_argument("--current", help="merge-prices: root of the merged table to merge into")
    p.add_argument("--codec", default="none", help="recompress: none, snappy or gzip")
    p.add_argument("--files", type=int, help="cluster: most output files (by the data's size)")
    p.add_argument("--row-group-bytes", type=int, default=records.DEFAULT_ROW_GROUP_BYTES,
                   help="cluster: Parquet row-group size")
    return p


def main(argv: list[str] | None = None) -> None:
    """Run one job from command-line arguments and print its output folder (and counts)."""
    args = parser().parse_args(argv)
    if args.job == "ingest" and not args.table:
        parser().error("ingest needs --table")
    spark = build_session(app_name=f"linesmith-{args.job}")
    result = JOBS[args.job](spark, args)
    if isinstance(result, tuple):
        version, counts = result
        print(json.dumps({"output": version, "counts": counts}))
    else:
        print(json.dumps({"output": result}))


if __name__ == "__main__":
    main()
