"""Command line: run a classic match-file report.

    python -m touchline JOB INPUT OUTPUT [--lines] [--checkpoint-dir DIR]
"""

from __future__ import annotations

import argparse

from touchline.plans import classic_jobs
from touchline.session import build_session
from touchline.sources.match_files import text_scan


def main(argv: list[str] | None = None) -> None:
    jobs = sorted(classic_jobs.JOBS) + ["all"]
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("input", help="folder of match files (or a Parquet table with --lines)")
    parser.add_argument("output", help="output folder, replaced")
    parser.add_argument("--lines", action="store_true",
                        help="INPUT is a Parquet table of (file_name, line_no, line)")
    parser.add_argument("--checkpoint-dir",
                        help="shared checkpoint folder, used when the cluster names none")
    args = parser.parse_args(argv)
    spark = build_session(f"touchline-{args.job}", checkpoint_dir=args.checkpoint_dir)
    lines = spark.read.parquet(args.input) if args.lines \
        else text_scan(spark.read, args.input).select("line")
    if args.job == "all":
        classic_jobs.run_all_reports(spark, lines, args.output)
    else:
        classic_jobs.JOBS[args.job](spark, lines, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
