"""Run one job from the command line and print (or save) its result.

    python -m cohortlens <job> <data_dir> [--out PATH] [--rows N]
    python -m cohortlens --list
"""

from __future__ import annotations

import argparse

from cohortlens.plans.catalog import jobs
from cohortlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="cohortlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(app_name=f"cohortlens-{args.job}")
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
