"""Command-line runner: ``python -m quotelake JOB DATA_DIR [--out PATH] [--show N]``.

Runs one job over the landed tables of ``DATA_DIR``.  With ``--out`` the
result is written there as Parquet; otherwise ``--show`` rows are printed.
``python -m quotelake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from quotelake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quotelake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    from quotelake.jobs import JOBS

    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
