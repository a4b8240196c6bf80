"""Run one job from the command line.

    python -m lineops <job> <folder of tables> [--out PATH] [--show N] [--master URL]

``<job>`` is a function name in ``lineops.plans.jobs`` or ``lineops.plans.tables``
(for example ``health_report`` or ``refresh_daily_kpis_job``). With ``--out`` the
result is written as Parquet to PATH; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from lineops.plans import jobs, tables
from lineops.session import build_session


def find_job(name: str):
    for module in (jobs, tables):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m lineops", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("root", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="write the result as Parquet to this path")
    p.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    p.add_argument("--master", help="Spark master URL; leave unset on a cluster")
    args = p.parse_args(argv)
    spark = build_session(master=args.master)
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
