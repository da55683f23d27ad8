"""Run one job from the command line.

    python -m lendsight JOB RAW_DIR [--out PATH] [--format parquet] [--show N]

The result is written to ``--out`` (replacing it) or, without ``--out``, its
first rows are printed. The session comes from ``build_session``; set
``spark.checkpoint.dir`` (for example with ``--conf`` under spark-submit) to a
folder all executors share.
"""

from __future__ import annotations

import argparse

from lendsight.plans import deliveries, jobs, modeling, performance, refresh, reports
from lendsight.session import build_session

JOB_MODULES = (jobs, reports, refresh, modeling, performance, deliveries)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lendsight", description="Run one lendsight job.")
    parser.add_argument("job")
    parser.add_argument("raw_dir", help="folder holding one Parquet or CSV dataset per raw extract")
    parser.add_argument("--out", help="write the result here, replacing what is there")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"lendsight-{args.job}")
    result = job(spark, args.raw_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
