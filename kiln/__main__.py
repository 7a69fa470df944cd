"""Run one job from the command line and store its result.

    python -m kiln plans.catalog.rated_genre_counts --data /data/movielens \\
        --out /data/out/rated_genre_counts [--format parquet] [--master local[8]]

The job is named by its module path under ``kiln`` and function name; it is
called with a new session and the data folder, and its result is written to
``--out`` (which must not exist yet). The session is stopped at the end.
"""

from __future__ import annotations

import argparse
import importlib

from kiln.session import build_session


def resolve(job: str):
    """``plans.catalog.rated_genre_counts`` → the function."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"kiln.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in kiln.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m kiln", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", help="module.function under kiln, e.g. plans.pages.index_link_extract")
    ap.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    ap.add_argument("--out", required=True, help="where to write the result (must not exist)")
    ap.add_argument("--format", default="parquet", help="output format (default parquet)")
    ap.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = ap.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"kiln {args.job}", master=args.master)
    try:
        job(spark, args.data).write.format(args.format).mode("errorifexists").save(args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
