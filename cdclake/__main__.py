"""Run one job from the command line and print (or write) its result.

    python -m cdclake <job> <tables_dir> [--master local[*]] [--work <shared folder>] [--out <parquet path>]
    python -m cdclake list

``--work`` sets ``spark.checkpoint.dir`` when the cluster configuration does not.
"""

from __future__ import annotations

import argparse

from cdclake.plans import loads, publishing, reports, streams, upkeep

MODULES = (reports, publishing, loads, streams, upkeep)


def find_job(name: str):
    for module in MODULES:
        if name in module.__all__:
            return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[str]:
    return sorted(name for module in MODULES for name in module.__all__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cdclake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--work", default=None, help="shared folder for checkpoints and outputs")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if not args.tables_dir:
        parser.error("tables_dir is required")

    from pyspark.sql import SparkSession

    from cdclake.session import DEFAULT_CONF
    builder = SparkSession.builder.appName(f"cdclake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.work and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.work)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
