"""Run one job from the command line and write its result.

    python -m fundcast list
    python -m fundcast JOB DATA_DIR OUT_DIR [--format parquet|csv]

Jobs are the public functions of ``fundcast.plans`` and ``fundcast.streaming``
(and the ingest job) that take ``(spark, data_dir)``. The result is written to
``OUT_DIR``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = (
    "fundcast.plans.staging", "fundcast.plans.reports", "fundcast.plans.text",
    "fundcast.plans.encoding", "fundcast.plans.splits", "fundcast.plans.applications",
    "fundcast.plans.features", "fundcast.plans.modeling", "fundcast.plans.legacy",
    "fundcast.plans.network", "fundcast.streaming.donations", "fundcast.streaming.scoring",
    "fundcast.streaming.incremental", "fundcast.sources.ingest",
)


def jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fname.startswith("_") or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            extra = list(sig.parameters.values())[2:]
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    str(sig.return_annotation).endswith("DataFrame") and \
                    all(p.default is not inspect.Parameter.empty for p in extra):
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fundcast", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.out_dir:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"fundcast-{args.job}").getOrCreate()
    df = available[args.job](spark, args.data_dir)
    if df.isStreaming:
        parser.error(f"{args.job} returns a stream; use one of the *_stream jobs instead")
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
