"""Run one job from the command line (or through spark-submit).

    python -m cabflow revenue.monthly_revenue_report --base-dir /data/trips \\
        --output /reports/monthly_revenue --single-file
    python -m cabflow questions.busiest_pickup_zone --base-dir /data/trips \\
        --output /reports/top_zones --param k=10

The job is ``<module>.<function>`` from ``cabflow.plans`` or
``cabflow.streaming``; it is called as ``function(spark, base_dir, **params)``
and its result is written to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import json

from cabflow.session import build_session

PACKAGES = ("cabflow.plans", "cabflow.streaming")


def find_job(name: str):
    module_name, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"no job named {name!r} in {', '.join(PACKAGES)}")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, _, text = pair.partition("=")
        try:
            params[key] = json.loads(text)
        except json.JSONDecodeError:
            params[key] = text
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. revenue.monthly_revenue_report")
    parser.add_argument("--base-dir", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format: parquet, csv, json or orc")
    parser.add_argument("--mode", default="overwrite", help="save mode: overwrite, append, error or ignore")
    parser.add_argument("--single-file", action="store_true", help="write one file (small results)")
    parser.add_argument("--param", action="append", default=[], help="key=value (JSON values allowed)")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"cabflow {args.job}", cluster=args.cluster)
    result = find_job(args.job)(spark, args.base_dir, **parse_params(args.param))
    if args.single_file:
        result = result.repartition(1)
    result.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
