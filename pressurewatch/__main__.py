"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/pressurewatch \\
        pressurewatch/__main__.py crisis_detection hdfs:///landing --params '{"eta": 2.5}'

    python -m pressurewatch parameter_sweep /data/landing --output /data/out/sweep

The job's result is written as Parquet to ``--result`` when given; otherwise its
row count is printed.  Jobs that publish tables also write them to ``--output``
or below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from pressurewatch import jobs
from pressurewatch.params import DetectorParams


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="pressurewatch", description="Run a pressurewatch job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="landing folder with observations, areas, indicator_catalog, scenarios")
    parser.add_argument("--params", help="detector parameters as JSON, e.g. '{\"eta\": 2.5, \"start\": 1995}'")
    parser.add_argument("--country", help="country name for single-country jobs")
    parser.add_argument("--output", help="output folder for jobs that publish tables")
    parser.add_argument("--result", help="write the returned rows as Parquet to this folder")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.params:
        if "params" not in accepted:
            parser.error(f"{args.job} takes no detector parameters")
        kwargs["params"] = DetectorParams(**json.loads(args.params)).validate()
    for name in ("country", "output"):
        value = getattr(args, name)
        if value is not None:
            if name not in accepted:
                parser.error(f"{args.job} takes no --{name}")
            kwargs[name] = value

    spark = SparkSession.builder.appName(f"pressurewatch-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
