"""Run a job from the command line and print or save its result.

    spark-submit --py-files tidepool.zip tidepool/__main__.py run_elt /data/lake
    python -m tidepool daily_active_users /data/lake --output /data/out/dau
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidepool.plans import elt, incremental, lake, learning, marts, reports, sequences, upkeep

MODULES = (elt, reports, lake, sequences, incremental, upkeep, marts, learning)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ \
                    and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"tidepool {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
