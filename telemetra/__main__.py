"""Run one named job from the command line.

    python -m telemetra JOB TABLES_DIR [--out PATH] [--show N]

JOB is a function name from ``telemetra.plans`` (for example ``parse_readings``,
``reporting_gaps`` or ``ingest_messages_stream``); TABLES_DIR holds the
tables as ``<name>.parquet``. The result is written as Parquet to PATH, or
its first N rows are printed.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from telemetra.plans import analytics, boards, ingest, landing, measurements, recovery, streams, transport, wire

MODULES = (boards, ingest, landing, recovery, measurements, wire, analytics, transport, streams)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m telemetra", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available), metavar="JOB", help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"telemetra-{args.job}").getOrCreate()
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
