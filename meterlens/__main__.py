"""Run one job over a folder of tables and save its result.

    python -m meterlens meters.tariff_comparison /data/tables /data/out/tariffs

The job is ``meterlens.plans.<module>.<function>``; its result is written as
Snappy Parquet to the output path (or shown with ``--show``).
"""

from __future__ import annotations

import argparse
import importlib

from meterlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="meterlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below meterlens.plans, e.g. meters.tariff_comparison")
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"meterlens.plans.{module_name}"), function_name)
    spark = build_session(f"meterlens {args.job}", master=args.master)
    result = job(spark, args.tables)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("overwrite").option("compression", "snappy").parquet(args.output)


if __name__ == "__main__":
    main()
