"""Command line: list the jobs, or run one over a data folder.

    python -m martkit list
    python -m martkit run rankings.top_customers_per_region /data/retail [--out /results/top] [--show 20]

A job is ``<module>.<function>`` of ``martkit.plans``; its result is written
as Parquet to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import martkit.plans as plans


def jobs() -> dict[str, object]:
    """Every public function of martkit.plans that runs from (spark, data_dir) alone."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"martkit.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and names[:2] == ["spark", "data_dir"] and rest_optional):
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:55s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"martkit {args.job}").getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
