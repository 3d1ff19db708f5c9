"""Command line: run one job over a folder of input tables and write its result.

    python -m tirage list
    python -m tirage run workload_norms --tables /data/tables --output /data/out/workload_norms \\
        --set beg=2025-05-01 --set end=2025-06-01
    python -m tirage run publish_forecast --tables /data/tables --set target=/data/forecast --set regions=[7]

``--set`` takes the job's own arguments, such as the folder that a load or a stream
goes on from, and the business parameters of :mod:`tirage.config`.

On a cluster, submit the same module with ``spark-submit``; the session takes
its settings (master, ``spark.checkpoint.dir``) from the submitting command.
"""

from __future__ import annotations

import argparse
import ast
import dataclasses
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tirage.plans import forecast, learned, loads, norms, orders, sales, stock
from tirage.session import DEFAULT_CONF
from tirage.sinks import incremental
from tirage.streaming import norms as stream_norms
from tirage.streaming import sales as stream_sales

MODULES = (forecast, orders, learned, norms, stock, sales, loads, incremental, stream_sales, stream_norms)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the package by name: the ``run_<name>`` functions of the job modules."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def arguments(job: Callable, settings: list[str]) -> dict:
    """Arguments of a job from ``name=value`` settings; an unknown name is an error."""
    accepted = inspect.signature(job).parameters
    params = accepted["params"].default if "params" in accepted else None
    found = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if params is not None and name in {f.name for f in dataclasses.fields(params)}:
            params = dataclasses.replace(params, **{name: _value(text, getattr(params, name))})
            found["params"] = params
        elif name in accepted and name not in ("spark", "root", "params"):
            found[name] = _value(text, accepted[name].default)
        else:
            raise ValueError(f"the job has no parameter {name}")
    return found


def _value(text: str, standing: object) -> object:
    """The value of a setting, of the type that its standing value has."""
    if isinstance(standing, dt.date):
        return type(standing).fromisoformat(text)
    if isinstance(standing, str):
        return text
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text
    return float(value) if isinstance(standing, float) else value


def session() -> SparkSession:
    builder = SparkSession.builder.appName("tirage")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tirage")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one <name>.parquet per input table")
    run.add_argument("--output", required=True, help="folder to write the result to (replaced)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    try:
        given = arguments(registry[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    result = registry[args.job](session(), args.tables, **given)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
