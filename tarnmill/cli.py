"""Command-line interface to list queries, run a query, or refresh the audience dashboard."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnmill import plans
from tarnmill.plans.audience.dashboard import AudienceWarehouse
from tarnmill.session import build_session
from tarnmill.sources.inputs import read_input
from tarnmill.sources.stage import Stage

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each `plans` subpackage's `queries` module, keyed by name."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            module = importlib.import_module(f"{package.name}.queries")
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = func
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries()
    args = _build_parser(queries).parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarnmill").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "run":
        result = queries[args.query](spark, args.data)
    else:
        ip_locations = read_input(spark, args.data, "ip_locations")
        warehouse = AudienceWarehouse(spark, args.warehouse)
        result = warehouse.run(Stage(spark, args.landing), ip_locations)

    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of the input tables")
    common.add_argument("--master", help="a Spark master such as local[4]")
    common.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="tarnmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query with its purpose")
    run = subparsers.add_parser("run", parents=[common], help="run one query")
    run.add_argument("query", choices=queries, metavar="query")
    dashboard = subparsers.add_parser(
        "dashboard",
        parents=[common],
        help="load new log files and update the session counts",
    )
    dashboard.add_argument(
        "--landing", required=True, help="the folder in which log files land"
    )
    dashboard.add_argument(
        "--warehouse", required=True, help="the folder of the stored layers"
    )
    return parser
