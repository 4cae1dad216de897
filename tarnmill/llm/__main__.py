"""Run one corpus query on a source folder, and write its result as Parquet."""

import argparse
import inspect

from tarnmill.llm import queries
from tarnmill.session import build_session


def main() -> None:
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m tarnmill.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument("--master", help="a Spark master such as local[4]")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
