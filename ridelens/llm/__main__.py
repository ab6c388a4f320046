"""Run a predefined corpus query on a directory of tables."""

import argparse
import inspect

from ridelens.llm import queries
from ridelens.scratch import scratch_scope
from ridelens.session import session_builder
from ridelens.sources.results import publish

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


@scratch_scope()
def main(argv: list[str] | None = None) -> None:
    epilog = "\n".join(f"{name:22}{query.__doc__}" for name, query in QUERIES.items())
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "ridelens.llm", description=__doc__, epilog=epilog, formatter_class=formatter
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument(
        "--tables", required=True, help="folder with the query's tables as Parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the result is written under the query's name",
    )
    options = parser.parse_args(argv)
    spark = session_builder(f"ridelens {options.query}").getOrCreate()
    publish(
        {options.query: QUERIES[options.query](spark, options.tables)}, options.output
    )


if __name__ == "__main__":
    main()
