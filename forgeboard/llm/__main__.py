"""Run one corpus query on a folder of tables, and show the result or write it as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from forgeboard.llm import queries
from forgeboard.runtime.session import create_session

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="forgeboard.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names below"
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet to this new folder"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](spark or create_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
