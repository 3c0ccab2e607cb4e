"""`python -m keyloom.llm QUERY --source FOLDER --out FOLDER`: run a corpus query and publish its result."""

import argparse

from keyloom.llm import queries
from keyloom.session import build_session
from keyloom.sources.outputs import Outputs


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="keyloom.llm", description="Run a corpus query and publish its result."
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder in which a table of the query's name is published",
    )
    arguments = parser.parse_args()

    spark = build_session(f"keyloom {arguments.query}")
    table = Outputs(spark, arguments.out).table(arguments.query)
    table.replace(getattr(queries, arguments.query)(spark, arguments.source))
    print(*table.folders(), sep="\n")


if __name__ == "__main__":
    main()
