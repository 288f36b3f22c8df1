"""Command-line entry point: ``python -m panelsmith.llm <query> --data <folder> --out <folder>``."""

import argparse

from panelsmith.llm.queries import QUERIES
from panelsmith.session import start_session
from panelsmith.sources.releases import Output


def main() -> None:
    """Run the query named on the command line, and publish its ``result``."""
    parser = argparse.ArgumentParser(prog="panelsmith.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of tables")
        subparser.add_argument("--out", required=True, help="folder to publish in")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = start_session(f"panelsmith {args.query.__name__}")
    Output(spark, args.out).publish(result=args.query(spark, args.data))


if __name__ == "__main__":
    main()
