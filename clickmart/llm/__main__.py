"""Run one training-data query over a corpus folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from clickmart.llm.queries import QUERIES
from clickmart.session import build_session, tidy_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="clickmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        command.set_defaults(query=query)
        command.add_argument("data_dir")
        command.add_argument(
            "--output", help="new folder for the result (default: show some rows)"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"clickmart {args.query.__name__}")
    with tidy_scratch(spark):
        result_df = args.query(spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
