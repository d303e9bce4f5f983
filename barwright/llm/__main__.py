"""Run a built-in corpus report: ``python -m barwright.llm REPORT DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence
from inspect import getdoc

from barwright.llm.queries import REPORTS
from barwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        prog="python -m barwright.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=getdoc(report), description=getdoc(report)
        )
        subparser.add_argument(
            "data_dir", help="folder of the corpus's tables, each named <table>.parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
