"""Command-line interface: ``python -m onsetflow.llm JOB --input FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from onsetflow.llm.jobs import JOBS
from onsetflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="onsetflow.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, help="folder with one <table>.parquet each"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else show a few rows"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result = args.job(build_session(), args.input)
    if args.output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
