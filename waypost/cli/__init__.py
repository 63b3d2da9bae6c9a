"""Command-line interface: ``python -m waypost JOB ...``."""

import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from waypost.cli.options import build_parser
from waypost.runtime.session import build_session
from waypost.sources.csv_files import write_csv


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("waypost").setLevel(logging.INFO)
    try:
        result_df = args.job(SparkSession.getActiveSession() or build_session(), args)
        if not args.output:
            result_df.show(truncate=False)
        elif args.format == "csv":
            write_csv(result_df, args.output)
        else:
            result_df.write.parquet(args.output)
    except (PySparkException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"waypost: {error}\n")
