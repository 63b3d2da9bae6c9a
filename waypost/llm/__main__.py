"""CLI for corpus queries: ``python -m waypost.llm QUERY --data-dir PATH``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waypost.llm import queries
from waypost.runtime.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.rendered_chats,
    queries.document_token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show or write its result."""
    parser = ArgumentParser(
        prog="waypost.llm", description="Run one query on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir",
            required=True,
            metavar="PATH",
            help="folder that holds <table>.parquet",
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="new folder for the result; default: show its start",
        )
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
