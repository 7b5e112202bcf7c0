"""Run a corpus query from the command line: ``python -m tillwatch.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.session import build_session
from tillwatch.sources.tables import Table

QUERIES = (
    queries.toxicity_scores,
    queries.nearest_vectors,
    queries.repeated_span_removal,
    queries.quality_verdicts,
    queries.page_languages,
    queries.source_mix,
    queries.simhash_groups,
    queries.katz_scores,
    queries.packed_sequences,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder of documents.parquet and the other corpus tables",
        )
        subparser.add_argument("output", help="the folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tillwatch {args.query.__name__}")
    Table(args.output).overwrite(args.query(spark, args.data_dir))


if __name__ == "__main__":
    main()
