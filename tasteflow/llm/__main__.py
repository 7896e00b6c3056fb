"""Runs one corpus operator, with its production settings, on the tables of a data folder."""

import argparse
from collections.abc import Sequence

from tasteflow.llm import queries
from tasteflow.session import build_session

COMMANDS = (
    queries.toxicity_scores,
    queries.duplicate_documents,
    queries.repeated_passages,
    queries.secret_report,
    queries.source_mix,
    queries.packed_sequences,
    queries.unigram_token_counts,
    queries.token_file_contents,
    queries.duplicate_embeddings,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result as Parquet if ``--result`` is given."""
    parser = argparse.ArgumentParser(prog="tasteflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data", help="folder of the input tables")
        subparser.add_argument("--result", help="new folder for the result as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
