"""Apply a corpus operator with its production settings to a data directory, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from lendscope.llm import queries
from lendscope.session import build_session
from lendscope.sources.scratch import scratch_scope

QUERIES = (
    queries.language_id,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_counts,
    queries.token_stream,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(
        prog="python -m lendscope.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
