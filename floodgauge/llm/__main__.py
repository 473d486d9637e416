"""CLI that runs one corpus operator on a data directory and saves the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from floodgauge.llm import queries
from floodgauge.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.language_predictions,
    queries.simhash_components,
    queries.repeated_byte_removal,
    queries.repeated_word_removal,
    queries.source_mix,
    queries.piece_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. The Spark configuration comes from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        "floodgauge.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="a folder of tables, each named TABLE.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
