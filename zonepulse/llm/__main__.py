"""CLI for running a built-in corpus query: ``python -m zonepulse.llm QUERY --data TABLES``."""

import argparse
import inspect
from collections.abc import Sequence

from zonepulse.llm import queries
from zonepulse.session import build_session

CATALOG = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.source_mix,
        queries.byte_bpe_round_trip,
        queries.word_piece_counts,
        queries.token_file_index,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m zonepulse.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in CATALOG.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=list(CATALOG), metavar="QUERY", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else this machine",
    )
    args = parser.parse_args(argv)

    result = CATALOG[args.query](
        build_session(f"zonepulse {args.query}", args.master), args.data
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
