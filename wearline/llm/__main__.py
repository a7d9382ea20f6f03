"""Apply one corpus operator to a directory of Parquet tables and write the result to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from wearline.llm import queries
from wearline.session import build_session
from wearline.workspace import scratch_scope

COMMANDS = (
    queries.page_texts,
    queries.archived_pages,
    queries.document_quality,
    queries.document_likelihoods,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.source_mix,
    queries.document_shards,
    queries.document_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wearline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the tables documents, pages and embeddings",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder that gets a table named like the command",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session(f"wearline {args.query.__name__}")
    query_kwargs = (
        {"output_dir": args.output} if args.query is queries.archived_pages else {}
    )
    with scratch_scope(spark):
        args.query(spark, args.data, **query_kwargs).write.parquet(
            f"{args.output}/{args.query.__name__}"
        )


if __name__ == "__main__":
    main()
