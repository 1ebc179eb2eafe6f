"""Run one corpus query over the tables of a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillcast.llm import queries
from tillcast.session import build_session

COMMANDS = {
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "urls": queries.url_verdicts,
    "secrets": queries.secret_findings,
    "near-copies": queries.simhash_near_duplicates,
    "near-vectors": queries.embedding_near_duplicates,
    "neighbors": queries.nearest_by_inner_product,
    "encode": queries.sentence_piece_ids,
    "chat": queries.formatted_conversations,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        add_options(
            subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(args.master), args.data).write.parquet(
        args.output
    )


def add_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write; nothing in it is ever replaced",
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
