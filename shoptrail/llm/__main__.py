"""CLI entry point: ``python -m shoptrail.llm <query> <data_dir> <output_dir>``."""

import argparse
from collections.abc import Sequence

from shoptrail.llm import queries
from shoptrail.session import build_session

_QUERIES = (
    queries.quality_rules,
    queries.secret_spans,
    queries.language_id,
    queries.token_record_files,
    queries.balanced_shards,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.best_fit_packing,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shoptrail.llm", description="Corpus preparation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument("data_dir")
        command.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("shoptrail"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
