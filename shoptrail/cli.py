"""Command-line interface: ``python -m shoptrail <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs import (
    daily_counts,
    extracts,
    ingest,
    log_reports,
    publish,
    quarantine,
)
from shoptrail.jobs.deliveries import ConflictingFilesError
from shoptrail.jobs.maintenance import compact_actions, erase_users, store_actions
from shoptrail.jobs.predictions import MODELS, score_actions, train_model
from shoptrail.jobs.snapshots import snapshot_user_profiles
from shoptrail.plans.catalog import all_queries
from shoptrail.schema import SchemaMismatchError
from shoptrail.session import build_session
from shoptrail.sources.log_files import stream_action_lines
from shoptrail.sources.tables import stream_actions
from shoptrail.streaming import conversion, hourly, leaderboards, sessions
from shoptrail.streaming.ingest import start_dedupe_actions, start_log_ingest


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be 1 or more")
    return int(text)


def _parse_pages(text: str) -> list[int]:
    return [int(page) for page in text.split(",")]


def _parse_days(text: str) -> set[str]:
    return {date.fromisoformat(day).isoformat() for day in text.split(",")}


# Omitted options are not passed to the job, so the job's own defaults apply.
_OPTIONS = {
    "-n": {"type": _parse_positive_int, "help": "number of top categories"},
    "-k": {
        "type": _parse_positive_int,
        "help": "number of entries per category or window",
    },
    "--path": {"type": _parse_pages, "help": "page ids of the path, such as 1,2,3"},
    "--days": {
        "type": _parse_days,
        "help": "read only these days, such as 2024-03-04,2024-03-05",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set invalid lines aside instead of failing",
    },
    "--one-in": {"type": _parse_positive_int, "help": "draw one in this many sessions"},
    "--seed": {"type": int, "help": "another seed gives another draw"},
    "--model": {"choices": MODELS, "required": True},
    "--model-dir": {
        "required": True,
        "help": "the output folder of the run that trained it",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "learn only from actions before this day",
    },
    "--interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "--max-files-per-batch": {
        "type": _parse_positive_int,
        "help": "spread a backlog over several batches",
    },
}

_BATCH_JOBS = {
    "top-categories": (log_reports.report_top_categories, "-n", "--quarantine"),
    "top-categories-pivoted": (
        log_reports.report_top_categories_pivoted,
        "-n",
        "--quarantine",
    ),
    "top-category-sessions": (
        log_reports.report_top_category_sessions,
        "-n",
        "-k",
        "--quarantine",
    ),
    "page-conversion": (log_reports.report_page_conversion, "--path", "--quarantine"),
    "ingest": (ingest.ingest_action_log,),
    "strict-load": (ingest.strict_log_load,),
    "merge": (ingest.merge_log_files,),
    "quarantine": (quarantine.quarantine_bad_lines,),
    "publish-reports": (publish.publish_reports, "-n", "-k", "--path", "--days"),
    "upsert-counts": (daily_counts.upsert_category_counts, "--days"),
    "sample-sessions": (extracts.export_session_sample, "--one-in", "--seed", "--days"),
    "sketch-users": (extracts.store_user_sketches, "--days"),
    "snapshot-users": (snapshot_user_profiles,),
    "store-actions": (store_actions,),
    "erase-users": (erase_users,),
    "restore-logs": (extracts.export_log_files,),
    "train": (train_model, "--model", "--before"),
    "score": (score_actions, "--model", "--model-dir", "--days"),
}

_STREAMING_JOBS = {
    "stream-ingest": (stream_action_lines, start_log_ingest),
    "stream-dedupe": (stream_actions, start_dedupe_actions),
    "stream-top-categories": (stream_actions, leaderboards.start_top_categories, "-n"),
    "stream-top-sessions": (
        stream_actions,
        leaderboards.start_top_category_sessions,
        "-n",
        "-k",
    ),
    "stream-hot-products": (stream_actions, leaderboards.start_hot_products, "-k"),
    "stream-page-conversion": (
        stream_actions,
        conversion.start_page_conversion,
        "--path",
    ),
    "stream-hourly-counts": (stream_actions, hourly.start_hourly_category_counts),
    "stream-session-windows": (stream_actions, sessions.start_session_windows),
    "stream-payment-match": (stream_actions, sessions.start_order_payment_match),
    "stream-burst-alerts": (stream_actions, sessions.start_click_burst_alerts),
}


def _run_stream(
    read: Callable[..., DataFrame],
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    input_path: str,
    max_files_per_batch: int | None = None,
    **options: object,
) -> None:
    start(read(spark, input_path, max_files_per_batch), **options).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job(
        name: str, job: Callable, run: Callable, options: Sequence[str]
    ) -> None:
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.add_argument("input_path")
        job_parser.add_argument("output_dir")
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
        job_parser.set_defaults(run=run)

    for name, (job, *options) in _BATCH_JOBS.items():
        add_job(name, job, job, options)
    for name, (read, start, *options) in _STREAMING_JOBS.items():
        run = partial(_run_stream, read, start)
        add_job(name, start, run, [*options, "--interval", "--max-files-per-batch"])

    compact_parser = subparsers.add_parser(
        "compact", help="Merge the small files of a store's actions."
    )
    compact_parser.add_argument("store_dir")
    compact_parser.add_argument(
        "--rows-per-file", type=_parse_positive_int, default=argparse.SUPPRESS
    )
    compact_parser.set_defaults(run=compact_actions)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    run = args.pop("run")
    try:
        run(build_session("shoptrail"), **args)
    except (ConflictingFilesError, FileExistsError, SchemaMismatchError) as exc:
        raise SystemExit(f"shoptrail: {exc}") from exc
