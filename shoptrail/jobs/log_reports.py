"""Generate the shop's standard reports directly from raw log files.

Each job publishes one directory under ``output_dir``, named after the job, with the report in
``text/`` and ``table/``, and returns the table. An invalid line fails the job and nothing is
published. With ``quarantine`` enabled, invalid lines are written to ``quarantine/`` instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import audiences, categories, page_flow
from shoptrail.analytics.actions import SESSION_ORDER
from shoptrail.analytics.page_flow import DEFAULT_PATH
from shoptrail.analytics.reports import (
    category_report,
    conversion_report,
    session_report,
)
from shoptrail.jobs.quarantine import write_quarantine
from shoptrail.schema import CATEGORY_FIELDS, LOG_FIELDS
from shoptrail.sources.log_files import (
    LINE_POSITION_COLUMNS,
    LineNumbers,
    read_action_lines,
)
from shoptrail.sources.parsing import ParsedLog, parse_actions
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.reports import read_report_table, write_report
from shoptrail.storage.scratch import materialize, scratch_scope


def report_top_categories(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    n: int = 10,
    quarantine: bool = False,
) -> DataFrame:
    """Report the ``n`` most popular categories, by clicks, then orders, then payments."""
    folder = f"{output_dir}/top_categories"
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        actions = _load_actions(
            spark, input_path, CATEGORY_FIELDS, staging_dir, quarantine
        )
        write_report(
            categories.top_categories(actions, n), category_report, staging_dir
        )
    return read_report_table(spark, folder)


def report_top_categories_pivoted(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    n: int = 10,
    quarantine: bool = False,
) -> DataFrame:
    """Write the counts for all categories to ``action_counts/`` and report the top ``n``."""
    folder = f"{output_dir}/top_categories_pivoted"
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        actions = _load_actions(
            spark, input_path, CATEGORY_FIELDS, staging_dir, quarantine
        )
        counts = categories.count_mentions_by_action_type(
            categories.extract_category_mentions(actions)
        )
        counts.write.parquet(f"{staging_dir}/action_counts")
        stored_counts = spark.read.schema(counts.schema).parquet(
            literal(f"{staging_dir}/action_counts")
        )
        write_report(
            categories.top_categories_pivoted(stored_counts, n),
            category_report,
            staging_dir,
        )
    return read_report_table(spark, folder)


def report_top_category_sessions(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    n: int = 10,
    k: int = 10,
    quarantine: bool = False,
) -> DataFrame:
    """Report the top ``k`` sessions by clicks in each of the ``n`` most popular categories."""
    folder = f"{output_dir}/top_category_sessions"
    columns = ("session_id", *CATEGORY_FIELDS)
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        actions = _load_actions(
            spark, input_path, columns, staging_dir, quarantine, reused=True
        )
        write_report(
            audiences.top_category_sessions(actions, n, k), session_report, staging_dir
        )
    return read_report_table(spark, folder)


def report_page_conversion(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    path: Sequence[int] = DEFAULT_PATH,
    quarantine: bool = False,
) -> DataFrame:
    """Report the conversion rate from each page in a path directly to the next page."""
    folder = f"{output_dir}/page_conversion"
    columns = ("session_id", "page_id", *SESSION_ORDER)
    with scratch_scope(spark), atomic_folder(spark, folder) as staging_dir:
        actions = _load_actions(
            spark, input_path, columns, staging_dir, quarantine, reused=True
        )
        rates = page_flow.page_conversion(actions, path)
        write_report(rates, partial(conversion_report, path=path), staging_dir)
    return read_report_table(spark, folder)


def _load_actions(
    spark: SparkSession,
    input_path: str,
    columns: Sequence[str],
    staging_dir: str,
    quarantine: bool,
    reused: bool = False,
) -> DataFrame:
    """Load actions from log files. Set ``reused`` to avoid reparsing the text on each use."""
    lines = read_action_lines(spark, input_path)
    fields = [column for column in columns if column in LOG_FIELDS]
    if quarantine:
        log = ParsedLog(lines, fields)
        write_quarantine(log.rejects(), f"{staging_dir}/quarantine")
        return log.actions()
    if "action_seq" in columns:
        actions = materialize(
            parse_actions(lines).select(*LINE_POSITION_COLUMNS, *fields)
        )
        return LineNumbers(actions).attach(actions)
    actions = parse_actions(lines).select(fields)
    return materialize(actions) if reused else actions
