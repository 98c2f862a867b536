"""Queries over raw text logs. Each restores the archived log files and runs a job on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import ingest, log_reports, quarantine
from shoptrail.plans.log_views import IS_PATH_STEP, LINE_VIEWS
from shoptrail.sources import log_files, parsing
from shoptrail.sources.archive import file_deliveries, restore_log_files
from shoptrail.sources.tables import read_table
from shoptrail.storage.scratch import materialize, scratch_path, scratch_scope


def _restore_log(spark: SparkSession, data_dir: str) -> str:
    log_dir = scratch_path(spark, "logs")
    restore_log_files(read_table(spark, data_dir, "action_lines"), log_dir)
    return log_dir


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Run a job on the restored log files, then delete them and keep the job output."""
    output_dir = scratch_path(spark, "output")
    with scratch_scope(spark):
        return job(spark, _restore_log(spark, data_dir), output_dir, **options)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most popular categories from raw logs."""
    return _run_job(log_reports.report_top_categories, spark, data_dir, quarantine=True)


def top_categories_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten categories by pivoting stored counts per category and action type."""
    return _run_job(
        log_reports.report_top_categories_pivoted, spark, data_dir, quarantine=True
    )


TOP_CATEGORIES_SQL = f"{LINE_VIEWS} SELECT * FROM league WHERE category_rank <= 10"
TOP_CATEGORIES_PIVOTED_SQL = TOP_CATEGORIES_SQL


def top_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most active sessions in each of the top ten categories from raw logs."""
    report = _run_job(
        log_reports.report_top_category_sessions, spark, data_dir, quarantine=True
    )
    return report.drop("category_rank")


TOP_CATEGORY_SESSIONS_SQL = f"""{LINE_VIEWS}
SELECT session_ranks.* FROM session_ranks JOIN league USING (category_id)
WHERE category_rank <= 10 AND session_rank <= 10
"""


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report step conversion rates for the default path (pages 1 to 6) from raw logs."""
    return _run_job(
        log_reports.report_page_conversion, spark, data_dir, quarantine=True
    )


PAGE_CONVERSION_SQL = f"{LINE_VIEWS} SELECT * FROM rates WHERE {IS_PATH_STEP}"


def read_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every log line, deriving its file name and line number from the restored files."""
    lines = log_files.read_action_lines(spark, _restore_log(spark, data_dir))
    return log_files.number_lines(materialize(lines))


READ_ACTION_LINES_SQL = "SELECT file_name, line_no, line_text FROM action_lines"


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid log lines into typed actions."""
    lines = log_files.read_action_lines(spark, _restore_log(spark, data_dir))
    return parsing.ParsedLog(lines).numbered_actions()


def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the parsed actions into a date-partitioned table and read them back."""
    return _run_job(ingest.ingest_action_log, spark, data_dir)


PARSE_ACTIONS_SQL = f"{LINE_VIEWS} SELECT * FROM parsed"
INGEST_ACTION_LOG_SQL = PARSE_ACTIONS_SQL


def strict_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a strict load, which rejects any file with an invalid line."""
    return _run_job(ingest.strict_log_load, spark, data_dir)


STRICT_LOG_LOAD_SQL = f"""{LINE_VIEWS}
SELECT file_name, count(*) AS line_count, count(bad_place) AS bad_line_count,
    min(line_no) FILTER (bad_place IS NOT NULL) AS first_bad_line,
    if(bad_line_count = 0, 'loaded', 'failed') AS load_status,
    if(bad_line_count = 0, line_count, 0) AS loaded_rows
FROM checked_lines GROUP BY file_name
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return each with its rejection reason."""
    return _run_job(quarantine.quarantine_bad_lines, spark, data_dir)


QUARANTINE_BAD_LINES_SQL = f"""{LINE_VIEWS}
SELECT file_name, line_no, line_text, len(fields) AS field_count,
    CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
         WHEN field_count < 13 THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
    CASE WHEN reason = 'bad_number' THEN
        CASE bad_place WHEN 2 THEN 'user_id' WHEN 4 THEN 'page_id' WHEN 7 THEN 'click_category_id'
            WHEN 8 THEN 'click_product_id' ELSE 'city_id' END
    END AS bad_field
FROM checked_lines WHERE bad_place IS NOT NULL
"""


def incremental_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of log files and return the deduplicated actions."""
    output_dir = scratch_path(spark, "output")
    with scratch_scope(spark):
        landing_dir = scratch_path(spark, "logs")
        for batch_df in file_deliveries(read_table(spark, data_dir, "action_lines")):
            restore_log_files(batch_df, landing_dir)
            merged = ingest.merge_log_files(spark, landing_dir, output_dir)
    return merged


INCREMENTAL_LOG_MERGE_SQL = f"""{LINE_VIEWS}
SELECT arg_min(file_name, action_seq) AS file_name, arg_min(line_no, action_seq) AS line_no,
    * EXCLUDE (file_name, line_no, action_seq), count(*) AS copy_count
FROM actions GROUP BY ALL
"""
