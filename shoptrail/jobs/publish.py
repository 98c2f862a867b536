"""Restartable job that publishes all three text reports from the typed action table."""

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.analytics.audiences import get_top_sessions_per_category
from shoptrail.analytics.categories import top_categories
from shoptrail.analytics.page_flow import DEFAULT_PATH, page_conversion
from shoptrail.analytics.reports import (
    category_report,
    conversion_report,
    session_report,
)
from shoptrail.sources.tables import read_validated_actions
from shoptrail.storage import files
from shoptrail.storage.reports import read_report_table, write_report


def publish_reports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    n: int = 10,
    k: int = 10,
    path: Sequence[int] = DEFAULT_PATH,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Publish ``categories/``, ``sessions/`` and ``conversion/``, and return all report lines.

    Each report is published atomically. An output directory is tied to one set of run parameters:
    rerunning with them keeps the completed reports and generates the rest.
    """
    actions = read_validated_actions(spark, input_path, days)
    files.claim_folder(
        spark, output_dir, [input_path, n, k, *path, *sorted(days or ())]
    )
    renderers = {
        "categories": category_report,
        "sessions": session_report,
        "conversion": partial(conversion_report, path=path),
    }
    tables = {}

    def publish(name: str, compute_fn: Callable[[], DataFrame]) -> None:
        folder = f"{output_dir}/{name}"
        if not files.exists(spark, folder):
            with files.atomic_folder(spark, folder) as staging_dir:
                write_report(compute_fn(), renderers[name], staging_dir)
        tables[name] = read_report_table(spark, folder)

    publish("categories", lambda: top_categories(actions, n))
    publish(
        "sessions",
        lambda: get_top_sessions_per_category(actions, tables["categories"], k),
    )
    publish("conversion", lambda: page_conversion(actions, path))
    reports = [
        render(tables[name]).select(
            lit(name).alias("report_name"), "line_no", "line_text"
        )
        for name, render in renderers.items()
    ]
    return reduce(DataFrame.unionByName, reports)
