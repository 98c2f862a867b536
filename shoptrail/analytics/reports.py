"""Category, session and conversion text reports, each as rows of ``(line_no, line_text)``."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, format_string, lit, row_number

from shoptrail.analytics.audiences import nest_top_sessions, format_session_list

# Downstream consumers parse these line formats.
CATEGORY_LINE_FORMAT = "CategoryCountInfo(%s,%d,%d,%d)"
SESSION_LINE_FORMAT = "(%s,List(%s))"
STEP_NAME_FORMAT = "%d-%d"
CONVERSION_LINE_FORMAT = "%s=%s"


def _lines(df: DataFrame, order_by: Column | str, text: Column) -> DataFrame:
    """Number a report's lines.

    An unpartitioned window is safe because there is only one row per top category or path step.
    """
    line_no = row_number().over(Window.orderBy(order_by)).cast("long")
    return df.select(line_no.alias("line_no"), text.alias("line_text"))


def category_report(top: DataFrame) -> DataFrame:
    """Lines like ``CategoryCountInfo(1,3,1,1)``: id, clicks, orders and payments, in rank order."""
    text = format_string(
        CATEGORY_LINE_FORMAT, "category_id", "click_count", "order_count", "pay_count"
    )
    return top.select(col("category_rank").alias("line_no"), text.alias("line_text"))


def session_report(ranked: DataFrame) -> DataFrame:
    """Lines like ``(1,List((s1,2), (s2,1)))``, in the order of ``category_rank``."""
    text = format_string(
        SESSION_LINE_FORMAT, "category_id", format_session_list(col("sessions"))
    )
    return _lines(nest_top_sessions(ranked), "category_rank", text)


def conversion_report(rates: DataFrame, path: Sequence[int]) -> DataFrame:
    """Format lines like ``1-2=0.4``, with unrounded rates, in path order."""
    step_name = format_string(STEP_NAME_FORMAT, "from_page", "to_page")
    step_names = lit([STEP_NAME_FORMAT % pages for pages in pairwise(path)]).cast(
        "array<string>"
    )
    text = format_string(
        CONVERSION_LINE_FORMAT, step_name, col("conversion_rate").cast("string")
    )
    return _lines(rates, array_position(step_names, step_name), text)
