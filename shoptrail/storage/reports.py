"""Report storage: a human-readable text file and a Parquet table for downstream jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.storage.files import literal


def write_report(
    df: DataFrame, render: Callable[[DataFrame], DataFrame], report_dir: str
) -> None:
    """Write ``df`` to ``table/`` as Parquet, and its rendered lines to ``text/``.

    ``render`` must return ``line_no`` and ``line_text`` columns. Reports are small (one line per
    top category or path step), so the text is coalesced into a single file.
    """
    df.write.parquet(f"{report_dir}/table")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(
        literal(f"{report_dir}/table")
    )
    lines = render(stored_df).coalesce(1).sortWithinPartitions("line_no")
    lines.select("line_text").write.text(f"{report_dir}/text")


def read_report_table(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.parquet(literal(f"{report_dir}/table"))
