"""Test the report jobs end to end against hand-computed results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from shoptrail.analytics.audiences import top_category_sessions
from shoptrail.analytics.categories import top_categories
from shoptrail.analytics.reports import conversion_report
from shoptrail.jobs import log_reports, publish
from shoptrail.jobs.quarantine import read_quarantine
from shoptrail.schema import SchemaMismatchError
from shoptrail.sources.tables import table_path
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import (
    action,
    create_actions_df,
    click,
    create_df,
    write_log,
    write_tables,
)
from tests.helpers.small_shop import (
    EXPECTED_CATEGORY_LINES,
    EXPECTED_CONVERSION_LINES,
    LOG,
    EXPECTED_SESSION_LINES,
    report,
)


@pytest.fixture
def log_file(tmp_path):
    return write_log(tmp_path / "in" / "actions.log", LOG)


@pytest.fixture
def action_table(tmp_path):
    return table_path(
        write_tables(tmp_path / "tables", visit_actions=LOG), "visit_actions"
    )


@pytest.mark.parametrize(
    "job, name, lines",
    [
        (log_reports.report_top_categories, "top_categories", EXPECTED_CATEGORY_LINES),
        (
            log_reports.report_top_categories_pivoted,
            "top_categories_pivoted",
            EXPECTED_CATEGORY_LINES,
        ),
        (
            log_reports.report_top_category_sessions,
            "top_category_sessions",
            EXPECTED_SESSION_LINES,
        ),
        (
            log_reports.report_page_conversion,
            "page_conversion",
            EXPECTED_CONVERSION_LINES,
        ),
    ],
    ids=["categories", "pivoted", "sessions", "conversion"],
)
class TestEveryLogReport:
    def test_writes_report_exactly_once(
        self, spark, tmp_path, log_file, job, name, lines
    ):
        job(spark, log_file, str(tmp_path))
        with pytest.raises(FileExistsError):
            job(spark, log_file, str(tmp_path))
        assert report(tmp_path / name) == lines

    def test_fails_on_malformed_line_unless_quarantine_is_enabled(
        self, spark, tmp_path, job, name, lines
    ):
        log_path = write_log(tmp_path / "a.log", [*LOG, "cut off"])
        output_dir = tmp_path / "out"
        with pytest.raises(PySparkException, match="Malformed log line"):
            job(spark, log_path, str(output_dir))
        assert not (output_dir / name).exists()

        job(spark, log_path, str(output_dir), quarantine=True)
        assert report(output_dir / name) == lines
        assert collect_sorted_rows(
            read_quarantine(spark, str(output_dir / name / "quarantine"))
        ) == [("a.log", len(LOG) + 1, "cut off", 1, "too_few_fields", None)]


def test_stores_counts_for_all_categories_regardless_of_limit(
    spark, tmp_path, log_file
):
    log_reports.report_top_categories_pivoted(spark, log_file, str(tmp_path), n=1)
    stored_counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top_categories_pivoted/action_counts")
    )
    assert report(tmp_path / "top_categories_pivoted") == EXPECTED_CATEGORY_LINES[:1]
    assert len(stored_counts) == 11
    assert ("10", "order", 1) in stored_counts


@pytest.mark.parametrize(
    "path, lines",
    [
        ((3, 20, 4), ["3-20=0.5", "20-4=1.0"]),
        ((2, 1, 1, 2, 1), ["2-1=0.3333333333333333", "1-1=0.2", "1-2=0.4"]),
        ((2**32 + 1, 2), []),
        ((1,), []),
    ],
)
def test_conversion_report_supports_custom_page_paths(
    spark, tmp_path, log_file, path, lines
):
    log_reports.report_page_conversion(spark, log_file, str(tmp_path), path)
    assert report(tmp_path / "page_conversion") == lines


def test_timestamp_ties_are_broken_by_file_name_then_line(spark, tmp_path):
    write_log(tmp_path / "in" / "x" / "b.log", [action(page_id=3), action(page_id=4)])
    write_log(tmp_path / "in" / "y" / "a.log", [action(page_id=1), action(page_id=2)])
    log_reports.report_page_conversion(spark, str(tmp_path / "in"), str(tmp_path))
    assert report(tmp_path / "page_conversion") == ["1-2=1.0", "2-3=1.0", "3-4=1.0"]


def test_small_rates_use_scientific_notation(spark):
    rates = [(1, 2, 0.001), (2, 3, 0.0001), (3, 4, 2 / 30_000)]
    rates_df = create_df(
        spark, rates, "from_page long, to_page long, conversion_rate double"
    )
    assert collect_sorted_rows(conversion_report(rates_df, (1, 2, 3, 4))) == [
        (1, "1-2=0.001"),
        (2, "2-3=1.0E-4"),
        (3, "3-4=6.666666666666667E-5"),
    ]


@pytest.mark.parametrize(
    "clicks, categories, sessions",
    [
        (
            lambda category, session: category + session,
            range(12, 2, -1),
            range(12, 2, -1),
        ),
        (lambda category, session: 1, [1, 10, 11, 12, 2, 3, 4, 5, 6, 7], range(1, 11)),
    ],
    ids=["distinct", "all_tied"],
)
def test_rankings_apply_limits_and_break_ties(spark, clicks, categories, sessions):
    click_rows = [
        click(category=category, session_id=f"s_{session:02d}")
        for category in range(1, 13)
        for session in range(1, 13)
        for _ in range(clicks(category, session))
    ]
    actions_df = create_actions_df(spark, click_rows)
    top_categories_df = top_categories(actions_df).orderBy("category_rank")
    top_sessions_df = top_category_sessions(actions_df).orderBy(
        "category_rank", "session_rank"
    )
    assert [row.category_id for row in top_categories_df.collect()] == [
        str(c) for c in categories
    ]
    assert [row[:2] for row in top_sessions_df.collect()] == [
        (str(category), f"s_{session:02d}")
        for category in categories
        for session in sessions
    ]


def test_restart_skips_published_reports_and_publishes_remaining(
    spark, tmp_path, action_table, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publish, "session_report", lambda ranked_df: 1 / 0)
        publish.publish_reports(spark, action_table, str(output_dir))
    assert [path.name for path in output_dir.glob("[!_]*")] == ["categories"]
    published_files = sorted((output_dir / "categories").rglob("*"))

    publish.publish_reports(spark, action_table, str(output_dir))
    assert sorted((output_dir / "categories").rglob("*")) == published_files
    assert report(output_dir / "categories") == EXPECTED_CATEGORY_LINES
    assert report(output_dir / "sessions") == EXPECTED_SESSION_LINES
    assert report(output_dir / "conversion") == EXPECTED_CONVERSION_LINES

    with pytest.raises(FileExistsError, match="other arguments"):
        publish.publish_reports(spark, action_table, str(output_dir), n=3)


def test_publish_validates_input_schema(spark, tmp_path):
    invalid_df = (
        create_actions_df(spark, LOG).drop("city_id").withColumn("page_id", lit("1"))
    )
    invalid_df.write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(
        SchemaMismatchError, match="page_id .* is string; city_id .* is missing"
    ):
        publish.publish_reports(spark, str(tmp_path / "wrong"), str(tmp_path / "out"))
