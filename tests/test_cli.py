import inspect
from pathlib import Path

import pytest

from shoptrail.cli import build_parser, main
from shoptrail.jobs.daily_counts import DAILY_COUNTS
from shoptrail.plans.catalog import all_queries
from shoptrail.sources.tables import table_path
from shoptrail.storage.batches import BatchStore
from shoptrail.streaming.leaderboards import TOP_CATEGORIES
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import (
    create_actions_df,
    at,
    click,
    format_log_line,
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

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Ingest the small shop log and return the store path, which contains glob metacharacters."""
    base_dir = tmp_path_factory.mktemp("ingested")
    main(
        [
            "ingest",
            write_log(base_dir / f"{'a' * 196}.log", LOG),
            str(base_dir / "out[1]"),
        ]
    )
    return str(base_dir / "out[1]")


def test_reports_from_ingested_store_match_reports_from_text_logs(tmp_path, ingested):
    main(["publish-reports", ingested, str(tmp_path / "all[1]")])
    published = [
        report(tmp_path / "all[1]" / name) for name in ("categories", "sessions")
    ]
    assert published == [EXPECTED_CATEGORY_LINES, EXPECTED_SESSION_LINES]
    assert report(tmp_path / "all[1]" / "conversion") == EXPECTED_CONVERSION_LINES

    first_day_rows = [row for row in LOG if row["action_date"] == "2024-03-04"]
    log_path = write_log(tmp_path / "first_day.log", first_day_rows)
    main(["publish-reports", ingested, str(tmp_path / "one"), "--days", "2024-03-04"])
    for name, job in [
        ("categories", "top-categories"),
        ("sessions", "top-category-sessions"),
        ("conversion", "page-conversion"),
    ]:
        main([job, log_path, str(tmp_path)])
        assert report(tmp_path / "one" / name) == report(
            tmp_path / job.replace("-", "_")
        )


def test_sample_sketch_and_snapshot_jobs_read_ingested_store(spark, tmp_path, ingested):
    for job in ("sample-sessions", "sketch-users", "snapshot-users"):
        main([job, ingested, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/session_sample/sessions").count() == 1
    assert spark.read.parquet(f"{tmp_path}/user_sketches").count() == 2


def test_daily_counts_reflect_incremental_ingestion_and_user_erasure(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"))
    for user in (1, 2, 3):
        main(
            [
                "ingest",
                write_log(tmp_path / f"{user}.log", [click(user_id=user)]),
                store.root,
            ]
        )
        main(["upsert-counts", store.root, store.root])
    assert [row[3] for row in collect_sorted_rows(store.read(DAILY_COUNTS))] == [3]

    data_dir = write_tables(tmp_path, erasure_requests=[(1, 2, at(0))])
    main(["compact", store.root])
    main(["erase-users", table_path(data_dir, "erasure_requests"), store.root])
    assert [row[3] for row in collect_sorted_rows(store.read(DAILY_COUNTS))] == [2]


def test_report_jobs_apply_cli_options(tmp_path):
    log_path = write_log(tmp_path / "a.log", [*LOG, ""])
    main(
        [
            "top-category-sessions",
            log_path,
            str(tmp_path),
            "-n",
            "2",
            "-k",
            "1",
            "--quarantine",
        ]
    )
    main(["page-conversion", log_path, str(tmp_path), "--path", "3,20", "--quarantine"])
    assert report(tmp_path / "top_category_sessions") == [
        "(1,List((s1,2)))",
        "(3,List((s2,1)))",
    ]
    assert report(tmp_path / "page_conversion") == ["3-20=0.5"]


def test_existing_output_directory_exits_with_clear_error(tmp_path):
    (tmp_path / "top_categories").mkdir()
    with pytest.raises(SystemExit, match="top_categories already exists"):
        main(["top-categories", write_log(tmp_path / "a.log", LOG), str(tmp_path)])


def test_streaming_job_processes_available_files_and_terminates(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    store = BatchStore(spark, str(tmp_path / "out"))
    create_actions_df(spark, LOG).repartition(2).write.parquet(input_dir)
    main(
        [
            "stream-top-categories",
            input_dir,
            store.root,
            "-n",
            "1",
            "--max-files-per-batch",
            "1",
        ]
    )
    assert store.next_batch_no() == 2
    assert collect_sorted_rows(store.read(TOP_CATEGORIES)) == [("1", 3, 1, 1, 1)]


def test_report_job_reads_restored_logs(tmp_path):
    lines = [
        ("a.log", line_no, format_log_line(row)) for line_no, row in enumerate(LOG, 1)
    ]
    archive_path = table_path(
        write_tables(tmp_path, action_lines=lines), "action_lines"
    )
    main(["restore-logs", archive_path, str(tmp_path)])
    main(["top-categories", str(tmp_path / "logs"), str(tmp_path)])
    assert report(tmp_path / "top_categories") == EXPECTED_CATEGORY_LINES


@pytest.mark.parametrize(
    "model, rows",
    [("order_propensity", 2), ("next_page", 9), ("search_category", 1), ("churn", 1)],
)
def test_score_job_loads_saved_model(spark, tmp_path, odd_shop, ingested, model, rows):
    training_path = table_path(odd_shop, "visit_actions")
    output_dir = str(tmp_path)
    scoring_path = table_path(
        write_tables(tmp_path, visit_actions=LOG), "visit_actions"
    )
    main(
        ["train", training_path, output_dir, "--model", model, "--before", "2024-03-04"]
    )
    main(
        ["score", scoring_path, output_dir, "--model", model, "--model-dir", output_dir]
    )
    assert (
        spark.read.parquet(f"{output_dir}/{model}_predictions").dropna().count() == rows
    )

    main(["train", ingested, f"{output_dir}/anew", "--model", model])
    main(
        [
            "score",
            ingested,
            f"{output_dir}/anew",
            "--model",
            model,
            "--model-dir",
            f"{output_dir}/anew",
        ]
    )
    assert spark.read.parquet(f"{output_dir}/anew/{model}_predictions").count() == rows


def test_query_command_prints_or_writes_results(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, visit_actions=LOG)
    output_dir = str(tmp_path / "views")
    main(["query", "page_view_counts", data_dir])
    main(["query", "page_view_counts", data_dir, "--output", output_dir])
    assert "view_count" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(output_dir))[0] == (1, 5)


@pytest.mark.parametrize(
    "arguments", ["", "top-categories in out -n 0", "page-conversion in out --path a"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_every_query_is_documented_and_accepts_spark_and_data_dir():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
