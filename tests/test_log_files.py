"""Test reading and parsing of raw log files. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from shoptrail.session import spark_settings
from shoptrail.sources.archive import (
    arrival_batches,
    file_deliveries,
    restore_log_files,
)
from shoptrail.sources.log_files import (
    LINE_POSITION_COLUMNS,
    number_lines,
    read_action_lines,
)
from shoptrail.sources.parsing import ParsedLog, parse_actions
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.scratch import materialize
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import action, create_df, format_log_line, write_log


def read_numbered_lines(spark, path):
    return collect_sorted_rows(
        number_lines(materialize(read_action_lines(spark, str(path))))
    )


def test_lines_are_numbered_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "big.log": [f"line {i}" * (i % 4) for i in range(900)],
        "a b+c%41.log": ["x", ""],
    }
    for name, lines in lines_by_file.items():
        write_log(tmp_path / "node" / name, lines)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert read_action_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        result = read_numbered_lines(spark, tmp_path)
    assert result == sorted(
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    )


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.log.gz").write_bytes(gzip.compress(b"one\r\n\r\nthree"))
    lines = read_numbered_lines(spark, tmp_path)
    assert [row[1:] for row in lines] == [(1, "one"), (2, ""), (3, "three")]


def test_restored_files_round_trip(spark, tmp_path):
    lines = [("big.log", line_no, f'"{line_no}"\t é') for line_no in range(1, 100)]
    lines += [("_日志/a=b", line_no, "") for line_no in (3, 4, 9, 2**40)] + [
        ("", 1, "x")
    ]
    archive_df = create_df(
        spark, lines[::-1], "file_name string, line_no long, line_text string"
    )
    restore_log_files(archive_df, str(tmp_path), segment_lines=25)
    assert len(list(tmp_path.glob("*/*.txt"))) == 8
    assert read_numbered_lines(spark, tmp_path) == sorted(lines)


def test_restored_files_preserve_names_of_any_length(spark, tmp_path):
    names = ["a" * 200, "a" * 200 + "b", "日" * 130, "a" * 100, "short"]
    lines = [(name, 1, "x") for name in names]
    archive_df = create_df(
        spark, lines, "file_name string, line_no long, line_text string"
    )
    restore_log_files(archive_df, str(tmp_path))
    assert read_numbered_lines(spark, tmp_path) == sorted(lines)


def test_action_seq_follows_file_name_and_line_order_across_splits(spark, tmp_path):
    write_log(
        tmp_path / "a" / "second.log", [action(page_id=page) for page in range(50, 100)]
    )
    write_log(
        tmp_path / "b" / "first.log", [action(page_id=page) for page in range(50)]
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        parsed_log = ParsedLog(read_action_lines(spark, str(tmp_path)), ["page_id"])
    assert collect_sorted_rows(parsed_log.actions()) == [
        (page, page) for page in range(100)
    ]


def test_deliveries_contain_every_row_exactly_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for split_fn, df in [
        (arrival_batches, read_actions(spark, data_dir)),
        (file_deliveries, read_table(spark, data_dir, "action_lines")),
    ]:
        first_df, second_df, third_df = split_fn(df)
        assert not any(
            batch_df.isEmpty() for batch_df in (first_df, second_df, third_df)
        )
        assert collect_sorted_rows(
            first_df.union(second_df).union(third_df)
        ) == collect_sorted_rows(df)


def test_parses_valid_edge_case_lines(spark, tmp_path):
    lines = [
        format_log_line(action(page_id="07", search_keyword='"half quoted'))
        + "\textra\t",
        format_log_line(action(page_id="+7", search_keyword="")),
        format_log_line(action(page_id=-(2**63), search_keyword=" spaced ")),
        format_log_line(action(page_id="0" * 25 + "8", action_time="whenever")),
    ]
    actions_df = parse_actions(
        read_action_lines(spark, write_log(tmp_path / "a.log", lines))
    )
    assert actions_df.orderBy(*LINE_POSITION_COLUMNS).select(
        "page_id", "search_keyword"
    ).collect() == [
        (7, '"half quoted'),
        (7, ""),
        (-(2**63), " spaced "),
        (8, "null"),
    ]


MALFORMED_LINES = {
    "": (1, "blank", None),
    "  ": (1, "blank", None),
    "\t": (2, "too_few_fields", None),
    format_log_line(action(user_id="x")).rpartition("\t")[0]: (
        12,
        "too_few_fields",
        None,
    ),
    format_log_line(action(user_id=" 7", city_id="x")): (13, "bad_number", "user_id"),
    format_log_line(action(page_id="7.0")): (13, "bad_number", "page_id"),
    format_log_line(action(click_category_id="null")): (
        13,
        "bad_number",
        "click_category_id",
    ),
    format_log_line(action(click_product_id=2**63)): (
        13,
        "bad_number",
        "click_product_id",
    ),
    format_log_line(action(city_id="")): (13, "bad_number", "city_id"),
}


@pytest.mark.parametrize("line", MALFORMED_LINES, ids=range(len(MALFORMED_LINES)))
def test_malformed_line_raises_even_when_all_columns_are_pruned(spark, tmp_path, line):
    lines_df = read_action_lines(spark, write_log(tmp_path / "a.log", [action(), line]))
    with pytest.raises(PySparkException, match="Malformed log line in a.log"):
        parse_actions(lines_df).count()


def test_rejected_lines_include_location_and_reason(spark, tmp_path):
    parsed_log = ParsedLog(
        read_action_lines(
            spark, write_log(tmp_path / "a.log", [action(), *MALFORMED_LINES])
        )
    )
    assert collect_sorted_rows(parsed_log.rejects()) == [
        ("a.log", line_no, line, *error)
        for line_no, (line, error) in enumerate(MALFORMED_LINES.items(), 2)
    ]
    assert collect_sorted_rows(parsed_log.files()) == [
        ("a.log", len(MALFORMED_LINES) + 1, len(MALFORMED_LINES), 2)
    ]
    assert parsed_log.actions().count() == 1
