"""Test data builders for actions, log lines and tables."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schema import NULL_SENTINELS, ACTION_SCHEMA, LOG_FIELDS, TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 4, 10)


def at(second):
    return START_TIME + timedelta(seconds=second)


def action(second=0, **fields):
    """Build a page view ``second`` seconds after ``START_TIME``, with ``fields`` as overrides."""
    event_time = at(second)
    return {
        "action_date": str(event_time.date()),
        "user_id": 1,
        "session_id": "s1",
        "page_id": 1,
        "action_time": str(event_time),
        **NULL_SENTINELS,
        "city_id": 1,
        "received_at": event_time,
        **fields,
    }


def click(second=0, category=1, product=1, **fields):
    return action(
        second, click_category_id=category, click_product_id=product, **fields
    )


def order(second=0, categories="1", products="1", **fields):
    return action(
        second, order_category_ids=categories, order_product_ids=products, **fields
    )


def pay(second=0, categories="1", products="1", **fields):
    return action(
        second, pay_category_ids=categories, pay_product_ids=products, **fields
    )


def assign_action_seq(actions):
    """Default each missing ``action_seq`` to the action's 1-based position in the list."""
    return [{"action_seq": seq, **row} for seq, row in enumerate(actions, 1)]


def format_log_line(row):
    return "\t".join(
        str(NULL_SENTINELS[name] if row[name] is None else row[name])
        for name in LOG_FIELDS
    )


def write_log(path, lines):
    """Write a log file from actions and raw lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    formatted_lines = [
        line if isinstance(line, str) else format_log_line(line) for line in lines
    ]
    path.write_text("".join(f"{line}\n" for line in formatted_lines), encoding="utf-8")
    return str(path)


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_actions_df(spark, actions):
    return spark.createDataFrame(
        _to_arrow_table(assign_action_seq(actions), ACTION_SCHEMA), ACTION_SCHEMA
    )


def write_tables(output_dir, **tables):
    """Write every shop table to ``output_dir`` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables["visit_actions"] = assign_action_seq(tables.get("visit_actions", []))
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
