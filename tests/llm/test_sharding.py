import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, lit, xxhash64

from shoptrail.llm import queries, sharding
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
)

RECORDS_DDL = "id long, key long, size long"


def assign(df, n_shards):
    return sharding.assign_shards(df, col("key"), ["id"], col("size"), n_shards)


def assign_by_text(docs, n_shards):
    return sharding.assign_shards(
        docs, xxhash64("text"), ["doc_id"], length("text"), n_shards
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def assert_balanced(rows, n_shards, tolerance):
    sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    assert sizes == pytest.approx(
        [sum(row.size for row in rows) / n_shards] * n_shards, rel=tolerance
    )


def test_skewed_keys_and_sizes_produce_balanced_key_ordered_shards(spark):
    rng = random.Random(5)
    keys = [
        rng.choice([77, rng.randrange(1_000), rng.randrange(10**15)])
        for _ in range(6_000)
    ]
    records = [
        (i, key, rng.randint(1, 99 if key > 500 else 9)) for i, key in enumerate(keys)
    ]
    rows = (
        assign(create_df(spark, records, RECORDS_DDL), 4)
        .orderBy("shard", "slot")
        .collect()
    )
    assert sorted(row[:3] for row in rows) == records
    assert [row.key for row in rows] == sorted(keys)
    assert_contiguous_slots(rows)
    assert_balanced(rows, 4, 0.02)
    assert collect_sorted_rows(
        assign(create_df(spark, records[::-1], RECORDS_DDL).repartition(3), 4)
    ) == sorted(rows)


def test_splits_only_oversized_key_groups(spark):
    records = [(i, 0 if i % 3 == 0 else i // 30, 10) for i in range(9_000)]
    rows = assign(create_df(spark, records, RECORDS_DDL), 8).collect()
    shards_by_key = defaultdict(set)
    for row in rows:
        shards_by_key[row.key].add(row.shard)
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [0]
    assert_balanced(rows, 8, 0.04)


def test_splits_ranges_until_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 2)
    position_sizes_df = spark.range(5_000).selectExpr(
        "struct(id AS key, 0L AS tie) AS position", "1L AS size", "1L AS n_records"
    )
    boundaries, ranges = sharding._find_ranges(position_sizes_df, target=50)
    assert [row.range for row in ranges] == list(range(len(boundaries) + 1))
    assert max(row.size for row in ranges) <= 101


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, tmp_path):
    docs = create_edge_case_documents(spark)
    sharded_df = assign_by_text(docs.withColumn("shard", lit("stale")), 16)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(EDGE_CASE_ROWS)
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_shards(spark):
    assert collect_sorted_rows(assign_by_text(documents(spark, []), 4)) == []


def test_balances_sample_documents_without_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    rows = sharded_df.collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    )
    assert_contiguous_slots(rows)
    assert_balanced(rows, 16, 0.15)
    sharded_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)
