"""The corpus, including its low-quality text, benchmark and password, is synthetic test data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

import corpus_pipeline
from shoptrail.llm.__main__ import main
from shoptrail.storage.scratch import materialize
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import documents, create_edge_case_documents, generate_text

BENCHMARK_TEXT = generate_text("item", 30)
ROWS = [
    *((100 + seed, generate_text(seed, 200)) for seed in range(30)),
    *(
        (200 + seed, generate_text(-seed, 200).replace(" ", " $$$ "))
        for seed in range(1, 9)
    ),
    (300, generate_text(0, 200)),
    (301, generate_text(1, 195)),
    (400, f"{generate_text('leak', 100)} {BENCHMARK_TEXT}"),
    (500, f"{generate_text('secret', 100)} password=made-up-word"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = create_df(
        spark, [(100 + seed, 1) for seed in range(20)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = create_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs = create_edge_case_documents(spark, *ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids[name] = [doc_id for (doc_id,) in collect_sorted_rows(dropped_df)]
    assert dropped_ids == {
        "quality_rules": [1, 2, 3, 4, 5, 7, *range(201, 209), None],
        "near_dedup": [8, 9, 300, 301],
        "benchmark_decontamination": [400],
        "secret_scans": [],
        "best_fit_packing": [],
    }
    redacted = input_df.filter("doc_id = 500").first()
    assert redacted.text.endswith(" password=[REDACTED]")
    assert redacted.n_chars == len(redacted.text)


def test_pipeline_handles_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == []


def test_packs_sample_corpus_into_nearly_full_sequences(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    aggregates = (
        count_distinct("doc_id"),
        count_distinct("sequence_id"),
        F.sum("length"),
    )
    n_docs, n_sequences, n_tokens = packed_df.agg(*aggregates).first()
    assert 600 < n_docs < 850
    assert 0.98 < n_tokens / (4096 * n_sequences) <= 1


def test_cli_writes_query_output(spark, data_dir):
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    main(["benchmark_leaks", data_dir, f"{data_dir}/out"])
    flagged_df = spark.read.parquet(f"{data_dir}/out").filter("contaminated")
    assert collect_sorted_rows(flagged_df.select("doc_id")) == [(400,)]
