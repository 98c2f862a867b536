"""Results must not change when tasks fail and shuffle output is lost."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import corpus_pipeline
from shoptrail.llm import queries
from tests.helpers.compare import collect_sorted_rows
from tests.llm.failures import (
    count_recoveries,
    dying_workers,
    build_session_with_retries,
    vanishing_shuffles,
)

JOBS = [
    queries.token_record_files,
    queries.archived_pages,
    queries.balanced_shards,
    corpus_pipeline.run,
]


def run_with_failures(data_dir, checkpoint_dir):
    with build_session_with_retries(
        checkpoint_dir
    ) as spark, dying_workers(), vanishing_shuffles(spark):
        return [
            collect_sorted_rows(job(spark, data_dir)) for job in JOBS
        ], count_recoveries(spark)


def test_jobs_recover_from_task_failures_and_shuffle_loss(spark, sample_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_with_failures, sample_dir, str(tmp_path))
        expected = [collect_sorted_rows(job(spark, sample_dir)) for job in JOBS]
        results, (failed_tasks, retried_stages) = future.result()
    assert failed_tasks > 10 and retried_stages > 10
    for job, result, baseline in zip(JOBS, results, expected):
        assert result == baseline != [], job.__name__
