"""Fault tolerance tests: corpus jobs must return the same rows after repeated executor loss."""

from flowlens.llm import queries
from flowlens.session import map_concurrently
from tests.support import assert_same_rows, executor_losses, to_records

JOBS = [
    queries.jaccard_join,
    queries.token_shards,
    queries.warc_round_trip,
    queries.formatted_chats,
]


def test_jobs_that_shuffle_and_write_files_recover_from_executor_loss(
    spark, cramped_spark, small_dir
):
    with executor_losses(cramped_spark):
        recovered_results = map_concurrently(
            cramped_spark, lambda job: to_records(job(cramped_spark, small_dir)), JOBS
        )
    baseline_results = map_concurrently(
        spark, lambda job: to_records(job(spark, small_dir)), JOBS
    )
    for actual, expected in zip(recovered_results, baseline_results):
        assert_same_rows(actual, expected)
