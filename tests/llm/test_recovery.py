"""Test that operators return the same rows after losing the worker that holds their shuffle files."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from crawlweave.llm import queries

JOBS_BETWEEN_SHUFFLE_LOSSES = 3


def run_with_shuffle_loss(spark, action):
    """Run ``action`` while repeatedly simulating worker loss to invalidate all shuffle output."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    job_counts_at_loss = [scheduler.numTotalJobs()]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.005).not_done:
            if (job_count := scheduler.numTotalJobs()) >= job_counts_at_loss[
                -1
            ] + JOBS_BETWEEN_SHUFFLE_LOSSES:
                scheduler.workerRemoved("worker", host, "lost for the test")
                job_counts_at_loss.append(job_count)
    assert len(job_counts_at_loss) > 1
    return future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.toxicity_scores,
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.source_mixture,
        queries.page_texts,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, query):
    def collect_rows():
        return Counter(
            query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
        )

    assert run_with_shuffle_loss(spark, collect_rows) == collect_rows()
