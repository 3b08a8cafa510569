"""Helpers for running independent Spark jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillcast.sources.scratch import get_shared_folder

MAX_CONCURRENT_JOBS = 10

_CANCEL_INTERVAL_SECONDS = 0.1


def map_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool, so that one job's straggler tasks do not leave executors idle.

    The threads inherit the caller's job group, so cancelling the caller cancels them too. The first failure
    or an interrupt cancels all remaining jobs, which could otherwise keep fitting models for hours.
    """
    get_shared_folder(spark)
    job_tag = uuid.uuid4().hex

    def run_with_tag(item: Item) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return job(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            while running := [future for future in futures if not future.done()]:
                spark.sparkContext.cancelJobsWithTag(job_tag)
                wait(running, _CANCEL_INTERVAL_SECONDS)
    return [future.result() for future in futures]


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run the given jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda job: job(), jobs)
