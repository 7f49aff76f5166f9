"""Run independent Spark jobs concurrently, so that one can use the cluster while another waits."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def try_run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Future]:
    """Run all jobs to completion, even if some fail, and return the completed futures in submission order."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run all jobs to completion and return the results in submission order, or raise the first failure."""
    return [future.result() for future in try_run_concurrently(spark, *jobs)]
