"""Run model fits concurrently, since a single fit leaves the cluster idle between passes over the data."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tonesieve.specs import DEFAULT_FEATURE_WIDTH, FOREST

MAX_CONCURRENT_FITS = 8

# A regression runs a few long tasks and waits on stragglers in every pass, so a second fit always has idle
# cores to use. Its cached data consists of large primitive arrays, which are cheap to read back from disk.
MIN_CONCURRENT_REGRESSIONS = 2

# Each running fit caches its own copy of the training data. Anything that exceeds memory spills to disk.
CACHED_BYTES_PER_CORE = 570_000_000

# Size of a typical comment's sparse vector, and a forest's per-row overhead excluding its hash buckets.
SPARSE_ROW_BYTES = 400
FOREST_ROW_BYTES = 160

Item = TypeVar("Item")
Result = TypeVar("Result")


def choose_fit_parallelism(
    spark: SparkSession,
    n_rows: int,
    family: str = FOREST,
    width: int = DEFAULT_FEATURE_WIDTH,
) -> int:
    """Return how many fits of ``n_rows`` rows each to run concurrently, based on their estimated cache size.

    A forest caches four bytes per hash bucket per row, while a regression caches only the non-zero buckets.
    """
    row_bytes = SPARSE_ROW_BYTES + (
        FOREST_ROW_BYTES + 4 * width if family == FOREST else 0
    )
    max_cached_fits = (
        CACHED_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(n_rows * row_bytes, 1)
    )
    return min(
        max(max_cached_fits, 1 if family == FOREST else MIN_CONCURRENT_REGRESSIONS),
        MAX_CONCURRENT_FITS,
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_FITS,
) -> list[Result]:
    """Apply ``func`` to each item, submitting Spark jobs from up to ``max_workers`` threads.

    The jobs inherit the caller's job group and scheduler pool. If an item fails, those that have not
    started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
