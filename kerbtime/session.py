"""SparkSession configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults the jobs rely on, applied to every session unless the caller overrides them.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid one listing task per directory when discovering a year of daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Let AQE coalesce the partitions of a cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, making whole-stage codegen several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_CONFIG = {
    **TUNING_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 4


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's config; spark-submit sets master and resources."""
    builder = SparkSession.builder.appName("kerbtime")
    return builder.config(map={**SESSION_CONFIG, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def configure_session(spark: SparkSession) -> None:
    """Apply defaults to an existing session and force UTC, as source timestamps are naive UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    partition_config = {
        # Spark's default of 200 would leave most of a large cluster idle.
        "spark.sql.shuffle.partitions": max(200, 4 * cores),
        # Each load covers only part of the records table, so use smaller input splits than usual.
        "spark.sql.files.minPartitionNum": 2 * cores,
    }
    for name, value in {**TUNING_CONFIG, **partition_config}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
