"""SparkSession configuration, expression caching and concurrent execution of actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # A single load generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds JARs to its session, and isolation makes the compiler query the driver on every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column operation makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillroll") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Set the master and resources through `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def cached_expressions(build: Callable) -> Callable:
    """Cache the column expressions that a function builds for the lifetime of the SparkContext.

    Building a large expression takes hundreds of JVM calls, which a stream would otherwise repeat every micro-batch.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently and return their results. If any fail, raise the first error after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
