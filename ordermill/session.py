"""Helpers for creating and configuring Spark sessions and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results, so callers can use any existing session instead.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with `DEFAULT_SETTINGS`, overridden by `settings`."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ordermill").config(map=merged).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set in the session."""
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def with_session_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a clone of its session, with `defaults` applied to unset config keys.

    Unlike `default_settings`, this does not change the configuration of concurrent jobs.
    """
    spark = df.sparkSession
    settings = frozenset({**defaults, **spark.conf.getAll}.items())
    cloned_session = SparkSession(
        spark.sparkContext, _get_or_clone_session(spark._jsparkSession, settings)
    )
    for key, value in defaults.items():
        cloned_session.conf.set(key, spark.conf.get(key, value))
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


@lru_cache(maxsize=16)
def _get_or_clone_session(java_session, settings: frozenset):
    """Return a session clone, cached by `settings` as executors keep Python workers per session."""
    return java_session.cloneSession()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
