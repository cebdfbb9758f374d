"""Spark session configuration and helpers."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen would produce for a table with many targets.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_JOB_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
    "spark.job.tags",
    "spark.scheduler.pool",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for colshield jobs. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("colshield").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run Spark actions concurrently, one thread per item, in the caller's job group so cancellation propagates."""
    sc = spark.sparkContext
    job_properties = {name: sc.getLocalProperty(name) for name in _JOB_PROPERTIES}

    def run_with_job_properties(item: T) -> R:
        for name, value in job_properties.items():
            sc.setLocalProperty(name, value)
        return action(item)

    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return list(pool.map(run_with_job_properties, items))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
