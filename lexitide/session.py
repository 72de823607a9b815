"""Spark session helpers, and the settings that operators use to size shuffles and broadcasts."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs take many checkpoints and need only the latest.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive as listener events, which a busy application drops once this queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let identical codegen stages share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("lexitide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def in_own_session(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator in a copy of its first argument's session, isolating its settings from other queries."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        isolated_session = spark.newSession()
        for key, value in (
            spark.conf.getAll.items() - isolated_session.conf.getAll.items()
        ):
            isolated_session.conf.set(key, value)
        return rebind_to_session(
            spark, operator(rebind_to_session(isolated_session, df), *args, **kwargs)
        )

    return wrapper


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame's logical plan to another session of the same application."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def release_freed_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the operating system.

    Planning many different queries keeps the JIT compiler busy, and glibc retains the compiler's scratch
    memory. That memory is off-heap but counts towards the container's limit. Equivalent to ``jcmd``'s
    ``System.trim_native_heap``; a no-op on JVMs without that command.
    """
    jvm = spark._jvm
    mbean_server = getattr(
        jvm, "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    mbean_name = getattr(jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    # Use reflection: Py4J resolves methods on the concrete class, but Java exports only the MBeanServer interface.
    interface = getattr(jvm, "java.lang.Class").forName("javax.management.MBeanServer")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    args = spark.sparkContext._gateway.new_array(getattr(jvm, "java.lang.Object"), 4)
    args[0], args[1] = mbean_name, "systemTrimNativeHeap"
    with suppress(Py4JJavaError, PySparkException):
        invoke_method.invoke(mbean_server, args)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative when disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
