"""SparkSession creation and configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution is needed to split skewed join partitions across several tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("tallygate")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the catalog and SQL config of ``spark``, overridden by ``settings``.

    Its current namespace, temporary views and config are isolated from the parent session.
    """
    child = spark.newSession()
    initial_conf = child.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value and child.conf.isModifiable(key):
            child.conf.set(key, value)
    for key, value in settings.items():
        child.conf.set(key, value)
    return child


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
