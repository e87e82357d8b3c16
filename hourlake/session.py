"""SparkSession helpers and tuning defaults. None of the defaults affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or spark-defaults.conf.
SUGGESTED_SETTINGS = {
    # About 500,000 log rows per partition, which one task can cast and write in a few minutes.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(app_name: str = "hourlake") -> SparkSession:
    """Get the active session or create one with the Spark UI disabled, then apply the defaults."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in SUGGESTED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the SparkContext and config of ``spark``, applying ``overrides``."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
