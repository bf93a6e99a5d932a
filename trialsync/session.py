"""Spark session creation and library tuning settings."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.trialsync.groupRowsPerTask"
DEFAULT_GROUP_ROWS = 100_000
CSV_RANGE_SETTING = "spark.trialsync.csvRangeBytes"
DEFAULT_CSV_RANGE = 1 << 20


def create_spark_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the same config plus ``settings``, without affecting the original."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        # Spark rejects application-level settings, which cannot be changed per session anyway.
        if inherited_conf.get(name) != value:
            with suppress(AnalysisException):
                session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_group_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task. Operators split larger groups."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_csv_range_bytes(spark: SparkSession) -> int:
    """Return the approximate CSV range size in bytes. Larger files are split across tasks."""
    return max(int(spark.conf.get(CSV_RANGE_SETTING, str(DEFAULT_CSV_RANGE))), 1)
