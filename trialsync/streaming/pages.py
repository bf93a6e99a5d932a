"""Streaming health metrics for incoming API pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.session import create_isolated_session
from trialsync.sources.pages import parse_pages
from trialsync.sources.tables import stream_table
from trialsync.storage.versioned import SnapshotTable
from trialsync.storage.workspace import resolve_output_folder
from trialsync.streaming.runner import run_complete_mode

# Spark opens one state store per shuffle partition, and this small aggregation needs only a few.
_STATE_STORE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def stream_page_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count received pages, failed pages, expired sessions and records per feed and day.

    The state is only one row per feed and calendar day, so it is never evicted and late pages still
    count toward their fetch date. Returns the ``page_health`` table, which each batch overwrites.
    """
    output = resolve_output_folder(spark, output)
    session = create_isolated_session(spark, _STATE_STORE_SETTINGS)
    status = F.col("page_status")
    health = (
        parse_pages(stream_table(session, source, "api_pages", files_per_batch))
        .groupBy("feed", F.col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(status != "OK").alias("failed_pages"),
            F.count_if(status == "SESSION_EXPIRED").alias("expired_pages"),
            F.sum("record_count").alias("record_count"),
        )
    )
    table = SnapshotTable(spark, f"{output}/page_health")
    run_complete_mode(health, output, table.replace)
    return table.read(health.schema)
