"""Send user imports concurrently, ensuring an older upload never overwrites a newer one."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.plans.creation.delivery import Delivery, schedule_imports
from trialsync.plans.creation.outbox import ENDPOINTS
from trialsync.plans.creation.sending import RateLimits
from trialsync.sources.remote import Client, HttpClient
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import stage


def send_in_order(
    rows: DataFrame,
    delivery: Delivery,
    connect: Callable[[], Client],
    rate_limits: RateLimits,
    batch_size: int = rules.IMPORT_BATCH_SIZE,
) -> DataFrame:
    """Run the :func:`user_import_send_order` pipeline on ``rows`` with the given client factory."""
    delivery.outbox.add_import_rows(rows, batch_size)
    schedule = stage(schedule_imports(delivery.outbox.imports()))
    batches = schedule.select(
        F.col("source_id").alias("upload_id"),
        "batch_no",
        F.size("row_ids").cast("bigint").alias("user_count"),
        F.col("item_no").alias("first_row_id"),
        F.zeroifnull(F.array_size("predecessors"))
        .cast("bigint")
        .alias("predecessor_count"),
        "wave",
        F.col("request").alias("payload"),
    )
    batches = write_table(batches, f"{delivery.output}/payloads")
    delivery.send_imports(connect, rate_limits, schedule)
    return batches.drop("payload")


def user_import_send_order(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    base_url: str,
    session_file: str,
    endpoints: Mapping[str, str] = ENDPOINTS,
    batch_size: int = rules.IMPORT_BATCH_SIZE,
    calls_per_second: float = RateLimits.calls_per_second,
    connections: int = RateLimits.connections,
    wave_seconds: float = RateLimits.wave_seconds,
) -> DataFrame:
    """Send imports without validation, in the fewest waves that keep each user's changes in order.

    A batch depends on the most recent earlier batch for each of its (user, study) pairs. If a
    predecessor gets no conclusive response, the batch is deferred to a later run while independent
    batches proceed. Overwrites ``payloads`` with the request bodies and their waves, and appends to
    ``calls``, where ``call_id`` gives the send order. Returns each batch's wave, which is
    independent of the responses and the number of connections.
    """
    return send_in_order(
        read_table(spark, source, "import_rows"),
        Delivery(spark, output, endpoints),
        partial(HttpClient, base_url, session_file),
        RateLimits(calls_per_second, connections, wave_seconds=wave_seconds),
        batch_size,
    )
