"""Reconstruct study sync runs from the log, and detect outages and watermark anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.times import seconds_between
from trialsync.operators.running import GroupOrder, last_non_null
from trialsync.sources.sync_log import parse_log_entries
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import resolve_output_folder

# Sync log messages, matched exactly or by prefix.
_STARTED = "Sync started."
_COMPLETED = "Sync completed."
_NOTHING_RETRIEVED = "Nothing retrieved."
_WATERMARK_STORED = "Watermark stored: "
_STORE_FAILURE = "State store"
_SAVED_PATTERN = r"\ASaved (\d+) studies to "
_FAULT_PATTERN = r"\A(?:API error|Network error|Session expired)"


def line_order(log: DataFrame) -> GroupOrder:
    """Return the ordering of log lines within each connector."""
    return GroupOrder.of(log, ["connector_id"], "line_id")


def sessionize_runs(log: DataFrame, order: GroupOrder) -> DataFrame:
    """Return one row per run, where a run spans from a start message to the connector's next one."""
    message = F.col("message")
    line_id = F.col("line_id")
    entries = order.scan(
        parse_log_entries(log),
        start_line_id=last_non_null(F.when(message == _STARTED, line_id)),
    )

    def get_last_value(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), line_id))

    saved_count = F.regexp_extract(message, _SAVED_PATTERN, 1).try_cast("bigint")
    stored_watermark = F.substr(message, F.lit(len(_WATERMARK_STORED) + 1))
    is_completed = F.bool_or(message == _COMPLETED)
    has_error = F.bool_or(message.rlike(_FAULT_PATTERN))
    status = (
        F.when(is_completed & has_error, "PARTIAL")
        .when(is_completed, "COMPLETED")
        .when(has_error, "FAILED")
        .when(F.bool_or(message == _NOTHING_RETRIEVED), "EMPTY")
        .otherwise("UNFINISHED")
    )
    started_at = F.min_by("logged_at", line_id)
    duration = seconds_between(started_at, F.max_by("logged_at", line_id))
    return (
        entries.dropna(subset="start_line_id")
        .groupBy("start_line_id", "connector_id")
        .agg(
            started_at.alias("started_at"),
            (duration * 1000).cast("bigint").alias("duration_ms"),
            F.zeroifnull(
                get_last_value(F.when(message.rlike(_SAVED_PATTERN), saved_count))
            ).alias("rows_saved"),
            get_last_value(
                F.when(message.startswith(_WATERMARK_STORED), stored_watermark)
            ).alias("watermark"),
            F.count_if(message.startswith(_STORE_FAILURE)).alias("store_failures"),
            status.alias("status"),
        )
    )


def _ordered_runs(spark: SparkSession, source: str) -> tuple[DataFrame, GroupOrder]:
    log = read_table(spark, source, "sync_log")
    order = line_order(log)
    return order.hold(sessionize_runs(log, order)), order.by("start_line_id")


def sync_run_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate the raw sync log to one row per run: duration, rows saved, watermark and status.

    Overwrites and returns the ``run_audit`` table.
    """
    log = read_table(spark, source, "sync_log")
    runs = sessionize_runs(log, line_order(log))
    return write_table(runs, f"{resolve_output_folder(spark, output)}/run_audit")


def state_store_outages(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive runs that could not reach the state store, and count the re-extracted rows.

    Failing runs are grouped into outages by the next healthy run that follows them.
    """
    runs, order = _ordered_runs(spark, source)
    has_store_failure = F.col("store_failures") > 0
    healthy_run = F.when(~has_store_failure, F.struct("start_line_id", "started_at"))
    return (
        order.scan(runs, recovery=last_non_null(healthy_run).backwards())
        .filter(has_store_failure)
        .groupBy("connector_id", "recovery")
        .agg(
            F.min("start_line_id").alias("first_line_id"),
            F.min_by("started_at", "start_line_id").alias("started_at"),
            F.count("*").alias("run_count"),
            F.sum("rows_saved").alias("rows_saved"),
        )
        .select(
            F.col("first_line_id").alias("start_line_id"),
            "connector_id",
            "started_at",
            "run_count",
            "rows_saved",
            F.col("recovery.started_at").alias("recovered_at"),
        )
    )


def watermark_anomalies(
    spark: SparkSession, source: str, *, first_watermark: str = rules.FIRST_WATERMARK
) -> DataFrame:
    """Find runs where the watermark regressed, or advanced after a partial extract.

    A regression reprocesses studies; advancing after a partial extract may skip some.
    """
    runs, order = _ordered_runs(spark, source)
    watermark = F.col("watermark")
    previous_watermark = F.coalesce("earlier", F.lit(first_watermark))
    finding = F.when(watermark < previous_watermark, "MOVED_BACK").when(
        (watermark > previous_watermark) & (F.col("status") == "PARTIAL"),
        "ADVANCED_ON_PARTIAL",
    )
    return (
        order.scan(
            runs.dropna(subset="watermark"),
            earlier=last_non_null(watermark).exclusive(),
        )
        .select(
            "start_line_id",
            "connector_id",
            "started_at",
            previous_watermark.alias("previous_watermark"),
            watermark,
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )
