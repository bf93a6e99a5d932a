"""Daily polling of the person feed, and detection of changes missed by the watermark.

A poll runs at the end of each day on which changes landed. Its watermark is the latest modification
time among changes that landed on earlier days. Watermarks never decrease, so a change is either
ingested on its landing day or never. All polls can therefore be computed at once, without looping
over the days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.times import strict_time
from trialsync.operators.increment import sync_increment
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.sync_state import Run, SyncState
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import materialize, resolve_output_folder


def _read_landed_changes(spark: SparkSession, source: str) -> DataFrame:
    changes = read_table(spark, source, "study_persons")
    return changes.withColumn("poll_date", F.col("landed_at").cast("date"))


def _build_daily_polls(
    changes: DataFrame, first_watermark: str, *aggregates: Column
) -> DataFrame:
    """Return each landing day with its starting ``watermark`` and ``newest`` modification time.

    One row per calendar day is small enough for the unpartitioned window and for broadcasting.
    """
    daily_stats = changes.groupBy("poll_date").agg(
        F.max("modified_date__v").alias("newest"), *aggregates
    )
    preceding_days = Window.orderBy("poll_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(F.max("newest").over(preceding_days), F.lit(first_watermark))
    return daily_stats.withColumn("watermark", watermark)


def _with_watermark(changes: DataFrame, polls: DataFrame) -> DataFrame:
    return changes.join(
        F.broadcast(polls.select("poll_date", "watermark")), "poll_date"
    )


def person_sync_daily_polls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_watermark: str = rules.FIRST_WATERMARK,
) -> DataFrame:
    """Backfill all changes that daily polls with a strict watermark would have ingested.

    Overwrites ``taken_changes``, then stores the final watermark in ``state`` so that a regular
    sync can resume from it. Returns one row per poll with its watermarks and counts.
    """
    output = resolve_output_folder(spark, output)
    changes = _read_landed_changes(spark, source)
    landed_count = F.count_distinct("change_id")
    polls = materialize(
        _build_daily_polls(
            changes, first_watermark, landed_count.alias("landed_changes")
        )
    )
    is_after_watermark = F.col("modified_date__v") > F.col("watermark")
    ingested = (
        _with_watermark(changes, polls)
        .filter(is_after_watermark)
        .drop("watermark")
        .distinct()
    )
    state = SyncState(spark, f"{output}/state", first_watermark)
    written, _ = sync_increment(
        state, lambda _run: write_table(ingested, f"{output}/taken_changes")
    )
    return polls.join(written.groupBy("poll_date").count(), "poll_date", "left").select(
        "poll_date",
        F.col("watermark").alias("watermark_before"),
        F.greatest("newest", "watermark").alias("watermark_after"),
        "landed_changes",
        F.zeroifnull("count").alias("taken_changes"),
    )


def person_sync_missed_changes(
    spark: SparkSession, source: str, *, first_watermark: str = rules.FIRST_WATERMARK
) -> DataFrame:
    """List the undated, tied and late-arriving changes that a strict watermark permanently skips.

    Changes flagged ``is_current`` have not been superseded and should be backfilled.
    """
    changes = _read_landed_changes(spark, source)
    modified_at = F.col("modified_date__v")
    watermark = F.col("watermark")
    reason = (
        F.when(modified_at.isNull(), "NO_DATE")
        .when(modified_at == watermark, "TIED")
        .when(modified_at < watermark, "LATE")
    )
    missed = (
        _with_watermark(changes, _build_daily_polls(changes, first_watermark))
        .select("change_id", "id", modified_at, watermark, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )
    latest_changes = changes.groupBy("id").agg(F.max("change_id").alias("change_id"))
    current_flags = latest_changes.select("change_id", F.lit(True).alias("is_current"))
    return missed.join(current_flags, "change_id", "left").fillna({"is_current": False})


def person_sync_lookback(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    lookback_days: int = 7,
    fallback: str = rules.FIRST_WATERMARK,
) -> DataFrame:
    """Poll daily with a lookback window to ingest tied and late-arriving changes without duplicates.

    Appends to ``taken_changes``, then advances the watermark in ``state``. Returns this run's
    changes; ``recovered`` flags those that a strict poll would have missed.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    output = resolve_output_folder(spark, output)
    state = SyncState(spark, f"{output}/state", fallback)
    log = AppendLog(spark, f"{output}/taken_changes")
    modified_at = F.col("modified_date__v")
    lookback = timedelta(days=lookback_days)
    changes = _read_landed_changes(spark, source).filter(
        strict_time(modified_at).isNotNull()
    )

    def poll(run: Run) -> DataFrame:
        # From here on, a concurrent commit of this run is a conflict rather than an attempt to retry.
        log.next_version()
        state.require_newest(run)
        # No poll in this run looks back past this date, so both scans can skip older rows.
        lookback_start = date.fromisoformat(run.watermark_before[:10]) - lookback
        in_scan_range = modified_at >= lookback_start.isoformat()
        recent = changes.filter(in_scan_range)
        candidates = (
            _with_watermark(recent, _build_daily_polls(recent, run.watermark_before))
            .filter(
                strict_time(modified_at)
                >= F.col("watermark").cast("timestamp_ntz") - lookback
            )
            .withColumn("recovered", modified_at <= F.col("watermark"))
            .drop("watermark")
            .distinct()
        )
        # Exclude output from an interrupted attempt at this run, since it is about to be overwritten.
        already_ingested = log.read(candidates.schema, before=run.run_no).filter(
            in_scan_range
        )
        return log.append(
            candidates.join(already_ingested, "change_id", "left_anti"), run.run_no
        )

    ingested, _ = sync_increment(state, poll)
    return ingested.select("change_id", "id", "poll_date", "recovered")
