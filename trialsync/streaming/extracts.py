"""Streaming release of paginated extracts as their pages arrive."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.operators.parallel import run_in_parallel
from trialsync.operators.rows import latest
from trialsync.session import create_isolated_session
from trialsync.sources.pages import EXTRACT_KEY, FIRST_PAGE_PATH, parse_pages
from trialsync.sources.tables import read_table, stream_table
from trialsync.storage.files import empty_dataframe
from trialsync.storage.versioned import AppendLog, MergedTable, SnapshotTable
from trialsync.storage.workspace import resolve_output_folder, stage
from trialsync.streaming.runner import run_foreach_batch

# Page metadata kept in the state store. The response body is never stored in state.
_PAGE_COLUMNS = ["page_id", "page_path", "next_page", "good", "record_count"]
_EXTRACT_STATE_SCHEMA = """
    connector_id bigint, feed string, extract_id bigint, extract_state string,
    release_page_id bigint, released_records bigint, later_pages bigint, page_count bigint
"""
_EVENT_COLUMNS = ("first_page_id", "released_now", "alert")
_ALERT_COLUMNS = (*EXTRACT_KEY, "alert", "page_count")
_CHANGE_SCHEMA = """
    extract_state string, release_page_id bigint, released_records bigint, later_pages bigint,
    page_count bigint, first_page_id bigint, released_now boolean, alert string
"""
_PENDING_SCHEMA = """
    connector_id bigint, feed string, extract_id bigint, page_count bigint, fetched_ms bigint,
    stalled boolean
"""
_IS_OPEN = "extract_state = 'OPEN'"


@dataclass
class ExtractState:
    """State of an extract, based on the pages received so far."""

    extract_state: str = "OPEN"
    release_page_id: int | None = None
    released_records: int = 0
    later_pages: int = 0
    page_count: int = 0


def compute_extract_state(pages: Iterable[tuple]) -> ExtractState:
    """Compute an extract's state by replaying its pages in ``page_id`` order.

    A page with no next-page link must use '' for ``next_page``.
    """
    state = ExtractState()
    received_paths = {""}
    pending_paths = {FIRST_PAGE_PATH}
    failed = False
    total_records = 0
    for page_id, path, next_page, is_ok, record_count in sorted(pages):
        state.page_count += 1
        received_paths.add(path)
        pending_paths.discard(path)
        pending_paths |= {next_page} - received_paths
        failed = failed or not is_ok
        total_records = total_records + record_count
        if state.release_page_id is not None:
            state.later_pages += 1
        elif not (failed or pending_paths):
            state.release_page_id, state.released_records = page_id, total_records
    if not (failed or pending_paths):
        state.extract_state = "RELEASED"
    elif state.release_page_id is not None:
        state.extract_state = "WITHDRAWN"
    elif failed:
        state.extract_state = "FAILED"
    return state


def _compute_state_change(arrivals: list[tuple[int, tuple]], this_batch: int) -> dict:
    """Return an extract's state and the current batch's events, given its (batch, page) pairs."""
    pages = [page for _, page in arrivals]
    previous_arrivals = [
        (batch, page) for batch, page in arrivals if batch != this_batch
    ]
    state = compute_extract_state(pages)
    previous_state = compute_extract_state(page for _, page in previous_arrivals)
    # An out-of-order page can revoke a release, so check every earlier batch for a prior release.
    state_history = (
        compute_extract_state(
            page for batch, page in previous_arrivals if batch <= cutoff
        )
        for cutoff in sorted({batch for batch, _ in previous_arrivals}, reverse=True)
    )
    released_now = state.release_page_id is not None and all(
        past_state.release_page_id is None for past_state in state_history
    )
    should_alert = state.extract_state not in (
        "OPEN",
        "RELEASED",
        previous_state.extract_state,
    )
    alert = state.extract_state if should_alert else None
    return vars(state) | dict(zip(_EVENT_COLUMNS, (min(pages)[0], released_now, alert)))


def track_extracts(pages: DataFrame) -> DataFrame:
    """Transform a stream of pages into a stream of :class:`ExtractState` updates per extract.

    Page metadata is kept in a regular streaming aggregation. Most extracts have only a few pages,
    so a stateful Python function would spend far longer building DataFrames than computing state.

    The watermark never drops a page, since the grouping key has no event-time column. It makes
    Spark run an extra batch whenever the maximum ``fetched_at`` advances, which lets
    :class:`_StallMonitor` check timeouts against the new event time.
    """
    timestamped_pages = parse_pages(pages).withColumn(
        "clock", F.col("fetched_at").cast("timestamp")
    )
    # In a stream this is the checkpointed batch start time, so it is stable across batch retries.
    batch_timestamp_ms = F.unix_millis(F.current_timestamp())
    page_metadata = timestamped_pages.withWatermark("clock", "0 seconds").withColumns(
        {
            "next_page": F.coalesce("next_page", F.lit("")),
            "good": F.col("page_status") == "OK",
            # Clamp to the Unix epoch, as Spark does for watermarks.
            "fetched_ms": F.greatest(F.unix_millis("clock"), F.lit(0)),
            "batch": batch_timestamp_ms,
        }
    )
    extracts = page_metadata.groupBy(*EXTRACT_KEY).agg(
        F.collect_list(F.struct("batch", F.struct(*_PAGE_COLUMNS))).alias("arrivals"),
        F.max("fetched_ms").alias("fetched_ms"),
    )
    change = F.udf(_compute_state_change, _CHANGE_SCHEMA, useArrow=False)(
        "arrivals", batch_timestamp_ms
    )
    return extracts.withColumn("change", change).select(
        *EXTRACT_KEY, "change.*", "fetched_ms"
    )


class _StallMonitor:
    """Tracks event time and the open extracts not reported as stalled since their last page.

    Timeouts are measured against the maximum ``fetched_at`` of previous batches, so a backfill
    reports the same stalls as a live run.
    """

    def __init__(self, spark: SparkSession, path: str, timeout_seconds: float):
        if timeout_seconds <= 0:
            raise ValueError("timeout_seconds must be positive")
        self._spark = spark
        self._timeout_ms = max(int(timeout_seconds * 1000), 1)
        self._waiting = SnapshotTable(spark, f"{path}/waiting")
        self._clock = SnapshotTable(spark, f"{path}/clock")

    def advance(
        self, changes: DataFrame, max_fetched_ms: int, batch_id: int
    ) -> DataFrame:
        """Record a batch's changes and maximum event time, and return newly stalled extracts."""
        (clock_ms,) = self._before(self._clock, "ms bigint", batch_id).first() or (0,)
        next_clock_ms = F.lit(max(clock_ms, max_fetched_ms)).cast("bigint").alias("ms")
        self._clock.replace(
            self._spark.range(1, numPartitions=1).select(next_clock_ms), batch_id
        )

        # Wrap the join key in a struct so its fields are compared null-safely.
        join_key = F.struct(*EXTRACT_KEY).alias("key")
        previous_pending = self._before(
            self._waiting, _PENDING_SCHEMA, batch_id
        ).filter("NOT stalled")
        unchanged = previous_pending.select("*", join_key).join(
            changes.select(join_key), "key", "left_anti"
        )
        updated = changes.filter(_IS_OPEN).select(
            *EXTRACT_KEY, "page_count", "fetched_ms"
        )
        pending = updated.union(unchanged.select(*updated.columns))
        is_stalled = F.col("fetched_ms") < clock_ms - self._timeout_ms
        snapshot = self._waiting.replace(
            pending.withColumn("stalled", is_stalled), batch_id
        )
        return snapshot.filter("stalled").withColumn("alert", F.lit("STALLED"))

    def _before(self, table: SnapshotTable, schema: str, batch_id: int) -> DataFrame:
        """Read the last snapshot committed before ``batch_id``, so retries see the same data."""
        versions = table.committed(before=batch_id)
        if not versions:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(versions[max(versions)])


def _get_released_records(pages: DataFrame, releases: DataFrame) -> DataFrame:
    released = join_lookup(
        pages, releases.select(*EXTRACT_KEY, "release_page_id"), EXTRACT_KEY, "inner"
    )
    parsed = parse_pages(released.filter("page_id <= release_page_id"), "string")
    records = F.posexplode_outer(F.coalesce("data", "users")).alias("index", "record")
    return (
        parsed.select(*EXTRACT_KEY, "page_id", records)
        .dropna(subset="index")
        .select(
            *EXTRACT_KEY, "page_id", (F.col("index") + 1).alias("record_no"), "record"
        )
    )


def extract_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table holding the latest state of each extract."""
    get_latest_state = partial(latest, key=EXTRACT_KEY, order="page_count")
    return MergedTable(spark, f"{output}/extracts", get_latest_state)


def stream_extract_release(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    timeout_seconds: float = 3600.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Release each extract exactly once, when its last missing page arrives, and emit alerts.

    The batch that completes an extract appends its records, as JSON, to ``released_records``.
    Records are re-read from the source by page ID, so the state holds only a few values per page.
    State is never evicted, since a page may arrive arbitrarily late.

    ``alerts`` receives extracts that have FAILED, were WITHDRAWN by a later page, or have STALLED
    for ``timeout_seconds``. A stalled extract may still be released. Returns the ``extracts``
    table, whose contents do not depend on batch boundaries.
    """
    output = resolve_output_folder(spark, output)
    session = create_isolated_session(spark, {"spark.sql.session.timeZone": "UTC"})
    records = AppendLog(spark, f"{output}/released_records")
    alerts = AppendLog(spark, f"{output}/alerts")
    extracts = extract_table(spark, output)
    stall_monitor = _StallMonitor(spark, f"{output}/stall_watch", timeout_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        released_now = F.col("released_now")
        min_page_id = F.min(F.when(released_now, F.col("first_page_id"))).alias("first")
        max_page_id = F.max(F.when(released_now, F.col("release_page_id"))).alias(
            "last"
        )
        max_fetched_ms = F.zeroifnull(F.max("fetched_ms")).alias("newest")
        # Only open extracts can stall, so store the fetch time only for those.
        open_fetched_ms = F.when(F.expr(_IS_OPEN), F.col("fetched_ms"))
        changes = stage(
            batch.observe(metrics, min_page_id, max_page_id, max_fetched_ms).withColumn(
                "fetched_ms", open_fetched_ms
            )
        )
        stalled = stall_monitor.advance(changes, metrics.get["newest"], batch_id)
        pages = read_table(batch.sparkSession, source, "api_pages")
        pages = pages.filter(
            F.col("page_id").between(metrics.get["first"], metrics.get["last"])
        )
        writes = (
            (
                records.append,
                _get_released_records(pages, changes.filter(released_now)),
            ),
            (
                alerts.append,
                changes.select(*_ALERT_COLUMNS)
                .union(stalled.select(*_ALERT_COLUMNS))
                .dropna(),
            ),
            (extracts.merge, changes.drop(*_EVENT_COLUMNS, "fetched_ms")),
        )
        run_in_parallel(spark, (partial(write, df, batch_id) for write, df in writes))

    page_stream = stream_table(session, source, "api_pages", files_per_batch)
    run_foreach_batch(track_extracts(page_stream), output, process_batch, "update")
    return extracts.read(_EXTRACT_STATE_SCHEMA).drop("page_count")
