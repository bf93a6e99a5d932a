"""Shared incremental sync logic: select changed rows, export them, then advance the watermark."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trialsync.storage.sync_state import Run, SyncState


def sync_increment(
    state: SyncState,
    select: Callable[[Run], DataFrame],
    export: Callable[[DataFrame, Run], None] | None = None,
) -> tuple[DataFrame, Run]:
    """Run one incremental sync and return the selected rows and the run record.

    ``select`` returns the rows changed since the run's ``watermark_before``, including their
    ``modified_date__v``. The result is evaluated more than once, so ``select`` should checkpoint
    expensive results, or write them itself instead of using ``export``. The watermark is advanced
    last, so an interrupted run is repeated without data loss. An empty increment skips the export
    and leaves the watermark unchanged. If runs overlap, the newer one proceeds and the older one
    fails before exporting.
    """

    def run_sync(run: Run) -> tuple[DataFrame, dict]:
        rows = select(run)
        metrics = rows.agg(*_run_metrics()).first().asDict()
        if export and metrics["rows"]:
            state.require_newest(run)
            export(rows, run)
        return rows, metrics

    return _execute_tracked_run(state, run_sync)


def sync_in_one_scan(
    state: SyncState,
    select: Callable[[Run], DataFrame],
    export: Callable[[DataFrame, Run, Callable[[], bool]], None],
) -> tuple[DataFrame, Run]:
    """Run a sync like :func:`sync_increment`, but collect the run metrics during the write.

    The source is read once, so concurrent changes to it cannot advance the watermark past a row
    that was not exported. ``export`` must write the rows in its first action, then call its third
    argument to check whether to publish. That callback returns False if no rows were written and
    raises if a newer run has superseded this one.
    """

    def run_sync(run: Run) -> tuple[DataFrame, dict]:
        rows, observation = select(run), Observation()

        def should_publish() -> bool:
            state.require_newest(run)
            return observation.get["rows"] > 0

        export(rows.observe(observation, *_run_metrics()), run, should_publish)
        return rows, observation.get

    return _execute_tracked_run(state, run_sync)


def _run_metrics() -> list[Column]:
    return [F.count("*").alias("rows"), F.max("modified_date__v").alias("newest")]


def _execute_tracked_run(
    state: SyncState, run_sync: Callable[[Run], tuple[DataFrame, dict]]
) -> tuple[DataFrame, Run]:
    run = state.begin()
    try:
        rows, metrics = run_sync(run)
        state.require_newest(run)
        if not metrics["rows"]:
            return rows, state.finish(run, "EMPTY")
        watermark = max(metrics["newest"], run.watermark_before)
        state.store_watermark(run, watermark)
    except Exception as error:
        state.finish(run, "FAILED", detail=f"{type(error).__name__}: {error}")
        raise
    return rows, state.finish(
        run, "COMPLETED", rows_saved=metrics["rows"], watermark_after=watermark
    )
