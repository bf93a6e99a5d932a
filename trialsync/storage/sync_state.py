"""Watermark and run history of an incremental sync."""

import json
import logging
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.times import utc_now
from trialsync.storage.files import empty_dataframe
from trialsync.storage.folder import Folder
from trialsync.storage.versioned import CommitConflict

_LOG = logging.getLogger(__name__)

_RUN_SCHEMA = """
    run_no int, attempt int, started_at timestamp_ntz, watermark_before string,
    watermark_after string, status string, rows_saved bigint, finished_at timestamp_ntz,
    detail string
"""


@dataclass(frozen=True)
class Run:
    """One attempt at a sync run. Attempts share a ``run_no`` until one of them succeeds."""

    run_no: int
    attempt: int
    started_at: str
    watermark_before: str
    watermark_after: str
    status: str = "STARTED"
    rows_saved: int = 0
    finished_at: str | None = None
    detail: str | None = None


class SyncState:
    """The sync state of one feed, stored as an append-only set of small JSON files."""

    def __init__(
        self, spark: SparkSession, path: str, fallback: str = rules.FIRST_WATERMARK
    ):
        self.spark = spark
        self.fallback = fallback
        self._watermarks = Folder(spark, f"{path}/watermarks")
        self._runs = Folder(spark, f"{path}/runs")

    def watermark(self) -> str:
        """Return the stored watermark, or the fallback (a full reload) if missing or unreadable."""
        try:
            for latest_file in self._watermarks.find("[0-9]*.json")[-1:]:
                watermark = json.loads(self._watermarks.read(latest_file))["watermark"]
                if watermark and isinstance(watermark, str):
                    return watermark
        except (ValueError, LookupError, TypeError, Py4JJavaError) as error:
            _LOG.warning(
                "Watermark unreadable, starting from %s: %s", self.fallback, error
            )
        return self.fallback

    def next_run_no(self) -> int:
        """Return the number following the last run that committed a watermark or found no data."""
        completed = self._watermarks.find("[0-9]*.json") + self._runs.find(
            "*-EMPTY.json"
        )
        return max((int(name[:8]) for name in completed), default=0) + 1

    def begin(self) -> Run:
        """Record the start of the next run, or of a retry of an unfinished one."""
        run_no = self.next_run_no()
        attempt = len(self._runs.find(f"{run_no:08d}-*-STARTED.json")) + 1
        watermark = self.watermark()
        return self._record(Run(run_no, attempt, _utc_now_iso(), watermark, watermark))

    def require_newest(self, run: Run) -> None:
        """Raise CommitConflict if a later attempt has started or the run's watermark is committed.

        A superseded attempt has read stale source data. Its export would overwrite rows that are
        already behind the watermark, and no later run would resend them.
        """
        next_attempt_file = f"{run.run_no:08d}-{run.attempt + 1:03d}-STARTED.json"
        if self._runs.find(next_attempt_file) or self._watermarks.find(
            f"{run.run_no:08d}.json"
        ):
            raise CommitConflict(
                f"attempt {run.attempt} at run {run.run_no} was overtaken"
            )

    def store_watermark(self, run: Run, watermark: str) -> None:
        """Commit the watermark, which finalizes the run. The run's output must be written first."""
        document = {
            "run_no": run.run_no,
            "previous": run.watermark_before,
            "watermark": watermark,
        }
        self._watermarks.create(f"{run.run_no:08d}.json", json.dumps(document))

    def finish(self, run: Run, status: str, **outcome) -> Run:
        """Record an attempt's final status; ``outcome`` sets additional :class:`Run` fields."""
        return self._record(
            replace(run, status=status, finished_at=_utc_now_iso(), **outcome)
        )

    def watermark_moves(self) -> DataFrame:
        """Return the watermark history: each commit's ``run_no`` with the old and new values."""
        history_df = self._documents(
            self._watermarks, "run_no int, previous string, watermark string"
        )
        return history_df.toDF("run_no", "watermark_before", "watermark_after")

    def runs(self) -> DataFrame:
        """Return one row per attempt, marking those without a final status as 'UNFINISHED'."""
        records_df = self._documents(self._runs, _RUN_SCHEMA)
        latest_record = F.max_by(F.struct("*"), F.col("finished_at").isNotNull())
        attempts_df = (
            records_df.groupBy("run_no", "attempt")
            .agg(latest_record.alias("run"))
            .select("run.*")
        )
        return attempts_df.replace("STARTED", "UNFINISHED", "status")

    def _documents(self, folder: Folder, schema: str) -> DataFrame:
        if folder.exists():
            return self.spark.read.json(folder.path, schema)
        return empty_dataframe(self.spark, schema)

    def _record(self, run: Run) -> Run:
        name = f"{run.run_no:08d}-{run.attempt:03d}-{run.status}.json"
        self._runs.create(name, json.dumps(asdict(run)))
        return run


def _utc_now_iso() -> str:
    return utc_now().isoformat(timespec="milliseconds")
