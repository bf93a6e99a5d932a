"""Versioned tables that persist between runs as numbered Parquet folders.

A version is written as a draft and committed with a single rename, so an interrupted write leaves
the table unchanged. When two writers race for the same version, one wins. The other either takes a
later version, if its rows do not depend on the table, or fails with :class:`CommitConflict`.
A stream passes its batch id as the version; writing an already known version overwrites it, which
makes batch replays idempotent. Superseded versions are left to the storage retention policy.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import cache, partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.storage.drafts import Draft
from trialsync.storage.files import Schema, empty_dataframe
from trialsync.storage.folder import Folder

# A merged table is compacted once its pending loads reach this count or fraction of its size.
_MAX_PENDING_LOADS = 32
_MAX_PENDING_RATIO = 0.25

# A log compacts this many consecutive versions or segments into one file, up to the size limit.
_COMPACTION_FACTOR = 8
_MAX_COMPACTION_BYTES = 512 << 20

# A writer that keeps hitting commit conflicts fails after this many attempts.
_MAX_COMMIT_ATTEMPTS = 8


class CommitConflict(RuntimeError):
    """Raised when a concurrent writer has already committed the version being written."""


def _read(
    spark: SparkSession, locations: Sequence[str], schema: Schema | None
) -> DataFrame:
    if locations:
        return (spark.read.schema(schema) if schema else spark.read).parquet(*locations)
    if schema is None:
        raise FileNotFoundError("the table has no committed version")
    return empty_dataframe(spark, schema)


class _VersionStore:
    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        # Cached version listing. A writer only refreshes it after a commit conflict.
        self._known: set[int] | None = None

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Return the location of each committed version, in ascending order."""
        versions = sorted(self._numbers())
        return {n: self._location(n) for n in versions if before is None or n < before}

    def next_version(self) -> int:
        """Return the next version to write, and pin later reads to the snapshot it builds on."""
        self._known = self._numbers()
        return max(self._known, default=0) + 1

    def catch_up(self) -> int:
        """Like :meth:`next_version`, but refresh the listing first to see concurrent commits."""
        self._known = None
        return self.next_version()

    def _numbers(self) -> set[int]:
        return self._listed() if self._known is None else self._known

    def _listed(self) -> set[int]:
        return {
            int(marker.split("/")[0][1:])
            for marker in self.folder.find("v[0-9]*/_SUCCESS")
        }

    def _begin_write(self, version: int | None) -> int:
        next_version = self.next_version()
        return next_version if version is None else version

    def _write(
        self, rows: DataFrame, version: int, or_later: bool = False
    ) -> DataFrame:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if version in self._known:
            self._known.discard(version)
            writer.parquet(self._location(version), "overwrite", self._partition_by)
        else:
            with Draft(self.spark, self._location(version)) as draft:
                writer.parquet(draft.path, "append", self._partition_by)
                while not self._claim(draft, self._location(version)):
                    self._known = self._listed()
                    if not or_later:
                        raise CommitConflict(
                            f"another writer committed {self._location(version)}"
                        )
                    version = self.next_version()
        self._known.add(version)
        return _read(self.spark, [self._location(version)], rows.schema)

    def _claim(self, draft: Draft, location: str) -> bool:
        if draft.claim(location):
            return True
        # A folder without a _SUCCESS marker is an interrupted replay, not a concurrent commit.
        is_incomplete = not Folder(self.spark, location).find("_SUCCESS")
        if is_incomplete:
            draft.replace(location)
        return is_incomplete

    def _location(self, version: int) -> str:
        return f"{self.folder.path}/v{version:08d}"


class SnapshotTable(_VersionStore):
    """A table in which every version is a full snapshot."""

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the latest snapshot. Given a schema, a table with no versions reads as empty."""
        return _read(self.spark, list(self.committed().values())[-1:], schema)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write and return a new snapshot. To derive it from the current one, use :meth:`update`."""
        return self._write(rows, self._begin_write(version))

    def update(
        self, transform: Callable[[DataFrame], DataFrame], schema: Schema
    ) -> DataFrame:
        """Apply ``transform`` to the latest snapshot and commit it, retrying on conflict."""

        def try_commit(version: int) -> DataFrame:
            return self.replace(transform(self.read(schema)), version)

        return _write_with_retry(self.next_version, try_commit)


class AppendLog(_VersionStore):
    """An append-only table in which every version adds rows.

    Small versions are compacted into segments of 8, 64, 512 and so on, once a later version shows
    that they will not be replayed. The number of files to read then grows only logarithmically.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._packs = cache(
            lambda span: SnapshotTable(spark, f"{path}/_packs/of_{span}")
        )

    def read(
        self, schema: Schema | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all committed rows. Given a schema, a log with no versions reads as empty."""
        end = max(self._numbers(), default=0) + 1 if before is None else before
        return _read(self.spark, self.locations(0, end), schema)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append the rows atomically and return them as stored.

        Without a version, the next available one is used, which is safe with concurrent writers.
        """
        auto_version = version is None
        version = self._begin_write(version)
        previous_version = max(self.committed(before=version), default=version)
        for span in _compaction_spans(version):
            start = previous_version - previous_version % span
            paths = (
                self.locations(start, start + span) if start + span <= version else []
            )
            total_bytes = sum(Folder(self.spark, location).size() for location in paths)
            if len(paths) > 1 and total_bytes <= _MAX_COMPACTION_BYTES:
                compacted_df = _read(self.spark, paths, rows.schema).coalesce(1)
                with suppress(CommitConflict):
                    self._packs(span).replace(compacted_df, start)
        return self._write(rows, version, or_later=auto_version)

    def extend(
        self, find_missing: Callable[[DataFrame], DataFrame], schema: Schema
    ) -> DataFrame:
        """Append the rows ``find_missing`` returns for the current log, retrying on conflict."""

        def try_commit(version: int) -> DataFrame:
            return self.append(find_missing(self.read(schema)), version)

        return _write_with_retry(self.next_version, try_commit)

    def append_new(self, entries_df: DataFrame) -> DataFrame:
        """Append the entries that are not yet in the log, with their version as ``run_no``.

        Concurrent runs neither lose nor duplicate entries: the anti-join is redone on conflict.
        """
        entry = F.struct(*entries_df.columns).alias("entry")

        def try_commit(run_no: int) -> DataFrame:
            existing_df = self.read(entries_df.schema).select(entry)
            new_df = entries_df.select(entry).join(existing_df, "entry", "left_anti")
            return self.append(
                new_df.select("entry.*", F.lit(run_no).alias("run_no")), run_no
            )

        return _write_with_retry(self.next_version, try_commit)

    def locations(self, start: int, end: int) -> list[str]:
        """Return the fewest locations that cover exactly the versions in ``[start, end)``."""
        paths = {
            n: location for n, location in self.committed(end).items() if n >= start
        }
        for span in _compaction_spans(end - start):
            segments = self._packs(span).committed(before=end - span + 1)
            segments = {
                first: location
                for first, location in segments.items()
                if first >= start
            }
            paths = {
                n: segments.get(n - n % span, location) for n, location in paths.items()
            }
        return list(dict.fromkeys(paths.values()))


def _write_with_retry(
    next_version: Callable[[], int], write: Callable[[int], DataFrame]
) -> DataFrame:
    for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
        with suppress(CommitConflict):
            return write(next_version())
    return write(next_version())


def _compaction_spans(limit: int) -> Iterator[int]:
    return takewhile(
        lambda span: span <= limit, (_COMPACTION_FACTOR**level for level in count(1))
    )


class MergedTable:
    """A merge-on-read table with one row per key.

    ``combine`` reduces rows with the table's columns to one per key, and must be associative.
    Rewriting a large table for every small load would cause heavy write amplification. Instead,
    each load is reduced, stored as a delta and merged with the base snapshot at read time, until
    enough deltas accumulate to justify compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self._combine = lambda rows: combine(rows).select(*rows.columns)
        self._copies = SnapshotTable(spark, f"{path}/whole")
        self._loads = AppendLog(spark, f"{path}/loads")

    def merge(self, load_df: DataFrame, version: int | None = None) -> DataFrame:
        """Merge rows that have the table's columns, and return the updated table.

        Without a version, a conflicting merge is retried against the latest committed state.
        """
        if version is None:
            return _write_with_retry(self._next_version, partial(self.merge, load_df))
        paths = self._parts(before=version)
        if self._rewrite_is_due(paths):
            existing_df = _read(self.spark, paths, load_df.schema)
            self._copies.replace(
                self._combine(existing_df.unionByName(load_df)), version
            )
        else:
            self._loads.append(self._combine(load_df), version)
        return self.read(load_df.schema)

    def read(
        self,
        schema: Schema | None = None,
        before: int | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as it was ``before`` a version, optionally only for distinct ``keys``."""
        paths = self._parts(before)
        df = _read(self.spark, paths, schema)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return self._combine(df) if len(paths) > 1 else df

    def _next_version(self) -> int:
        return max(self._loads.catch_up(), self._copies.catch_up())

    def _parts(self, before: int | None) -> list[str]:
        """Return the locations of the latest snapshot and of the loads committed after it.

        Loads must be listed before snapshots. The load that triggered a compaction exists only in
        the resulting snapshot, so a reader that sees a later load must also see that snapshot.
        """
        end = max(self._loads.committed(before), default=0) + 1
        snapshots = self._copies.committed(before)
        if not snapshots:
            return []
        latest_version = max(snapshots)
        return [
            snapshots[latest_version],
            *self._loads.locations(latest_version + 1, end),
        ]

    def _rewrite_is_due(self, paths: list[str]) -> bool:
        if not paths or len(paths) > _MAX_PENDING_LOADS:
            return True
        snapshot_size, *pending_sizes = (
            Folder(self.spark, location).size() for location in paths
        )
        return sum(pending_sizes) >= snapshot_size * _MAX_PENDING_RATIO
