"""A range-clustered table where the cost of a small upsert does not grow with the table size.

Rows are stored in size-bounded files that each cover one key range. An index with one row per file
lets reads and upserts prune to the files they need. Files are immutable: an upsert rewrites the
affected files (copy-on-write), splits any that exceed the limit, and commits by writing the next
index version. Files from an interrupted or conflicting upsert are never referenced by an index.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.running import GroupOrder, last_non_null, running_count
from trialsync.session import get_shuffle_partitions
from trialsync.storage.files import Schema, empty_dataframe
from trialsync.storage.versioned import SnapshotTable
from trialsync.storage.workspace import materialize, stage

DEFAULT_ROWS_PER_FILE = 500_000


class ClusteredTable:
    """A table with one row per ``key``, which must be a non-null integer or string column.

    The index stores each file's ``first_key``, ``last_key`` and ``row_count``, plus the aliased
    aggregates given in ``statistics``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        rows_per_file: int = DEFAULT_ROWS_PER_FILE,
        statistics: Sequence[Column] = (),
    ):
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1")
        self.spark = spark
        self._data, self._key = f"{path}/data", key
        self._rows_per_file = rows_per_file
        self._statistics = statistics
        self._indexes = SnapshotTable(spark, f"{path}/index")

    def next_version(self) -> int:
        """Return the next version to write, and pin later reads to the snapshot it builds on."""
        return self._indexes.next_version()

    def index(self, before: int | None = None) -> DataFrame | None:
        """Return the latest index committed ``before`` a version, or None if there is none."""
        committed = self._indexes.committed(before)
        return self.spark.read.parquet(committed[max(committed)]) if committed else None

    def read(
        self, schema: Schema, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or only the rows for ``keys``, pruning files by key range."""
        index_df = self.index(before)
        if index_df is None:
            return empty_dataframe(self.spark, schema)
        if keys is None:
            return self._rows_of(index_df, schema).drop("_file")
        key_files_df = self._homes(keys, index_df).filter("in_range")
        return (
            self._rows_of(key_files_df, schema)
            .drop("_file")
            .join(keys, self._key, "left_semi")
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have unique keys and is evaluated twice."""
        version = self.next_version() if version is None else version
        index_df = self.index(before=version)
        if index_df is None:
            entries_df = self._write_files(df.withColumn("_file", F.lit("")))
        else:
            key_files_df = stage(self._homes(df, index_df))
            retained_df = self._rows_of(key_files_df, df.schema).join(
                key_files_df, self._key, "left_anti"
            )
            upserts_df = df.join(
                key_files_df.select(self._key, F.col("file").alias("_file")), self._key
            )
            unchanged_files_df = index_df.join(
                key_files_df.select("file").distinct(), "file", "left_anti"
            )
            entries_df = unchanged_files_df.unionByName(
                self._write_files(stage(retained_df.unionByName(upserts_df)))
            )
        self._indexes.replace(entries_df, version)

    def _homes(self, keys: DataFrame, index_df: DataFrame) -> DataFrame:
        """Map each key to the last ``file`` starting at or before it, or else to the first file.

        Keys and file boundaries are sorted together to avoid a range join or a broadcast.
        """
        key = self._key
        file_info = F.struct("file", "last_key").alias("starting")
        markers_df = materialize(
            index_df.select(F.col("first_key").alias(key), file_info)
            .unionByName(
                keys.select(key, F.lit(True).alias("asked")), allowMissingColumns=True
            )
            .groupBy(key)
            .agg(F.max("starting").alias("starting"), F.max("asked").alias("asked"))
            .withColumn("all", F.lit(0))
        )
        order = GroupOrder.of(markers_df, ["all"], key)
        last_file = last_non_null(F.col("starting"))
        filled_df = order.scan(markers_df, left=last_file, right=last_file.backwards())
        return filled_df.filter("asked").select(
            key,
            F.coalesce("left.file", "right.file", F.lit("")).alias("file"),
            (F.col(key) <= F.col("left.last_key")).alias("in_range"),
        )

    def _rows_of(self, entries_df: DataFrame, schema: Schema) -> DataFrame:
        """Read the listed files, adding ``_file``. Only file names are collected to the driver."""
        file_names = entries_df.select("file").filter("file != ''").distinct().collect()
        if not file_names:
            return empty_dataframe(self.spark, schema).withColumn("_file", F.lit(""))
        paths = [f"{self._data}/{file_name}" for (file_name,) in file_names]
        df = self.spark.read.schema(schema).parquet(*paths)
        file_name = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+$", 1)
        return df.withColumn("_file", file_name)

    def _write_files(self, df: DataFrame) -> DataFrame:
        """Write each ``_file`` group as the fewest equal files that fit; return index entries."""
        counted_df = GroupOrder.of(df, ["_file"], self._key).scan(
            df, _before=running_count().exclusive(), _rest=running_count().backwards()
        )
        num_files = f"((_before + _rest - 1) div {self._rows_per_file:d} + 1)"
        part = F.expr(
            f"concat(md5(_file), '-', _before * {num_files} div (_before + _rest))"
        )
        parts_df = counted_df.select(*df.drop("_file").columns, part.alias("part"))
        write_id = uuid.uuid4().hex
        repartitioned_df = parts_df.repartition(
            get_shuffle_partitions(self.spark), "part"
        )
        writer = repartitioned_df.sortWithinPartitions("part", self._key).write
        writer.parquet(f"{self._data}/{write_id}", partitionBy="part")
        written_df = self.spark.read.schema(parts_df.schema).parquet(
            f"{self._data}/{write_id}"
        )
        return written_df.groupBy(
            F.concat(F.lit(f"{write_id}/part="), "part").alias("file")
        ).agg(
            F.min(self._key).alias("first_key"),
            F.max(self._key).alias("last_key"),
            F.count("*").alias("row_count"),
            *self._statistics,
        )
