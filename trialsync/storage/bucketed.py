"""Large lookup tables bucketed by join key, so that batches can join without shuffling them."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trialsync.session import get_shuffle_partitions
from trialsync.storage.drafts import Draft, resolve_published_path
from trialsync.storage.folder import Folder

_LAYOUT_FILE = "_layout.json"


class StoredLookup:
    """A lookup table with one row per key, stored together with its bucketing metadata.

    Spark only recognizes bucketing through a catalog. The table is registered in the session
    catalog just long enough to open it, so any session can use it without a metastore.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self._path = path
        self._key = list(key)

    def refresh(
        self, build: Callable[[], DataFrame], fingerprint: str
    ) -> "StoredLookup":
        """Rebuild the table with ``build``, unless the stored one has the same ``fingerprint``.

        ``build`` must open its own source. A DataFrame opened before the fingerprint was computed
        may miss a file that the fingerprint covers, making a stale lookup appear up to date.
        """
        if self._layout().get("stamp") != fingerprint:
            df = build()
            num_buckets = get_shuffle_partitions(self.spark)
            with Draft(
                self.spark, self._path
            ) as draft, self._catalog_name() as table_name:
                writer = df.repartition(num_buckets, *self._key).write.bucketBy(
                    num_buckets, *self._key
                )
                writer.sortBy(*self._key).saveAsTable(
                    table_name, "parquet", path=draft.uri()
                )
                layout = {
                    "stamp": fingerprint,
                    "buckets": num_buckets,
                    "columns": df.schema.toDDL(),
                }
                draft.create(_LAYOUT_FILE, json.dumps(layout))
                draft.replace(self._path)
        return self

    def read(self) -> DataFrame:
        """Read the table, bucketed by its key."""
        layout, key = self._layout(), ", ".join(self._key)
        if not layout:
            raise FileNotFoundError(f"no lookup is stored at {self._path}")
        location = self._folder().uri().replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {layout['buckets']:d} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in the batch, giving a lookup no larger than the batch.

        Only the batch's distinct keys are shuffled, so hot keys do not cause skew.
        """
        return self.read().join(
            batch_df.select(*self._key).distinct(), self._key, "left_semi"
        )

    def _folder(self) -> Folder:
        return Folder(self.spark, resolve_published_path(self.spark, self._path))

    def _layout(self) -> dict:
        folder = self._folder()
        return json.loads(folder.read(_LAYOUT_FILE)) if folder.exists() else {}

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        # The table is external, so dropping it does not delete its files.
        table_name = f"trialsync_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
