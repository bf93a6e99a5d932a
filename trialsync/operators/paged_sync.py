"""Shared logic for syncs that read landed pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.operators.page_walk import resolve_page_chains
from trialsync.sources.pages import (
    EXTRACT_KEY,
    get_complete_extract_records,
    incomplete_extracts,
    explode_page_records,
    stage_pages,
)
from trialsync.storage.files import write_table
from trialsync.storage.versioned import SnapshotTable
from trialsync.storage.workspace import materialize

_WATERMARK_SCHEMA = "connector_id bigint, feed string, watermark string"


def sync_pages(
    pages: DataFrame,
    record_type: str,
    columns: list[Column],
    export: Callable[[DataFrame], None],
    output: str,
    keep_leading_pages: bool = False,
) -> DataFrame:
    """Export the records of complete extracts, then advance each connector's watermark.

    ``columns`` is the record projection and must include ``modified_date__v``. Incomplete extracts
    are written to ``incomplete_extracts``. With ``keep_leading_pages``, their usable pages are also
    exported and flagged as ``salvaged``. Salvaged records never advance a watermark, as that would
    skip the missing records.
    """
    pages = stage_pages(pages, record_type)
    incomplete = write_table(
        incomplete_extracts(pages), f"{output}/incomplete_extracts"
    )
    records = get_complete_extract_records(pages, incomplete).withColumn(
        "salvaged", F.lit(False)
    )
    if keep_leading_pages:
        candidates = join_lookup(
            pages, incomplete.select(*EXTRACT_KEY), EXTRACT_KEY, "left_semi"
        )
        usable = pages.join(
            resolve_page_chains(candidates).filter("usable"), "page_id", "left_semi"
        )
        salvaged = explode_page_records(usable, *EXTRACT_KEY, "page_id")
        records = records.unionByName(salvaged.withColumn("salvaged", F.lit(True)))
    records = materialize(
        records.select(*EXTRACT_KEY, "page_id", "record_no", "salvaged", *columns)
    )
    if not records.isEmpty():
        export(records)
        complete_records = records.filter("NOT salvaged")
        advance_watermarks(complete_records, "modified_date__v", f"{output}/watermarks")
    return records


def read_watermarks(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``watermark`` for each connector and feed that has one."""
    return SnapshotTable(spark, path).read(_WATERMARK_SCHEMA)


def advance_watermarks(rows: DataFrame, column: str, path: str) -> None:
    """Advance the watermark of each connector and feed to the maximum of ``column``, if greater."""
    feed_key = ("connector_id", "feed")

    def merge_watermarks(stored: DataFrame) -> DataFrame:
        watermarks = stored.union(rows.select(*feed_key, column).dropna())
        return watermarks.groupBy(*feed_key).agg(F.max("watermark").alias("watermark"))

    SnapshotTable(rows.sparkSession, path).update(merge_watermarks, _WATERMARK_SCHEMA)
