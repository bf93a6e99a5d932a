"""Raw export of every feed, including all fields found in its records."""

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup, make_unique_name
from trialsync.operators.parallel import run_in_parallel
from trialsync.session import create_isolated_session
from trialsync.sources.pages import EXTRACT_KEY, incomplete_extracts, parse_pages
from trialsync.sources.record_fields import (
    VARIANT_RECORD,
    Field,
    infer_fields,
    json_encoded_fields,
    loose_record,
)
from trialsync.sources.tables import read_table
from trialsync.storage.drafts import Draft, resolve_published_path
from trialsync.storage.files import empty_dataframe, replace_table, write_csv_files
from trialsync.storage.workspace import resolve_output_folder, stage

_CELL_SCHEMA = """
    page_id bigint, record_no int, field_name string, feed string, field_type string,
    cell_text string, cell_json string
"""

# Leading columns of every snapshot. Each is renamed if it collides with a record field.
_LINEAGE_COLUMNS = ("page_id", "record_no", "json_cells")


def latest_snapshot_path(spark: SparkSession, output: str, feed: str) -> str:
    """Return the folder holding the ``table`` and ``csv`` of a feed's latest complete snapshot."""
    return resolve_published_path(spark, _snapshot_path(output, feed))


def _snapshot_path(output: str, feed: str) -> str:
    return f"{output}/feeds/feed-{quote(feed, safe='')}"


def _export_feed(
    records: DataFrame, feed: str, fields: Sequence[Field], output: str
) -> DataFrame:
    """Atomically replace a feed's table and CSV copy, and return one row per stored cell."""
    spark = records.sparkSession
    record = F.col("record")
    field_names = [field.name for field in fields]
    lineage_names = [make_unique_name(name, field_names) for name in _LINEAGE_COLUMNS]
    feed_filter = (F.col("feed_key") == F.xxhash64(F.lit(feed))) & (
        F.col("feed") == feed
    )
    values = [field.value(record) for field in fields]
    table_df = records.filter(feed_filter).select(
        "page_id", "record_no", json_encoded_fields(record, fields), *values
    )
    csv_df = (
        records.filter(feed_filter)
        .select("page_id", "record_no", *values)
        .toDF(*lineage_names[:2], *field_names)
    )
    table_df = table_df.toDF(*lineage_names, *field_names)
    path = _snapshot_path(output, feed)
    with Draft(spark, path) as draft:
        table_df.write.parquet(f"{draft.path}/table")
        write_csv_files(csv_df, f"{draft.path}/csv")
        draft.replace(path)
    return _unpivot_to_cells(
        spark.read.schema(table_df.schema).parquet(f"{path}/table"), feed, fields
    )


def _unpivot_to_cells(df: DataFrame, feed: str, fields: Sequence[Field]) -> DataFrame:
    def build_cell(index: int, field: Field) -> Column:
        text = F.col(f"field_{index}").cast("string")
        is_json = F.lit(field.field_type in ("number", "nested")) | F.array_contains(
            "json_cells", field.name
        )
        metadata_cols = map(F.lit, (field.name, feed, field.field_type))
        return F.struct(*metadata_cols, F.when(~is_json, text), F.when(is_json, text))

    if not fields:
        return empty_dataframe(df.sparkSession, _CELL_SCHEMA)
    renamed_df = df.toDF(
        *_LINEAGE_COLUMNS, *(f"field_{index}" for index in range(len(fields)))
    )
    cells = F.array(*(build_cell(index, field) for index, field in enumerate(fields)))
    return renamed_df.select("page_id", "record_no", F.inline(cells))


def feed_export_all_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each feed's complete extracts with a column for every key found in any record.

    The schema is inferred: each column gets the first of boolean, integer, number, nested (as JSON
    text) or string that fits all its values. Keys are case-sensitive, so reading a table with
    columns that differ only in case requires ``spark.sql.caseSensitive``. Overwrites
    ``incomplete_extracts`` and the snapshot of each non-empty feed under ``feeds``. If the job is
    interrupted, ``latest_snapshot_path`` resolves to either the old or the new snapshot. Returns
    one row per stored cell.
    """
    output = resolve_output_folder(spark, output)
    session = create_isolated_session(spark, {"spark.sql.caseSensitive": "true"})
    parsed = parse_pages(
        read_table(session, source, "api_pages"), VARIANT_RECORD
    ).select(
        *EXTRACT_KEY,
        "page_id",
        "page_path",
        "page_status",
        "next_page",
        F.transform(F.coalesce("data", "users"), loose_record).alias("records"),
        F.xxhash64("feed").alias("feed_key"),
    )
    pages = stage(parsed, partition_by=["feed_key"])
    incomplete = replace_table(
        incomplete_extracts(pages), f"{output}/incomplete_extracts"
    )
    records = (
        join_lookup(pages, incomplete.select(*EXTRACT_KEY), EXTRACT_KEY, "left_anti")
        .select(
            "feed",
            "feed_key",
            "page_id",
            F.posexplode("records").alias("index", "record"),
        )
        .withColumn("record_no", F.col("index") + 1)
        .dropna(subset="record")
    )
    schemas = infer_fields(records, "feed")
    export_jobs = (
        partial(_export_feed, records, feed, schemas[feed], output)
        for feed in sorted(schemas)
    )
    return reduce(
        DataFrame.union,
        run_in_parallel(session, export_jobs),
        empty_dataframe(session, _CELL_SCHEMA),
    )
