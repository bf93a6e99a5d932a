"""Ingest folders of CSV files into the raw tables that downstream jobs read."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.sources.csv_files import (
    explode_file_records,
    parse_files,
    summarise_files,
)
from trialsync.sources.schemas import TABLE_SCHEMAS
from trialsync.storage.files import empty_dataframe, write_table
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import resolve_output_folder

# Subfolders of the landing folder, one per file kind.
FILE_KINDS = (
    "template",
    "study_list",
    "study_sites",
    "site_studies",
    "ctms_users",
    "cdms_users",
)

# File-level sort keys used when assigning record ids.
_FILE_COLUMNS = ("uploaded_at", "file_kind", "file_name")


def _read_files(spark: SparkSession, source: str, file_kind: str) -> DataFrame:
    if not Folder(spark, f"{source}/{file_kind}").exists():
        return empty_dataframe(spark, TABLE_SCHEMAS["csv_files"])
    file_name = F.substring_index("path", "/", -1)
    local_time = F.col("modificationTime").cast("timestamp_ntz")
    return (
        spark.read.format("binaryFile")
        .load(f"{source}/{file_kind}", pathGlobFilter="*.csv")
        .select(
            F.shiftrightunsigned(
                F.xxhash64(F.lit(file_kind), file_name, "content"), 1
            ).alias("file_id"),
            F.lit(file_kind).alias("file_kind"),
            file_name.alias("file_name"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
            F.convert_timezone(None, F.lit("UTC"), local_time).alias("uploaded_at"),
        )
    )


def csv_folder_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest a landing folder of CSV files into tables that other jobs can use as their source.

    The source has an optional subfolder for each file kind: ``template``, ``study_list``,
    ``study_sites``, ``site_studies``, ``ctms_users`` and ``cdms_users``. A file's id is stable as
    long as its name and content are unchanged. Returns each file with its ``defect``, if any.
    """
    output = resolve_output_folder(spark, output)
    files = reduce(
        DataFrame.union, (_read_files(spark, source, kind) for kind in FILE_KINDS)
    )
    parsed = parse_files(write_table(files, f"{output}/csv_files.parquet"))
    kind = F.col("file_kind")

    def write_raw_table(
        table: str, kinds: list[str], columns: dict[str, str], *leading_cols: Column
    ) -> None:
        records = explode_file_records(
            parsed.filter(kind.isin(kinds)), columns, *_FILE_COLUMNS
        )
        sorted_records = records.dropna(subset="record_no").orderBy(
            *_FILE_COLUMNS, "record_no"
        )
        write_table(
            sorted_records.select(*leading_cols, *columns), f"{output}/{table}.parquet"
        )

    record_id = F.monotonically_increasing_id()
    write_raw_table(
        "import_rows",
        ["template"],
        rules.TEMPLATE_COLUMNS,
        record_id.alias("row_id"),
        F.col("file_id").alias("upload_id"),
        F.col("uploaded_at"),
    )
    write_raw_table(
        "site_list_rows",
        ["study_sites", "site_studies"],
        {name: name for name in ("name__v", "sites__vr", "study__vr")},
        record_id.alias("line_id"),
        kind.alias("list_kind"),
    )
    write_raw_table(
        "user_accounts",
        ["ctms_users", "cdms_users"],
        {name: name for name in ("user_name__v", "user_email__v")},
        record_id.alias("account_id"),
        F.substring_index(kind, "_", 1).alias("source_system"),
    )
    return summarise_files(parsed).select(
        "file_id", "file_kind", "file_name", "defect", "record_count"
    )
