"""Export templates for import into CDMS, and merge the imports into its access table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import alias_to_cdms_headers
from trialsync.functions.text import parse_name_list, null_to_empty, tidy
from trialsync.operators.joins import join_lookup
from trialsync.operators.payloads import build_batch_payloads, assign_batch_numbers
from trialsync.operators.rows import split_loads
from trialsync.plans.templates.validate import failing_uploads, file_order
from trialsync.session import get_shuffle_partitions
from trialsync.sources.tables import read_table
from trialsync.storage.files import csv_line, write_lines
from trialsync.storage.task_files import write_named_files
from trialsync.storage.versioned import MergedTable
from trialsync.storage.workspace import materialize, resolve_output_folder


def user_import_csv_handoff(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each valid upload as a CSV file, skipping uploads with any validation error.

    Overwrites ``uploads_csv`` with one file per upload under ``upload_id=N``, regardless of size.
    Each file is written by a single task, so row numbering and writing share one shuffle and one
    sort, which may spill. Returns the written rows.
    """
    rows = read_table(spark, source, "import_rows").drop("uploaded_at")
    released = join_lookup(
        rows, failing_uploads(spark, source), ["upload_id"], "left_anti"
    )
    uploads = released.repartition(get_shuffle_partitions(spark), "upload_id")
    upload_window = Window.partitionBy("upload_id").orderBy("row_id")
    numbered = materialize(
        uploads.withColumn("row_no", F.count("*").over(upload_window) + 1)
    )
    lines = numbered.sortWithinPartitions("upload_id", "row_id").select(
        F.concat(F.lit("upload_id="), "upload_id", F.lit("/users.csv")).alias("name"),
        csv_line(F.struct(*alias_to_cdms_headers())).alias("line"),
    )
    path = f"{resolve_output_folder(spark, output)}/uploads_csv"
    write_named_files(lines, path, header=",".join(rules.TEMPLATE_HEADERS))
    return numbered.select("upload_id", "row_no", *rules.TEMPLATE_COLUMNS).fillna("")


def build_upload_payloads(
    rows: DataFrame, batch_size: int = rules.IMPORT_BATCH_SIZE
) -> DataFrame:
    """Split each upload into batches in file order, and build a request body per batch."""
    batched = assign_batch_numbers(rows, file_order(rows), batch_size)
    return build_batch_payloads(batched, "upload_id", "row_id")


def user_import_payloads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_size: int = rules.IMPORT_BATCH_SIZE,
) -> DataFrame:
    """Convert each upload to JSON bulk-import payloads of at most ``batch_size`` users.

    Rows are not validated. Overwrites ``payloads`` with one payload per line. Returns the batches.
    """
    batches = materialize(
        build_upload_payloads(read_table(spark, source, "import_rows"), batch_size)
    )
    write_lines(batches, "payload", f"{resolve_output_folder(spark, output)}/payloads")
    return batches


def _extract_grants(rows: DataFrame) -> DataFrame:
    return rows.select(
        tidy("user_name").alias("user_name"),
        tidy("study").alias("study"),
        parse_name_list("site_access").alias("sites"),
        parse_name_list("country_access").alias("countries"),
        null_to_empty("study_role").alias("study_role"),
        null_to_empty("study_access").alias("study_access"),
        F.col("row_id").alias("last_row_id"),
    ).filter((F.col("user_name") != "") & (F.col("study") != ""))


def _aggregate_grants(grants: DataFrame) -> DataFrame:
    # Explode first so the aggregation buffer never exceeds the result, even with many grants per user.
    exploded = grants.withColumn(
        "name", F.explode_outer(F.arrays_zip("sites", "countries"))
    )
    access = exploded.groupBy("user_name", "study").agg(
        F.sort_array(F.collect_set("name.sites")).alias("sites"),
        F.sort_array(F.collect_set("name.countries")).alias("countries"),
        F.max(F.struct("last_row_id", "study_role", "study_access")).alias("last"),
    )
    return access.select("*", "last.*")


def access_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the access table, keyed by user and study.

    Merges union the sites and countries, and take role and study access from the highest row id.
    """
    return MergedTable(spark, f"{output}/user_access", _aggregate_grants)


def user_access_append_merge(
    spark: SparkSession, source: str, output: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert the imports into ``user_access``. As in CDMS, an import never removes a site.

    The rows are merged in ``loads`` commits. Returns the table, one row per user and study.
    """
    table = access_table(spark, resolve_output_folder(spark, output))
    for batch in split_loads(read_table(spark, source, "import_rows"), "row_id", loads):
        access = table.merge(_extract_grants(batch))
    return access.select(
        "user_name",
        "study",
        F.array_join("sites", ",").alias("site_access"),
        F.array_join("countries", ",").alias("country_access"),
        "study_role",
        "study_access",
        "last_row_id",
    )
