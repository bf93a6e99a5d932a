"""First stage of study creation: build creation requests from study-list files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import tidy
from trialsync.sources.csv_files import (
    missing_headers,
    explode_file_records,
    parse_files,
)
from trialsync.sources.tables import read_table
from trialsync.storage.files import empty_dataframe, write_lines, write_table
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import materialize, resolve_output_folder

# Request column -> header of the study list.
_COLUMNS = {
    "study_master_name": "name__v",
    "external_id": "external_id__v",
    "global_id": "global_id__sys",
}

_BODY_SCHEMA = "study_master_name string, organization_name string, external_id string"


def parse_study_lists(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse all study lists into records; a skipped file yields one row with its ``problem``.

    With ``strict``, the optional headers are also required.
    """
    required_headers = rules.REQUIRED_HEADERS["study_list"]
    missing_columns = missing_headers(
        required_headers + (rules.OPTIONAL_HEADERS["study_list"] if strict else ())
    )
    error_message = F.concat(
        F.lit("MISSING_COLUMNS: "), F.array_join(missing_columns, ",")
    )
    parsed = (
        parse_files(files.filter(F.col("file_kind") == "study_list"))
        .withColumn(
            "problem",
            F.coalesce("defect", F.when(F.size(missing_columns) > 0, error_message)),
        )
        .withColumn("records", F.when(F.col("problem").isNull(), F.col("records")))
    )
    return explode_file_records(parsed, _COLUMNS, "file_name", "problem")


def classify_requests(
    records: DataFrame, organization: str = rules.SPONSOR
) -> DataFrame:
    """Classify each record as REQUEST, or as REJECT if its name or global id is missing."""
    is_rejected = (tidy("study_master_name") == "") | (tidy("global_id") == "")
    return records.dropna(subset="record_no").select(
        "file_id",
        F.col("record_no").alias("row_no"),
        tidy("study_master_name").alias("study_master_name"),
        tidy("external_id").alias("external_id"),
        F.when(~is_rejected, organization).alias("organization_name"),
        F.when(is_rejected, "REJECT").otherwise("REQUEST").alias("decision"),
        F.when(is_rejected, rules.MISSING_IDENTIFIER).alias("reason"),
    )


def read_requests(
    spark: SparkSession, source: str, organization: str = rules.SPONSOR
) -> DataFrame:
    """Read the study lists in a source folder and classify their records as requests or rejects."""
    return classify_requests(
        parse_study_lists(read_table(spark, source, "csv_files")), organization
    )


def request_body() -> Column:
    """Build the JSON body of a CDMS study creation request."""
    request = F.struct("study_master_name", "organization_name", "external_id")
    return F.to_json(request).alias("body")


def read_request_bodies(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read the JSON Lines request bodies that upstream jobs wrote to ``folders``."""
    if not folders:
        return empty_dataframe(spark, _BODY_SCHEMA)
    return spark.read.json(
        list(folders), _BODY_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )


def log_failures(rows: DataFrame, output: str) -> None:
    """Append the rows with a ``reason`` to ``failure_log``, tagged with the current run number.

    A record is logged once per reason, so reruns are idempotent and both stages of study creation
    can share one log.
    """
    log_columns = ["file_id", "row_no", "study_master_name", "external_id", "reason"]
    failures = rows.dropna(subset="reason").select(*log_columns)
    AppendLog(rows.sparkSession, f"{output}/failure_log").append_new(failures)


def study_create_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    organization: str = rules.SPONSOR,
    strict: bool = False,
) -> DataFrame:
    """Split the records of the pending study lists into creation requests and rejects.

    Overwrites ``skipped_files`` and ``requests`` (one JSON body per line), and appends the rejects
    to ``failure_log``. With ``strict``, a list must also have a status column.
    """
    output = resolve_output_folder(spark, output)
    records = materialize(
        parse_study_lists(read_table(spark, source, "csv_files"), strict)
    )
    skipped_files = records.select("file_id", "file_name", "problem").dropna(
        subset="problem"
    )
    write_table(skipped_files, f"{output}/skipped_files")
    decisions = classify_requests(records, organization)
    requests = decisions.filter(F.col("decision") == "REQUEST")
    write_lines(requests.select(request_body()), "body", f"{output}/requests")
    log_failures(decisions, output)
    return decisions
