"""Jobs that process raw CSV files. An unreadable file never blocks the other files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.joins import join_lookup
from trialsync.operators.validation import (
    validate_rows,
    error_message,
    build_login_roster,
)
from trialsync.sources.csv_files import (
    missing_headers,
    explode_file_records,
    parse_files,
    parse_ranges,
    summarise_files,
)
from trialsync.sources.csv_ranges import read_ranges
from trialsync.sources.site_lists import parse_study_lines
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import resolve_output_folder, stage


def _parsed_templates(spark: SparkSession, source: str) -> DataFrame:
    return parse_files(
        read_table(spark, source, "csv_files").filter("file_kind = 'template'")
    )


def _template_records(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    records = explode_file_records(parsed, rules.TEMPLATE_COLUMNS, *keep_cols)
    row_no = (F.col("record_no") + 1).alias("row_no")
    return records.select("file_id", *keep_cols, row_no, *rules.TEMPLATE_COLUMNS)


def _quarantine_unreadable_files(parsed: DataFrame, output: str) -> None:
    file_defects = summarise_files(parsed).select(
        "file_id", "file_name", F.col("defect").alias("reason")
    )
    write_table(file_defects.dropna(subset="reason"), f"{output}/unreadable_files")


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that each incoming CSV file exists, parses, and has the expected columns and data."""
    file_kind = F.col("file_kind")
    files = read_table(spark, source, "csv_files").filter(
        file_kind.isin(*rules.REQUIRED_HEADERS)
    )

    def format_missing(headers: Mapping[str, Sequence[str]]) -> Column:
        missing_by_kind = (
            F.when(file_kind == kind, missing_headers(headers[kind]))
            for kind in headers
        )
        return F.array_join(F.coalesce(*missing_by_kind), ",")

    missing_required = format_missing(rules.REQUIRED_HEADERS)
    missing_optional = format_missing(rules.OPTIONAL_HEADERS)
    status = (
        F.when(F.col("defect") == "MISSING", "MISSING")
        .when(F.col("defect").isNotNull(), "UNREADABLE")
        .when(missing_required != "", "MISSING_COLUMNS")
        .when(F.col("record_count") == 0, "EMPTY")
        .otherwise("OK")
    )
    return summarise_files(parse_files(files)).select(
        "file_id",
        "file_kind",
        status.alias("verdict"),
        missing_required.alias("missing_required"),
        missing_optional.alias("missing_optional"),
        "record_count",
        ((status == "OK") & (missing_optional == "")).alias("passes_strict"),
    )


def csv_template_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load template files with varying schemas into one table of strings, with row numbers.

    Overwrites ``template_rows``, which has all 29 columns, and ``unreadable_files``. Returns the
    columns that identify the user and the requested access.
    """
    records = _ingest(
        _parsed_templates(spark, source), resolve_output_folder(spark, output)
    )
    result_cols = (
        "user_name",
        "last_name",
        "company",
        "federated_id",
        "study",
        "site_access",
    )
    return records.select("file_id", "row_no", *result_cols)


def template_folder_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load template files of any size like ``csv_template_ingest``, but from a folder.

    Large files are split into byte ranges and read in parallel, even if fields contain line breaks.
    Overwrites ``unreadable_files`` and ``template_rows``, and returns the latter.
    """
    parsed = parse_ranges(read_ranges(spark, source))
    return _ingest(parsed, resolve_output_folder(spark, output), "file_name")


def _ingest(parsed: DataFrame, output: str, *keep_cols: str) -> DataFrame:
    _quarantine_unreadable_files(parsed, output)
    records = _template_records(parsed, *keep_cols).dropna(subset="row_no")
    return write_table(records, f"{output}/template_rows")


def template_file_validate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse and validate raw template files, releasing a file only if all its records are valid.

    Overwrites ``unreadable_files``, ``reports`` and ``passed_records``, and returns the reports.
    Each report collects one file's errors into a single value, so it has the same size limit as
    the file's content, which is also a single value.
    """
    output = resolve_output_folder(spark, output)
    rejection_reason = F.when(F.col("defect").isNotNull(), "UNREADABLE").when(
        F.size(missing_headers(rules.REQUIRED_HEADERS["template"])) > 0,
        "NO_USER_COLUMN",
    )
    parsed = _parsed_templates(spark, source).withColumn("refusal", rejection_reason)
    _quarantine_unreadable_files(parsed, output)

    is_accepted = F.col("refusal").isNull()
    records = stage(
        _template_records(parsed.filter(is_accepted)).dropna(subset="row_no")
    )
    validated = validate_rows(
        records,
        ["file_id", "row_no"],
        parse_study_lines(read_table(spark, source, "site_list_rows")),
        build_login_roster(read_table(spark, source, "user_accounts")),
    )
    sorted_errors = F.sort_array(
        F.collect_list(F.struct("row_no", error_message().alias("message")))
    )
    invalid_rows = validated.filter("code != 'OK'")
    errors = invalid_rows.groupBy("file_id").agg(
        sorted_errors["message"].alias("errors")
    )
    status = F.when(F.col("errors").isNull(), "PASSED").otherwise("REJECTED")
    reports = (
        summarise_files(parsed)
        .join(errors, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("refusal", status).alias("verdict"),
            F.when(is_accepted, F.col("record_count"))
            .otherwise(0)
            .alias("record_count"),
            F.zeroifnull(F.array_size("errors")).cast("bigint").alias("error_count"),
            F.concat_ws("\n", "errors").alias("error_report"),
        )
    )
    reports = write_table(reports, f"{output}/reports")

    passed_files = reports.filter("verdict = 'PASSED'").select("file_id")
    write_table(
        join_lookup(records, passed_files, ["file_id"], "left_semi"),
        f"{output}/passed_records",
    )
    return reports
