"""Validate uploaded user-import templates against each of the available site lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.operators.running import GroupOrder, running_count, running_sum
from trialsync.operators.validation import (
    validate_rows,
    error_message,
    with_release_status,
    build_login_roster,
)
from trialsync.sources import site_lists
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder

FINDING_COLUMNS = (
    "upload_id",
    "row_no",
    "user_name",
    "study",
    "code",
    "message",
    "released",
)


def file_order(rows: DataFrame) -> GroupOrder:
    """Return the ordering of import rows by ``row_id`` within each upload."""
    return GroupOrder.of(rows, ["upload_id"], "row_id")


def check_uploads(
    spark: SparkSession, source: str, study_sites: DataFrame | None = None, **options
) -> DataFrame:
    """Run :func:`validate_rows` on all import rows, using the legacy site list by default."""
    if study_sites is None:
        study_sites = site_lists.parse_study_lines(
            read_table(spark, source, "site_list_rows")
        )
    rows = read_table(spark, source, "import_rows")
    roster = build_login_roster(read_table(spark, source, "user_accounts"))
    return validate_rows(rows, ["upload_id", "row_id"], study_sites, roster, **options)


def failing_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``upload_id`` of each upload with at least one invalid row."""
    return (
        check_uploads(spark, source)
        .filter("code != 'OK'")
        .select("upload_id")
        .distinct()
    )


def validate_uploads(
    spark: SparkSession, source: str, study_sites: DataFrame | None = None, **options
) -> DataFrame:
    """Return each import row's first error, with its row number and its upload's release status."""
    validated = check_uploads(spark, source, study_sites, **options)
    return with_release_status(
        validated, file_order(read_table(spark, source, "import_rows"))
    )


def _independent_lists(spark: SparkSession, source: str) -> DataFrame:
    studies = site_lists.get_active_studies(read_table(spark, source, "cdms_studies"))
    sites = site_lists.get_active_cdms_sites(read_table(spark, source, "sites"))
    return studies.select("study", F.lit("").alias("site")).union(
        sites.select(F.lit(""), "site")
    )


def template_validate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    user_column: str = "user_name",
    release_valid_rows: bool = False,
) -> DataFrame:
    """Validate each import row's study, sites and user, and release only error-free uploads.

    Overwrites ``errors`` with the messages sorted by upload and row, and ``released_rows`` with the
    unchanged rows of error-free uploads. If ``release_valid_rows`` is set, valid rows from the
    other uploads are written too. Returns every row's first error, or 'OK'.
    """
    output = resolve_output_folder(spark, output)
    findings = materialize(validate_uploads(spark, source, user_column=user_column))
    errors = findings.filter(F.col("code") != "OK")
    report = errors.select("upload_id", "row_no", "code", "message").orderBy(
        "upload_id", "row_no"
    )
    write_table(report, f"{output}/errors")

    join_keys = ["row_id" if release_valid_rows else "upload_id"]
    rows = read_table(spark, source, "import_rows")
    released = join_lookup(
        rows, errors.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    write_table(released.select(*rows.columns), f"{output}/released_rows")
    return findings.select(*FINDING_COLUMNS)


def template_validate_last_name(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    user_column: str = "last_name",
) -> DataFrame:
    """Run ``template_validate`` for systems that use last names as logins."""
    findings = template_validate(spark, source, output, user_column=user_column)
    return findings.withColumnRenamed("user_name", "user_key")


def template_validate_inverted(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate against the inverted legacy export, in which each line lists a site's studies.

    Overwrites ``study_site_lookup`` with the resulting (study, site) pairs.
    """
    study_sites = site_lists.parse_site_lines(
        read_table(spark, source, "site_list_rows")
    )
    study_sites = write_table(
        study_sites, f"{resolve_output_folder(spark, output)}/study_site_lookup"
    )
    return validate_uploads(spark, source, study_sites).select(*FINDING_COLUMNS)


def template_validate_global(spark: SparkSession, source: str) -> DataFrame:
    """Validate against separate lists of active CDMS studies and sites; a study may be blank."""
    lookup = _independent_lists(spark, source)
    return validate_uploads(spark, source, lookup, sites_per_study=False).select(
        *FINDING_COLUMNS
    )


def template_validate_all_errors(spark: SparkSession, source: str) -> DataFrame:
    """Report all ``template_validate_global`` errors for each row, so they can be fixed together."""
    validated = check_uploads(
        spark, source, _independent_lists(spark, source), sites_per_study=False
    )
    order = file_order(read_table(spark, source, "import_rows"))
    numbered = order.scan(
        order.hold(validated.select("upload_id", "row_id", "errors")),
        record_no=running_count(),
        errors_before=running_sum(F.size("errors")).exclusive(),
    )
    return (
        numbered.select("*", F.posexplode("errors").alias("index", "error"))
        .select("*", "error.*", (F.col("record_no") + 1).alias("row_no"))
        .select(
            "upload_id",
            "row_no",
            "check_no",
            (F.col("errors_before") + F.col("index") + 1).alias("error_no"),
            "code",
            error_message().alias("message"),
        )
    )
