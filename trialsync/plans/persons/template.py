"""Person sync: export changed site staff to the CDMS user-import template."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import (
    build_import_columns,
    build_template_columns,
    alias_to_cdms_headers,
)
from trialsync.functions.text import normalise_lowercase, empty_to_null, tidy
from trialsync.operators.increment import sync_increment
from trialsync.operators.paged_sync import sync_pages
from trialsync.operators.persons import (
    Directories,
    import_fields,
    filter_current_versions,
    select_site_staff,
    with_study_and_site,
)
from trialsync.sources.schemas import PERSON_FIELDS, PERSON_RECORD
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_csv
from trialsync.storage.sync_state import Run, SyncState
from trialsync.storage.workspace import materialize, resolve_output_folder


def changed_staff(
    spark: SparkSession,
    source: str,
    watermark: str,
    role_map: Mapping[str, str],
    fields: Sequence[str],
) -> DataFrame:
    """Return ``fields`` and resolved references for current site staff changed after the watermark."""
    changes = read_table(spark, source, "study_persons")
    new_changes = changes.filter(F.col("modified_date__v") > watermark).select(*fields)
    directories = Directories.read(spark, source)
    staff = filter_current_versions(
        select_site_staff(new_changes, directories, role_map), changes
    )
    return with_study_and_site(staff, directories)


def changed_import_lines(
    spark: SparkSession,
    source: str,
    watermark: str,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    keep_country: bool = False,
) -> DataFrame:
    """Return ``id``, ``modified_date__v`` and import columns for staff changed after the watermark."""
    staff = changed_staff(
        spark, source, watermark, role_map, import_fields(keep_country)
    )
    return staff.select(
        "id", "modified_date__v", *build_import_columns(role_map, keep_country)
    )


def _write_template(
    import_rows: DataFrame, constants: Mapping[str, str], output: str
) -> None:
    template = import_rows.select(*build_template_columns(constants)).select(
        *alias_to_cdms_headers()
    )
    write_csv(template, f"{output}/template_csv")


def person_extract(
    spark: SparkSession,
    source: str,
    *,
    modified_after: str = rules.FIRST_WATERMARK,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
) -> DataFrame:
    """List the site staff that the sync would select, with all CTMS fields and resolved names.

    Includes fields the template omits: person type, team role, country, study status and end date.
    """
    staff = changed_staff(spark, source, modified_after, role_map, ["*"])
    fields = (
        F.col(f"`{name}`").alias(name.replace(".", "_")) for name in PERSON_FIELDS
    )
    return staff.select("id", *fields)


def person_import_template(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fallback: str = rules.FIRST_WATERMARK,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
    keep_country: bool = False,
) -> DataFrame:
    """Build the import template from external site staff that changed since the last run.

    Overwrites ``template_csv``, then advances the watermark in ``state``. Returns the template
    rows, each with its assignment's ``id``.
    """
    output = resolve_output_folder(spark, output)

    def extract(run: Run) -> DataFrame:
        watermark = run.watermark_before
        return materialize(
            changed_import_lines(spark, source, watermark, role_map, keep_country)
        )

    def export(import_rows: DataFrame, _run: Run) -> None:
        _write_template(import_rows, constants, output)

    import_rows, _ = sync_increment(
        SyncState(spark, f"{output}/state", fallback), extract, export
    )
    return import_rows.select("id", *build_template_columns(constants))


def person_template_from_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
    keep_country: bool = False,
) -> DataFrame:
    """Build the import template from the unfiltered person records of all complete extracts.

    Writes ``incomplete_extracts``, ``template_csv`` and then each connector's ``watermarks``.
    Returns the person-specific columns, keyed by page and record number.
    """
    output = resolve_output_folder(spark, output)
    import_rows = sync_pages(
        read_table(spark, source, "api_pages").filter(
            F.col("feed") == "person_changes"
        ),
        PERSON_RECORD,
        [F.col("modified_date__v"), *build_import_columns(role_map, keep_country)],
        lambda rows: _write_template(rows, constants, output),
        output,
    )
    return import_rows.select(
        "page_id",
        "record_no",
        "user_name",
        "last_name",
        "first_name",
        "activation_date",
        "study",
        "site_access",
        "study_role",
    )


def person_site_access_rollup(
    spark: SparkSession, source: str, *, modified_after: str = rules.FIRST_WATERMARK
) -> DataFrame:
    """Aggregate the person template to one row per user and study, with comma-separated sites.

    The role is null when the input rows have conflicting roles. ``unsafe_site_name`` flags site
    names containing a comma, which the import would treat as a delimiter.
    """
    import_rows = changed_import_lines(spark, source, modified_after).select(
        normalise_lowercase("user_name").alias("user_name"),
        tidy("study").alias("study"),
        empty_to_null(tidy("site_access")).alias("site"),
        "study_role",
    )
    return (
        import_rows.filter((F.col("user_name") != "") & (F.col("study") != ""))
        .groupBy("user_name", "study")
        .agg(
            F.count("*").alias("assignment_count"),
            F.sort_array(F.collect_set("site")).alias("sites"),
            F.collect_set("study_role").alias("roles"),
        )
        .select(
            "user_name",
            "study",
            "assignment_count",
            F.size("sites").cast("bigint").alias("site_count"),
            F.array_join("sites", ",").alias("site_access"),
            F.when(F.size("roles") == 1, F.get("roles", 0)).alias("study_role"),
            F.exists("sites", lambda site: site.contains(",")).alias(
                "unsafe_site_name"
            ),
        )
    )
