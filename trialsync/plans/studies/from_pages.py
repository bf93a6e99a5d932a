"""Sync studies from landed API pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.literals import parse_nested_value
from trialsync.operators.paged_sync import sync_pages
from trialsync.operators.rows import latest, split_loads
from trialsync.plans.studies.sync import export_columns
from trialsync.sources.pages import get_complete_extract_records, stage_pages
from trialsync.sources.schemas import FLAT_STUDY_RECORD, STUDY_FIELDS, STUDY_RECORD
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_csv, write_table
from trialsync.storage.versioned import AppendLog, MergedTable
from trialsync.storage.workspace import resolve_output_folder

_ORGANIZATION_KEY = "organization__vr.name__v"


def read_study_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read the landed API pages of the study feed."""
    return read_table(spark, source, "api_pages").filter(
        F.col("feed") == "study_changes"
    )


def _identified_studies(pages: DataFrame) -> DataFrame:
    records = get_complete_extract_records(stage_pages(pages, STUDY_RECORD)).filter(
        F.col("id") != ""
    )
    return records.select("extract_id", "page_id", "record_no", *STUDY_FIELDS)


def extract_organizations(printed: bool) -> Column:
    """Extract a study record's organization names, parsing them from a string if ``printed`` is set."""
    organizations = F.col("organization_names")
    if printed:
        organizations = parse_nested_value(
            organizations, "data array<map<string, string>>"
        )
    named_organizations = F.filter(
        organizations["data"], lambda o: F.map_contains_key(o, _ORGANIZATION_KEY)
    )
    return F.transform(
        named_organizations, lambda organization: organization[_ORGANIZATION_KEY]
    )


def _sync_study_pages(
    pages: DataFrame,
    output: str | None,
    irt_partners: Sequence[str],
    printed_organizations: bool,
    keep_leading_pages: bool = False,
) -> DataFrame:
    output = resolve_output_folder(pages.sparkSession, output)
    studies = sync_pages(
        pages,
        FLAT_STUDY_RECORD if printed_organizations else STUDY_RECORD,
        export_columns(extract_organizations(printed_organizations), irt_partners),
        lambda rows: write_csv(rows.select(*STUDY_FIELDS), f"{output}/studies_csv"),
        output,
        keep_leading_pages,
    )
    result_columns = (
        "page_id",
        "record_no",
        "extract_id",
        "id",
        "name__v",
        "modified_date__v",
    )
    return studies.select(
        *result_columns, F.col("organization_names").alias("study_class"), "salvaged"
    )


def study_sync_from_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS,
    printed_organizations: bool = False,
) -> DataFrame:
    """Classify and export the study records of all complete extracts, including duplicates.

    Writes ``incomplete_extracts``, ``studies_csv`` and then each connector's ``watermarks``. With
    ``printed_organizations``, organizations may also arrive serialized as a Python literal.
    """
    pages = read_study_pages(spark, source)
    return _sync_study_pages(pages, output, irt_partners, printed_organizations).drop(
        "salvaged"
    )


def study_sync_with_salvage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS,
    printed_organizations: bool = False,
) -> DataFrame:
    """Sync like ``study_sync_from_pages``, but also export the leading pages of incomplete extracts.

    These ``salvaged`` studies are available before the next extract. They do not advance the
    watermark, so the next extract fetches them again along with the missing records.
    """
    pages = read_study_pages(spark, source)
    return _sync_study_pages(
        pages, output, irt_partners, printed_organizations, keep_leading_pages=True
    )


def study_sync_skip_processed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the first record of each study not already exported by an earlier run.

    Writes the studies to ``handed_on/run_no=N`` before appending their ids to ``ledger``, so a run
    that fails in between is retried with the same run number. Returns this run's studies, each
    with a count of its later records that were skipped.
    """
    output = resolve_output_folder(spark, output)
    records = _identified_studies(read_study_pages(spark, source))
    sort_key = F.struct("extract_id", "page_id", "record_no")
    first_records = (
        records.groupBy("id")
        .agg(
            F.min_by(F.struct(*records.drop("id").columns), sort_key).alias("record"),
            (F.count("*") - 1).alias("skipped_records"),
        )
        .select("id", "record.*", "skipped_records")
    )
    ledger = AppendLog(spark, f"{output}/ledger")
    run_no = ledger.next_version()
    unprocessed = first_records.join(
        ledger.read(first_records.select("id").schema), "id", "left_anti"
    )
    exported = write_table(unprocessed, f"{output}/handed_on/run_no={run_no}")
    ledger.append(exported.select("id"), run_no)
    return exported.select("id", "name__v", "extract_id", "skipped_records")


def study_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the current studies table, which merges complete extracts idempotently in any order.

    Keeps the entire most recently modified record per study, breaking ties by the last to land.
    """
    sort_key = F.struct("modified_date__v", "page_id", "record_no")
    return MergedTable(
        spark, f"{output}/current_studies", lambda rows: latest(rows, ["id"], sort_key)
    )


def study_pages_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert studies into ``current_studies``, never replacing a newer version with an older one.

    The landed extracts are merged in ``loads`` commits. Returns the table.
    """
    table = study_table(spark, resolve_output_folder(spark, output))
    for batch in split_loads(read_study_pages(spark, source), "extract_id", loads):
        studies = table.merge(_identified_studies(batch))
    return studies.select(
        "id",
        "name__v",
        "status__v",
        "protocol_title__clin",
        "modified_date__v",
        "page_id",
    )
