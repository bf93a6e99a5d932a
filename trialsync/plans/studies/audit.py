"""Audit trail of field-level changes between consecutive study versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.sort_keys import integer_sort_key, string_sort_key
from trialsync.functions.studies import study_class
from trialsync.operators.running import GroupOrder, last_non_null
from trialsync.plans.studies.from_pages import extract_organizations, read_study_pages
from trialsync.sources.pages import get_complete_extract_records, stage_pages
from trialsync.sources.schemas import STUDY_FIELDS, TEXT_STUDY_RECORD
from trialsync.storage.files import replace_table
from trialsync.storage.workspace import resolve_output_folder, stage

_COMPARED_FIELDS = [
    n for n in STUDY_FIELDS if n not in ("id", "modified_date__v", "organization_names")
]


def field_changes(
    versions: DataFrame, key: str, order: str, fields: list[str]
) -> DataFrame:
    """Return one row per field that differs from the previous version, using null-safe comparison.

    Adds ``field_name``, ``old_value``, ``new_value`` and the ``previous`` version as a struct. The
    fields must be strings. Skewed keys are split into ranges that are compared in separate tasks.
    """
    previous = last_non_null(F.struct(*versions.drop(key, order).columns)).exclusive()
    version_pairs = GroupOrder.of(versions, [key], order).scan(
        versions, previous=previous
    )
    stack_args = ", ".join(f"'{name}', previous.{name}, {name}" for name in fields)
    return (
        version_pairs.dropna(subset="previous")
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def study_change_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List renames, class changes and all other edits between each study's consecutive versions.

    Versions are the records of complete extracts from all connectors, sorted by modification time
    and then by landing order. Overwrites and returns the ``study_changes`` table.
    """
    records = get_complete_extract_records(
        stage_pages(read_study_pages(spark, source), TEXT_STUDY_RECORD)
    )
    sort_key = F.concat(
        string_sort_key("modified_date__v"),
        integer_sort_key("page_id"),
        integer_sort_key("record_no"),
    )
    versions = records.filter(F.col("id") != "").select(
        "id",
        sort_key.alias("version"),
        "page_id",
        "record_no",
        "modified_date__v",
        study_class(extract_organizations(printed=False)).alias("study_class"),
        *_COMPARED_FIELDS,
    )
    audit_trail = field_changes(
        stage(versions), "id", "version", ["study_class", *_COMPARED_FIELDS]
    ).select(
        "page_id",
        "record_no",
        "field_name",
        "id",
        "modified_date__v",
        F.col("previous.modified_date__v").alias("previous_modified_date"),
        "old_value",
        "new_value",
    )
    return replace_table(
        audit_trail, f"{resolve_output_folder(spark, output)}/study_changes"
    )
