"""Tests for the access review and study audit trail rules, using synthetic data."""

from tests.awkward import make_page
from tests.support import collect_sorted_tuples, read_parquet_output
from trialsync.plans.persons.access_review import review_access
from trialsync.plans.studies.audit import study_change_audit
from trialsync.rules import COORDINATOR, INVESTIGATOR

IMPORT_LINE_SCHEMA = (
    "user_name string, study string, site_access string, study_role string"
)


def test_access_review_unions_sites_and_uses_latest_role_and_status(spark, as_if_large):
    imported_rows = [
        (1, " Ann\xa0", "S", "a, b,,", COORDINATOR, "Disabled"),
        (2, "ann", " S", "c", INVESTIGATOR, "disabled"),
        (3, "bob", "S", "a", INVESTIGATOR, "Enabled"),
        (4, "bob", "S", None, INVESTIGATOR, "Disabled"),
        (5, "ann", "s", " , ", None, None),
        (6, " ", "S", "a", None, None),
    ]
    entitlements = [
        ("ANN", "S", "a", COORDINATOR),
        ("ann", "S", "a", INVESTIGATOR),
        ("ann", "S", "b", COORDINATOR),
        ("bob", "S", "a", INVESTIGATOR),
        ("cyd", "", "a", INVESTIGATOR),
    ]
    imported_df = spark.createDataFrame(
        imported_rows * 20, f"row_id long, {IMPORT_LINE_SCHEMA}, study_access string"
    )
    assert collect_sorted_tuples(
        review_access(
            imported_df, spark.createDataFrame(entitlements * 2, IMPORT_LINE_SCHEMA)
        )
    ) == [
        ("ann", "S", "a", INVESTIGATOR, INVESTIGATOR, "OK"),
        ("ann", "S", "b", INVESTIGATOR, COORDINATOR, "ROLE_DIFFERS"),
        ("ann", "S", "c", INVESTIGATOR, None, "NOT_DUE"),
        ("ann", "s", "", "", None, "NOT_DUE"),
        ("bob", "S", "a", None, INVESTIGATOR, "NOT_GRANTED"),
    ]


def test_audit_compares_versions_exactly_in_modified_date_order(spark, source, output):
    vendor = {"data": [{"organization__vr.name__v": "Teshmarind"}]}
    latest_fields = {
        "name__v": "a ",
        "connect_to_vault_cdms__v": False,
        "organization_names": vendor,
    }
    versions = [
        {"modified_date__v": "2025 x", **latest_fields},
        {"modified_date__v": "2025", "name__v": "a", "undeclared": 1},
        {"modified_date__v": "", "name__v": ""},
        {"modified_date__v": "2025 x", **latest_fields},
        {"name__v": None},
    ]
    records = [
        {"id": study_id, **version} for study_id in ("S", "") for version in versions
    ]
    unreachable_page = make_page(
        2, 2, link="/lost", data=[{"id": "S", "name__v": "unseen"}]
    )
    source.add("api_pages", [make_page(-1, 1, data=records), unreachable_page])
    audit_df = study_change_audit(spark, source.path, output)
    columns = (
        "record_no",
        "field_name",
        "previous_modified_date",
        "old_value",
        "new_value",
    )
    assert collect_sorted_tuples(audit_df, *columns) == [
        (1, "connect_to_vault_cdms__v", "2025", None, "false"),
        (1, "name__v", "2025", "a", "a "),
        (1, "study_class", "2025", "", "IRT study"),
        (2, "name__v", "", "", "a"),
        (3, "name__v", None, None, ""),
    ]
    assert len(read_parquet_output(f"{output}/study_changes")) == 5


def test_audit_trail_has_no_gaps_when_study_spans_partitions(
    spark, source, as_if_large
):
    versions = [
        [{"id": "S", "name__v": str(12 * n + k)} for k in range(12)] for n in range(20)
    ]
    source.add(
        "api_pages", [make_page(n - 3, n, data=data) for n, data in enumerate(versions)]
    )
    audit_rows = study_change_audit(spark, source.path).collect()
    changes = sorted((int(row.old_value), int(row.new_value)) for row in audit_rows)
    assert changes == [(n, n + 1) for n in range(239)]
