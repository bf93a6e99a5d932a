"""Derive external site staff records from the person change feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.times import strict_date
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import latest
from trialsync.sources.tables import read_table


@dataclass(frozen=True)
class Directories:
    """Lookup tables referenced by an assignment's foreign keys."""

    pick_lists: DataFrame
    studies: DataFrame
    sites: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Directories":
        """Read the lookup tables from a source folder."""
        table_names = ("ref_names", "ctms_studies", "sites")
        return cls(*(read_table(spark, source, name) for name in table_names))


def import_fields(keep_country: bool = False) -> list[str]:
    """Return the change feed columns needed to build an import row."""
    return [
        "change_id",
        "id",
        "email__clin",
        "last_name__v",
        "first_name__v",
        "person_type__c",
        "team_role__v",
        "study__clin",
        "site__clin",
        "start_date__clin",
        "previous_study_state__c",
        "modified_date__v",
        *(["study_country__clin"] if keep_country else []),
    ]


def has_ended(as_of: str) -> Column:
    """Check whether an assignment is inactive or has a valid end date before ``as_of``."""
    is_expired = strict_date(F.col("end_date__clin")) < date.fromisoformat(as_of)
    return ((F.col("state__v") == rules.INACTIVE_STATE) | is_expired).eqNullSafe(True)


def current_assignments(changes: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` of each assignment's latest version, ignoring arrival order."""
    versions = changes.select("id", "change_id", *columns)
    return latest(versions, ["id"], "change_id").drop("change_id")


def filter_current_versions(selected: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate the selected changes and drop those superseded anywhere in the full feed.

    Unlike :func:`current_assignments`, this allows predicate pushdown and reads only two columns
    from the rest of the feed. A single aggregation removes both duplicates and superseded changes.
    """
    fields = F.struct(
        *(f"`{name}`" for name in selected.drop("id", "change_id").columns)
    )
    candidates = selected.select("id", "change_id", fields.alias("fields")).union(
        changes.select("id", "change_id", F.lit(None))
    )
    is_selected = F.col("fields").isNotNull()
    latest_versions = latest(candidates, ["id"], F.struct("change_id", is_selected))
    return latest_versions.filter(is_selected).select("id", "change_id", "fields.*")


def _resolve_reference(
    rows: DataFrame, field: str, lookup: DataFrame, prefix: str, how: str
) -> DataFrame:
    """Replace a foreign key with the referenced row's columns, using the API's dotted names."""
    values = (
        F.col(column).alias(f"{prefix}.{column}")
        for column in lookup.drop("id").columns
    )
    return join_lookup(
        rows, lookup.select(F.col("id").alias(field), *values), [field], how
    ).drop(field)


def select_site_staff(
    changes: DataFrame,
    directories: Directories,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
) -> DataFrame:
    """Select changes for external staff with a mapped role on a running study.

    Pick list references are resolved to names. The country is resolved only if its column exists.
    """
    pick_lists = directories.pick_lists.select("id", "name__v")
    name = F.col("name__v")
    external_types = pick_lists.filter(name != rules.INTERNAL_PERSON_TYPE)
    mapped_roles = pick_lists.filter(name.isin(*role_map))

    staff = changes.filter(
        F.col("previous_study_state__c") == rules.RUNNING_STUDY_STATE
    )
    staff = _resolve_reference(
        staff, "person_type__c", external_types, "person_type__cr", "inner"
    )
    staff = _resolve_reference(
        staff, "team_role__v", mapped_roles, "team_role__vr", "inner"
    )
    if "study_country__clin" in changes.columns:
        staff = _resolve_reference(
            staff, "study_country__clin", pick_lists, "study_country__clinr", "left"
        )
    return staff.drop("previous_study_state__c")


def with_study_and_site(staff: DataFrame, directories: Directories) -> DataFrame:
    """Resolve study and site references. Apply this last, as both tables grow with the data."""
    studies = directories.studies.select("id", "name__v", "status__v")
    sites = directories.sites.select("id", "name__v")
    staff = _resolve_reference(staff, "study__clin", studies, "study__clinr", "left")
    return _resolve_reference(staff, "site__clin", sites, "site__clinr", "left")
