"""Reports on current assignments: stale access, referential integrity and coverage gaps."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import is_active
from trialsync.functions.template import study_role
from trialsync.functions.text import normalise_lowercase, empty_to_null, null_to_empty
from trialsync.functions.times import strict_date
from trialsync.operators.intervals import find_coverage_gaps
from trialsync.operators.joins import join_lookup
from trialsync.operators.persons import Directories, current_assignments, has_ended
from trialsync.sources.tables import read_table


def _read_current_assignments(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    return current_assignments(read_table(spark, source, "study_persons"), *columns)


def _read_team_roles(spark: SparkSession, source: str) -> DataFrame:
    pick_lists = read_table(spark, source, "ref_names")
    return pick_lists.select(
        F.col("id").alias("team_role__v"), F.col("name__v").alias("team_role")
    )


def access_revocation_candidates(
    spark: SparkSession, source: str, *, as_of: str = "2026-01-01"
) -> DataFrame:
    """List CDMS users whose assignments to a study have all ended; the sync never revokes access.

    An assignment has ended if it is inactive, or has a valid end date before ``as_of``.
    """
    current = _read_current_assignments(
        spark, source, "email__clin", "study__clin", "state__v", "end_date__clin"
    )
    assignments = current.select(
        normalise_lowercase("email__clin").alias("user_name"),
        "study__clin",
        has_ended(as_of).alias("ended"),
        strict_date(F.col("end_date__clin")).alias("end_date"),
    ).filter((F.col("user_name") != "") & F.col("study__clin").isNotNull())
    candidates = (
        assignments.groupBy("user_name", "study__clin")
        .agg(
            F.count("*").alias("assignment_count"),
            F.count_if("ended").alias("ended_count"),
            F.max("end_date").alias("last_end_date"),
        )
        .filter(F.col("ended_count") == F.col("assignment_count"))
        .drop("ended_count")
    )
    accounts = read_table(spark, source, "user_accounts").filter(
        F.col("source_system") == "cdms"
    )
    logins = accounts.select(
        normalise_lowercase("user_name__v").alias("user_name")
    ).distinct()
    return join_lookup(candidates, logins, ["user_name"], "left_semi")


def person_reference_check(spark: SparkSession, source: str) -> DataFrame:
    """Find missing or invalid foreign keys in current assignments, which can leave template fields blank.

    Returns one row per assignment and invalid field, flagged as NULL, UNKNOWN or OTHER_STUDY (the
    site belongs to a different study).
    """
    directories = Directories.read(spark, source)
    lookups = {
        "person_type__c": directories.pick_lists.select("id"),
        "team_role__v": directories.pick_lists.select("id"),
        "study_country__clin": directories.pick_lists.select("id"),
        "study__clin": directories.studies.select("id"),
        "site__clin": directories.sites.select("id", "study__v"),
    }
    assignments = _read_current_assignments(spark, source, *lookups)
    findings = []
    for field, lookup in lookups.items():
        match_column = f"{field}_found"
        lookup = lookup.withColumnRenamed("id", field).withColumn(
            match_column, F.lit(True)
        )
        assignments = join_lookup(assignments, lookup, [field])
        error_code = F.when(F.col(field).isNull(), "NULL").when(
            F.col(match_column).isNull(), "UNKNOWN"
        )
        if field == "site__clin":
            error_code = error_code.when(
                F.col("study__v") != F.col("study__clin"), "OTHER_STUDY"
            )
        name = F.lit(field).alias("field_name")
        value = F.col(field).alias("field_value")
        findings.append(F.struct(name, value, error_code.alias("problem")))
    return assignments.select("id", F.inline(F.array(*findings))).dropna(
        subset="problem"
    )


def role_mapping_coverage(
    spark: SparkSession, source: str, *, role_map: Mapping[str, str] = rules.ROLE_MAP
) -> DataFrame:
    """Count assignments, people and studies per team role, and show which roles are not mapped."""
    current = _read_current_assignments(
        spark, source, "team_role__v", "email__clin", "study__clin"
    )
    role_counts = (
        join_lookup(current, _read_team_roles(spark, source), ["team_role__v"])
        .groupBy(null_to_empty("team_role").alias("team_role"))
        .agg(
            F.count("*").alias("assignment_count"),
            F.count_distinct(empty_to_null(normalise_lowercase("email__clin"))).alias(
                "person_count"
            ),
            F.count_distinct("study__clin").alias("study_count"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per pick list entry.
    total_assignments = F.sum("assignment_count").over(Window.partitionBy())
    return role_counts.select(
        "team_role",
        study_role(F.col("team_role"), role_map).alias("study_role"),
        "assignment_count",
        "person_count",
        "study_count",
        (F.col("assignment_count") / total_assignments).alias("assignment_share"),
    )


def site_investigator_gaps(
    spark: SparkSession, source: str, *, year: int = 2025
) -> DataFrame:
    """Find the date ranges in ``year`` when an active CTMS site had no investigator assigned."""
    role_names = [
        name for name, role in rules.ROLE_MAP.items() if role == rules.INVESTIGATOR
    ]
    roles = _read_team_roles(spark, source).filter(F.col("team_role").isin(role_names))
    current = _read_current_assignments(
        spark,
        source,
        "team_role__v",
        "site__clin",
        "start_date__clin",
        "end_date__clin",
    )
    coverage_intervals = join_lookup(
        current, roles, ["team_role__v"], "left_semi"
    ).select(
        F.col("site__clin").alias("site_id"),
        strict_date(F.col("start_date__clin")).alias("start"),
        strict_date(F.col("end_date__clin")).alias("end"),
    )
    sites = (
        read_table(spark, source, "sites")
        .filter("source_system = 'ctms'")
        .filter(is_active())
    )
    site_ids = sites.select(F.col("id").alias("site_id"))
    return find_coverage_gaps(
        site_ids, coverage_intervals, date(year, 1, 1), date(year, 12, 31)
    )
