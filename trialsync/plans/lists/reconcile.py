"""Reconciliation of study and site lists.

Each comparison unions both sides and groups by name. Unlike a full outer join, this needs a
single shuffle and partially aggregates duplicate names before it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.studies import is_active
from trialsync.functions.text import tidy
from trialsync.operators.joins import join_lookup
from trialsync.sources.site_lists import (
    parse_study_lines,
    get_active_study_sites,
    filter_study_lines,
)
from trialsync.sources.tables import read_table


def _named_studies(spark: SparkSession, source: str) -> DataFrame:
    ctms, cdms = (
        read_table(spark, source, f"{system}_studies").select(
            F.lit(system).alias("source_system"),
            F.col("id").alias("study__v"),
            tidy("name__v").alias("study"),
            "status__v",
        )
        for system in ("ctms", "cdms")
    )
    return ctms.union(cdms).filter(F.col("study") != "")


def _pivot_by_system(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``<system>_records`` (count) and ``<system>_active`` (any active) for each group."""
    aggregates = []
    for system in ("ctms", "cdms"):
        in_system = F.col("source_system") == system
        aggregates.append(F.count_if(in_system).alias(f"{system}_records"))
        aggregates.append(F.bool_or(in_system & is_active()).alias(f"{system}_active"))
    return df.groupBy(*group_cols).agg(*aggregates)


def study_list_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile study lists by name to find missing studies, status mismatches and duplicates."""
    finding = (
        F.when(F.col("cdms_records") == 0, "CTMS_ONLY")
        .when(F.col("ctms_records") == 0, "CDMS_ONLY")
        .when(F.col("ctms_active") != F.col("cdms_active"), "STATUS_DIFFERS")
        .otherwise("MATCHED")
    )
    studies = _pivot_by_system(_named_studies(spark, source), "study")
    return studies.select(
        "study", "ctms_records", "cdms_records", finding.alias("finding")
    )


def site_list_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """For studies active in both systems, list the sites that are active in only one system."""
    studies = _named_studies(spark, source).filter(is_active())
    common_studies = (
        _pivot_by_system(studies, "study")
        .filter("ctms_active AND cdms_active")
        .select("study")
    )
    sites = (
        read_table(spark, source, "sites")
        .select("source_system", "study__v", tidy("name__v").alias("site"), "status__v")
        .filter(F.col("site") != "")
    )
    sites = join_lookup(
        sites, studies.drop("status__v"), ["source_system", "study__v"], "inner"
    )
    mismatched_sites = _pivot_by_system(sites, "study", "site").filter(
        "ctms_active != cdms_active"
    )
    in_both_systems = F.least("ctms_records", "cdms_records") > 0
    return join_lookup(mismatched_sites, common_studies, ["study"], "inner").select(
        "study",
        "site",
        F.when(F.col("ctms_active"), "ctms").otherwise("cdms").alias("active_in"),
        F.when(in_both_systems, "INACTIVE").otherwise("ABSENT").alias("other_side"),
    )


def site_lookup_staleness(spark: SparkSession, source: str) -> DataFrame:
    """Find the sites that the legacy lookup incorrectly accepts (STALE) or rejects (UNLISTED)."""
    site_list = read_table(spark, source, "site_list_rows")
    listed_sites = parse_study_lines(site_list).select(
        "study", "site", F.lit(True).alias("listed")
    )
    active_sites = get_active_study_sites(
        read_table(spark, source, "cdms_studies"), read_table(spark, source, "sites")
    )
    mismatched_sites = (
        listed_sites.union(active_sites.withColumn("listed", F.lit(False)))
        .filter(F.col("site") != "")
        .groupBy("study", "site")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(~F.col("listed")).alias("live"),
        )
        .filter(F.col("listed") != F.col("live"))
    )
    listed_studies = (
        filter_study_lines(site_list)
        .select("study", F.lit(True).alias("study_listed"))
        .distinct()
    )
    return join_lookup(mismatched_sites, listed_studies, ["study"]).select(
        "study",
        "site",
        F.when(F.col("listed"), "STALE").otherwise("UNLISTED").alias("finding"),
        F.col("study_listed").isNotNull().alias("study_listed"),
    )
