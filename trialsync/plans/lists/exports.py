"""Exports of the study, site and user lists."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import is_active
from trialsync.functions.text import null_to_empty
from trialsync.operators.joins import join_lookup
from trialsync.sources.site_lists import parse_study_lines
from trialsync.sources.tables import read_table
from trialsync.storage.files import read_csv, write_csv, write_table
from trialsync.storage.workspace import resolve_output_folder


def _export_per_system(
    spark: SparkSession,
    output: str | None,
    name: str,
    get_system_df: Callable[[str], DataFrame],
) -> DataFrame:
    """Overwrite each system's ``<system>_<name>`` CSV snapshot, then read back and union them."""
    output = resolve_output_folder(spark, output)
    snapshots = []
    for system in rules.SYSTEMS:
        df = get_system_df(system)
        path = f"{output}/{system}_{name}"
        write_csv(df, path)
        snapshot = read_csv(spark, path, df.columns)
        snapshots.append(snapshot.select(F.lit(system).alias("source_system"), "*"))
    return reduce(DataFrame.union, snapshots)


def active_study_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export active study names to ``<system>_study_list`` and return the exported rows."""

    def get_study_names(system: str) -> DataFrame:
        return (
            read_table(spark, source, f"{system}_studies")
            .filter(is_active())
            .select("name__v")
        )

    return _export_per_system(spark, output, "study_list", get_study_names)


def active_site_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export active site names to ``<system>_site_list`` and return the exported rows."""
    sites = read_table(spark, source, "sites").filter(is_active())

    def get_site_names(system: str) -> DataFrame:
        return sites.filter(F.col("source_system") == system).select("name__v")

    return _export_per_system(spark, output, "site_list", get_site_names)


def user_list_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all usernames and emails to ``<system>_user_list`` and return the exported rows."""
    accounts = read_table(spark, source, "user_accounts")

    def get_users(system: str) -> DataFrame:
        system_accounts = accounts.filter(F.col("source_system") == system)
        return system_accounts.select("user_name__v", "user_email__v")

    return _export_per_system(spark, output, "user_list", get_users)


def study_site_list_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export every active CDMS study with a nested array of its active sites, sorted by name.

    Overwrites the ``study_sites`` table and its copy ``study_sites_csv``. The CSV stores the nested
    column as JSON, so it can also be read as a legacy site list. Returns the studies with their
    site counts and pipe-delimited site names.
    """
    output = resolve_output_folder(spark, output)
    studies = (
        read_table(spark, source, "cdms_studies")
        .filter(is_active())
        .select("id", "name__v")
    )
    sites = (
        read_table(spark, source, "sites")
        .filter("source_system = 'cdms'")
        .filter(is_active())
    )
    # Pre-aggregate duplicate names to counts and filter to exported studies before collect_list,
    # so no task receives more data than the single nested value the export format requires.
    name_counts = sites.groupBy(
        F.col("study__v").alias("id"), null_to_empty("name__v").alias("site")
    ).count()
    sorted_counts = F.sort_array(F.collect_list(F.struct("site", "count"))).alias(
        "counted"
    )
    sites_by_study = (
        join_lookup(name_counts, studies.select("id"), ["id"], "left_semi")
        .groupBy("id")
        .agg(sorted_counts)
    )

    def repeat_site(entry: Column) -> Column:
        return F.array_repeat(
            F.struct(entry["site"].alias("name__v")), entry["count"].cast("int")
        )

    site_array = F.coalesce(
        F.flatten(F.transform("counted", repeat_site)), F.array()
    ).alias("data")
    study_sites = studies.join(sites_by_study, "id", "left").withColumn(
        "sites__vr", F.struct(site_array)
    )
    study_sites = write_table(study_sites.drop("counted"), f"{output}/study_sites")
    csv_df = study_sites.select("name__v", F.to_json("sites__vr").alias("sites__vr"))
    write_csv(csv_df, f"{output}/study_sites_csv")
    return study_sites.select(
        "id",
        "name__v",
        F.size("sites__vr.data").cast("bigint").alias("site_count"),
        F.array_join("sites__vr.data.name__v", "|").alias("site_names"),
    )


def study_site_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the legacy study-site export into the (study, site) pairs that validation accepts.

    Overwrites and returns the ``study_site_lookup`` table. A study without sites has the site ''.
    """
    pairs = parse_study_lines(read_table(spark, source, "site_list_rows"))
    return write_table(
        pairs, f"{resolve_output_folder(spark, output)}/study_site_lookup"
    )
