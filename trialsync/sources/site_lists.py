"""Read the site lists of CDMS studies as normalised (``study``, ``site``) pairs.

A known study with no sites is represented by a pair whose site is ''.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.functions.literals import nested_names
from trialsync.functions.studies import is_active
from trialsync.functions.text import null_to_empty, tidy, normalise_names
from trialsync.operators.joins import join_lookup


def filter_study_lines(site_list: DataFrame) -> DataFrame:
    """Filter the legacy export to lines that name a study and list its sites."""
    return (
        site_list.filter(F.col("list_kind") == "study_sites")
        .select(tidy("name__v").alias("study"), "line_id", "sites__vr")
        .filter(F.col("study") != "")
    )


def parse_study_lines(site_list: DataFrame) -> DataFrame:
    """Parse the legacy export's study lines into distinct study-site pairs with their ``line_id``.

    Only the last line per study is used. A malformed cell is not trusted and yields no sites.
    """
    last_lines = (
        filter_study_lines(site_list)
        .groupBy("study")
        .agg(
            F.max("line_id").alias("line_id"),
            F.max_by("sites__vr", "line_id").alias("text"),
        )
    )
    parsed = last_lines.withColumn("cell", nested_names(F.col("text")))
    sites = F.when(F.col("cell.intact"), normalise_names("cell.names"))
    pairs = parsed.select("study", F.explode_outer(sites).alias("site"), "line_id")
    return pairs.withColumn("site", null_to_empty("site"))


def parse_site_lines(site_list: DataFrame) -> DataFrame:
    """Parse the legacy export's site lines, which list studies, into distinct study-site pairs.

    All lines are combined. A malformed cell still yields the studies before the malformed part.
    """
    parsed = site_list.filter(F.col("list_kind") == "site_studies").select(
        tidy("name__v").alias("site"), nested_names(F.col("study__vr")).alias("cell")
    )
    return parsed.select(
        F.explode(normalise_names("cell.names")).alias("study"), "site"
    ).distinct()


def get_active_studies(studies: DataFrame) -> DataFrame:
    """Return one system's active, named studies as (``study__v``, normalised ``study``)."""
    active = studies.filter(is_active()).select(
        F.col("id").alias("study__v"), tidy("name__v").alias("study")
    )
    return active.filter(F.col("study") != "")


def get_active_cdms_sites(sites: DataFrame) -> DataFrame:
    """Return the active, named CDMS sites as (``study__v``, normalised ``site``)."""
    active = sites.filter((F.col("source_system") == "cdms") & is_active())
    return active.select("study__v", tidy("name__v").alias("site")).filter(
        F.col("site") != ""
    )


def get_active_study_sites(cdms_studies: DataFrame, sites: DataFrame) -> DataFrame:
    """Return active CDMS study-site pairs, including duplicates. Same-named studies share sites."""
    studies = get_active_studies(cdms_studies)
    pairs = join_lookup(get_active_cdms_sites(sites), studies, ["study__v"], "inner")
    return pairs.unionByName(studies.withColumn("site", F.lit(""))).select(
        "study", "site"
    )
