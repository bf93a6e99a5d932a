"""Review of the access granted by imports against the access expected from assignments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import build_import_columns
from trialsync.functions.text import (
    normalise_lowercase,
    parse_name_list,
    null_to_empty,
    tidy,
)
from trialsync.operators.joins import join_lookup
from trialsync.operators.persons import has_ended, import_fields
from trialsync.operators.rows import latest
from trialsync.plans.persons.template import changed_staff
from trialsync.sources.tables import read_table
from trialsync.storage.files import replace_table
from trialsync.storage.workspace import resolve_output_folder, stage

_USER_STUDY_KEY = ["user_name", "study"]


def _filter_valid_keys(df: DataFrame) -> DataFrame:
    normalised_df = df.withColumns(
        {"user_name": normalise_lowercase("user_name"), "study": tidy("study")}
    )
    return normalised_df.filter((F.col("user_name") != "") & (F.col("study") != ""))


def _explode_sites(df: DataFrame, *extra_cols: str) -> DataFrame:
    site = F.explode_outer(parse_name_list("site_access")).alias("site")
    return df.select(*_USER_STUDY_KEY, site, *extra_cols).fillna({"site": ""})


def _effective_grants(import_rows: DataFrame) -> DataFrame:
    """Return the role currently granted for each user, study and site.

    Site grants are cumulative. The latest row per user and study sets the role for all of those
    sites, or revokes them if it disables access.
    """
    role = null_to_empty("study_role").alias("granted_role")
    latest_rows = latest(
        import_rows.select(*_USER_STUDY_KEY, "row_id", role, "study_access"),
        _USER_STUDY_KEY,
        "row_id",
    )
    enabled_rows = latest_rows.filter(
        ~F.col("study_access").eqNullSafe(rules.ACCESS_DISABLED)
    )
    sites = _explode_sites(import_rows).distinct()
    return join_lookup(
        sites,
        enabled_rows.select(*_USER_STUDY_KEY, "granted_role"),
        _USER_STUDY_KEY,
        "inner",
    )


def review_access(import_rows: DataFrame, expected_rows: DataFrame) -> DataFrame:
    """Return a ``finding`` for each user, study and site with granted or expected access.

    Sites are never collected into a list. Both aggregations combine rows before their shuffle, and
    the lookup join between them splits skewed user or study keys.
    """
    expected_access = _explode_sites(_filter_valid_keys(expected_rows), "study_role")
    role = F.col("study_role")
    expected_role = F.max(F.struct(role == rules.INVESTIGATOR, role))["study_role"]
    comparison = (
        _effective_grants(_filter_valid_keys(import_rows))
        .unionByName(expected_access, allowMissingColumns=True)
        .groupBy(*_USER_STUDY_KEY, "site")
        .agg(
            F.max("granted_role").alias("granted_role"), expected_role.alias("due_role")
        )
    )
    finding = (
        F.when(F.col("due_role").isNull(), "NOT_DUE")
        .when(F.col("granted_role").isNull(), "NOT_GRANTED")
        .when(F.col("granted_role") != F.col("due_role"), "ROLE_DIFFERS")
        .otherwise("OK")
    )
    return comparison.withColumn("finding", finding)


def user_access_review(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: str = "2026-01-01",
    role_map: Mapping[str, str] = rules.ROLE_MAP,
) -> DataFrame:
    """Compare the site access granted by imports with assignments that have not ended by ``as_of``.

    Each finding is NOT_DUE, NOT_GRANTED, ROLE_DIFFERS or OK. If several roles are expected, the
    investigator role takes precedence. Overwrites ``findings`` with the non-OK rows and returns
    the full comparison.
    """
    fields = [*import_fields(), "state__v", "end_date__clin"]
    staff = changed_staff(spark, source, rules.FIRST_WATERMARK, role_map, fields)
    expected_rows = staff.filter(~has_ended(as_of)).select(
        *build_import_columns(role_map)
    )
    review = stage(
        review_access(read_table(spark, source, "import_rows"), expected_rows)
    )
    replace_table(
        review.filter("finding != 'OK'"),
        f"{resolve_output_folder(spark, output)}/findings",
    )
    return review
