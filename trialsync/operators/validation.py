"""Study, site and user validation for user-import rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import printed_list, split_raw_values, tidy
from trialsync.operators.joins import join_lookup
from trialsync.operators.running import GroupOrder, running_count, running_max

# Error codes for an existing user, identifying which systems have the account.
USER_CODES = ("BOTH", "CDMS", "CTMS")

# Error message templates. Each follows the prefix "Row <number>: ".
UNKNOWN_STUDY = "Study '%s' does not exist for user '%s'."
UNKNOWN_STUDY_SITES = "Site(s) %s do not exist for study '%s' and user '%s'."
UNKNOWN_SITES = "Site(s) %s do not exist for user '%s'."
EXISTING_USER = "User '%s' already exists in %s."
BOTH_SYSTEMS = "BOTH CDMS and CTMS"


def build_login_roster(accounts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return per-system counts, ``presence`` and ``extra_aggs`` for each cleaned ``user_name``."""
    system = F.col("source_system")
    counts = (
        F.count_if(system == name).alias(f"{name}_accounts") for name in rules.SYSTEMS
    )
    presence = (
        F.when(F.col("ctms_accounts") == 0, "CDMS")
        .when(F.col("cdms_accounts") == 0, "CTMS")
        .otherwise("BOTH")
    )
    return (
        accounts.filter(system.isin(*rules.SYSTEMS))
        .groupBy(tidy("user_name__v").alias("user_name"))
        .agg(*counts, *extra_aggs)
        .withColumn("presence", presence)
    )


def validate_rows(
    rows: DataFrame,
    key_cols: Sequence[str],
    study_sites: DataFrame,
    roster: DataFrame,
    *,
    user_column: str = "user_name",
    sites_per_study: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate template rows against (``study``, ``site``) pairs and the login roster.

    ``roster`` is the output of :func:`build_login_roster`.

    Returns ``key_cols``, ``keep``, the cleaned ``user_name`` and ``study``, the ``code`` and
    ``detail`` of the first failed check ('OK' and null if all pass), and all failures in ``errors``.

    Each site must belong to the row's study. If ``sites_per_study`` is false, studies and sites are
    validated independently and the study may be blank.
    """
    rows = rows.withColumns(
        {
            "user_name": tidy(user_column),
            "study": tidy("study"),
            "site_access": tidy("site_access"),
        }
    )
    unknown_refs = _find_unknown_references(
        rows, key_cols, study_sites, sites_per_study
    )
    users = join_lookup(rows, roster.select("user_name", "presence"), ["user_name"])
    joined = users.join(unknown_refs, list(key_cols), "left")

    user = F.col("user_name")
    study = F.col("study")
    presence = F.col("presence")
    study_detail = F.format_string(UNKNOWN_STUDY, study, user)
    sites = printed_list("unknown_sites")
    if sites_per_study:
        site_detail = F.format_string(UNKNOWN_STUDY_SITES, sites, study, user)
    else:
        site_detail = F.format_string(UNKNOWN_SITES, sites, user)
    systems = F.when(presence == "BOTH", BOTH_SYSTEMS).otherwise(presence)
    user_detail = F.format_string(EXISTING_USER, user, systems)
    study_error = F.col("unknown_study")
    site_error = F.array_size("unknown_sites") > 0
    errors = F.array(
        F.when(study_error, _error(1, F.lit("STUDY"), study_detail)),
        F.when(site_error, _error(2, F.lit("SITE"), site_detail)),
        F.when(presence.isNotNull(), _error(3, presence, user_detail)),
    )
    # Derive the code independently so jobs that only count or filter skip message formatting.
    code = F.coalesce(
        F.when(study_error, "STUDY").when(site_error, "SITE"), presence, F.lit("OK")
    )
    return joined.select(
        *key_cols,
        *keep,
        user,
        study,
        code.alias("code"),
        F.array_compact(errors).alias("errors"),
    ).withColumn("detail", F.get("errors", 0)["detail"])


def _error(check_no: int, code: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(check_no).alias("check_no"), code.alias("code"), detail.alias("detail")
    )


def _find_unknown_references(
    rows: DataFrame,
    key_cols: Sequence[str],
    study_sites: DataFrame,
    sites_per_study: bool,
) -> DataFrame:
    """Return the keys of rows with invalid references, with ``unknown_study`` and ``unknown_sites``.

    Each row is exploded into one join key for its study, (study, ''), and one per site. A single
    anti join validates them all, which avoids collecting a study's sites in one place.
    """
    study, blank = F.col("study"), F.lit("")

    def build_join_key(site: Column) -> list[Column]:
        study_key = (
            study if sites_per_study else F.when(site == "", study).otherwise(blank)
        )
        return [study_key.alias("study"), site.alias("site")]

    valid_keys = study_sites.select(
        "study", F.explode(F.array(blank, "site")).alias("name")
    )
    valid_keys = valid_keys.select(*build_join_key(F.col("name"))).distinct()

    tokens = F.concat(F.array(blank), split_raw_values("site_access"))
    references = rows.select(
        *key_cols, "study", F.posexplode(tokens).alias("position", "piece")
    )
    is_site = F.col("position") > 0
    if not sites_per_study:
        references = references.filter(is_site | (study != ""))
    references = references.select(
        *key_cols, "position", "piece", *build_join_key(tidy("piece"))
    )

    sites = F.sort_array(F.collect_list(F.when(is_site, F.struct("position", "piece"))))
    return (
        join_lookup(references, valid_keys, ["study", "site"], "left_anti")
        .groupBy(*key_cols)
        .agg(
            F.bool_or(~is_site).alias("unknown_study"),
            sites["piece"].alias("unknown_sites"),
        )
    )


def error_message() -> Column:
    """Format the error message from ``row_no`` and ``detail``; null if ``detail`` is null."""
    return F.concat(
        F.lit("Row "), F.col("row_no").cast("string"), F.lit(": "), "detail"
    )


def error_counts() -> list[Column]:
    """Return aggregates that count validated rows by the type of their first error."""
    code = F.col("code")
    return [
        F.count_if(code == "STUDY").alias("study_errors"),
        F.count_if(code == "SITE").alias("site_errors"),
        F.count_if(code.isin(*USER_CODES)).alias("user_errors"),
    ]


def with_release_status(validated: DataFrame, file_order: GroupOrder) -> DataFrame:
    """Add ``row_no`` (the header is row 1), ``message``, and ``released``.

    An upload is released only if all of its rows pass validation.
    """
    any_error = running_max(F.col("code") != "OK")
    scanned = file_order.scan(
        file_order.hold(validated.drop("errors")),
        record_no=running_count(),
        error_before=any_error,
        error_after=any_error.backwards(),
    )
    return (
        scanned.withColumn("row_no", F.col("record_no") + 1)
        .withColumns(
            {
                "message": error_message(),
                "released": ~F.col("error_before") & ~F.col("error_after"),
            }
        )
        .drop("detail", "record_no", "error_before", "error_after")
    )
