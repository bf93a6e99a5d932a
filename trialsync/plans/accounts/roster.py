"""Exact and approximate reports on which logins exist in each system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import normalise_lowercase, empty_to_null, tidy
from trialsync.operators.bloom import BloomFilter
from trialsync.operators.validation import build_login_roster
from trialsync.sources.tables import read_table
from trialsync.storage.workspace import resolve_output_folder

# 2^14 entries: exact up to that many logins, with a standard error of about 0.8% above that.
_THETA_PRECISION = 14


def user_roster_presence(spark: SparkSession, source: str) -> DataFrame:
    """Build a combined login roster with presence and account counts per system."""
    email_count = F.count_distinct(
        empty_to_null(normalise_lowercase("user_email__v"))
    ).alias("distinct_emails")
    roster = build_login_roster(read_table(spark, source, "user_accounts"), email_count)
    return roster.select(
        "user_name", "cdms_accounts", "ctms_accounts", "presence", "distinct_emails"
    )


def approx_roster_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct logins in each system, and their overlap, per email domain.

    Theta sketches support direct intersection, which is more accurate than inclusion-exclusion.
    """
    login = F.col("login")
    system = F.col("source_system")
    domain = F.when(login.contains("@"), F.substring_index(login, "@", -1)).otherwise(
        ""
    )

    def build_sketch(name: str) -> Column:
        return F.theta_sketch_agg(
            F.when(system == name, login), _THETA_PRECISION
        ).alias(name)

    ctms_count = F.theta_sketch_estimate("ctms")
    cdms_count = F.theta_sketch_estimate("cdms")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("ctms", "cdms"))
    return (
        read_table(spark, source, "user_accounts")
        .withColumn("login", normalise_lowercase("user_name__v"))
        .filter(system.isin(*rules.SYSTEMS) & (login != ""))
        .groupBy(domain.alias("mail_domain"))
        .agg(
            F.count("*").alias("account_count"),
            build_sketch("ctms"),
            build_sketch("cdms"),
        )
        .select(
            "mail_domain",
            "account_count",
            ctms_count.alias("ctms_estimate"),
            cdms_count.alias("cdms_estimate"),
            F.least(overlap_count, ctms_count, cdms_count).alias("both_estimate"),
        )
    )


def approx_existing_user_screen(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    reuse_summary: bool = False,
) -> DataFrame:
    """Check template users against a Bloom filter of all logins, with no false negatives.

    Saves the filter, which uses two bytes per account, as ``login_summary``. If ``reuse_summary``
    is true, loads the saved filter instead of reading the accounts.
    """
    path = f"{resolve_output_folder(spark, output)}/login_summary"
    if reuse_summary:
        bloom_filter = BloomFilter.load(spark, path)
    else:
        accounts = read_table(spark, source, "user_accounts")
        logins = accounts.select(tidy("user_name__v").alias("login"))
        bloom_filter = BloomFilter.build(logins, "login").save(path)
    users = (
        read_table(spark, source, "import_rows")
        .groupBy(tidy("user_name").alias("user_name"))
        .agg(F.count("*").alias("row_count"))
    )
    return bloom_filter.screen(users, "user_name", "maybe_exists")
