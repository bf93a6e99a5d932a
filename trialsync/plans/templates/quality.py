"""Data quality reports for fixing template validation errors and finding issues validation misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.text import (
    normalise_lowercase,
    parse_name_list,
    null_to_empty,
    tidy,
)
from trialsync.operators.edit_distance import find_fuzzy_matches
from trialsync.operators.joins import join_lookup
from trialsync.operators.validation import error_counts
from trialsync.plans.templates.validate import check_uploads
from trialsync.sources.site_lists import get_active_studies
from trialsync.sources.tables import read_table
from trialsync.storage.workspace import materialize


def template_duplicate_grants(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate (user, study, site) grants within an upload, which validation allows."""
    grants = read_table(spark, source, "import_rows").select(
        "upload_id",
        "row_id",
        normalise_lowercase("user_name").alias("user_name"),
        tidy("study").alias("study"),
        tidy("study_role").alias("study_role"),
        F.explode_outer(parse_name_list("site_access")).alias("site"),
    )
    return (
        grants.filter(F.col("user_name") != "")
        .groupBy("upload_id", "user_name", "study", null_to_empty("site").alias("site"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min("study_role") != F.max("study_role")).alias("role_conflict"),
        )
        .filter(F.col("row_count") > 1)
    )


def validation_error_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count each study's errors by type, and its valid rows that are released or held back."""
    valid_count = F.count_if(F.col("code") == "OK").alias("good")
    counts = materialize(
        check_uploads(spark, source)
        .groupBy("upload_id", "study")
        .agg(F.count("*").alias("rows"), valid_count, *error_counts())
    )
    all_rows_valid = F.bool_and(F.col("good") == F.col("rows")).alias("released")
    error_cols = ("study_errors", "site_errors", "user_errors")
    released_count = F.sum(F.when(F.col("released"), F.col("good")).otherwise(0))
    summary = (
        join_lookup(
            counts, counts.groupBy("upload_id").agg(all_rows_valid), ["upload_id"]
        )
        .groupBy("study")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("upload_count"),
            *(F.sum(name).alias(name) for name in error_cols),
            released_count.alias("released_rows"),
            (F.sum("good") - released_count).alias("held_rows"),
        )
    )
    return summary.withColumn(
        "error_rate", sum(map(F.col, error_cols)) / F.col("row_count")
    )


def unknown_study_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest active CDMS study within edit distance 2 for each unknown study name.

    Matching is case-insensitive. ``candidate_count`` is the number of studies tied for closest.
    """
    studies = get_active_studies(read_table(spark, source, "cdms_studies"))
    requested = read_table(spark, source, "import_rows").select(
        tidy("study"), F.lit(False)
    )
    study_names = materialize(
        studies.select("study", F.lit(True).alias("known"))
        .union(requested)
        .groupBy("study")
        .agg(F.bool_or("known").alias("known"), F.count("*").alias("row_count"))
    )
    known = study_names.filter("known")
    unknown = study_names.filter("NOT known AND study != ''").withColumn(
        "query", F.lower("study")
    )
    candidates = known.groupBy(F.lower("study").alias("target")).agg(
        F.min("study").alias("suggestion"), F.count("*").alias("spellings")
    )
    matches = find_fuzzy_matches(unknown.select("query"), candidates.select("target"))
    best_matches = (
        join_lookup(matches, candidates, ["target"], "inner")
        .groupBy("query", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum("spellings").alias("candidates"),
        )
        .groupBy("query")
        .agg(F.min(F.struct("distance", "suggestion", "candidates")).alias("nearest"))
    )
    return join_lookup(unknown, best_matches, ["query"]).select(
        "study",
        "row_count",
        "nearest.suggestion",
        "nearest.distance",
        F.zeroifnull("nearest.candidates").alias("candidate_count"),
    )
