"""Study, site and user lists built from landed API pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.text import normalise_names
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import compute_once, latest
from trialsync.operators.running import GroupOrder, last_non_null
from trialsync.sources.pages import (
    EXTRACT_KEY,
    get_complete_extract_records,
    explode_page_records,
    stage_pages,
    summarise_extracts,
)
from trialsync.sources.schemas import LIST_RECORD, STUDY_USER_RECORD
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_csv
from trialsync.storage.versioned import SnapshotTable
from trialsync.storage.workspace import materialize, resolve_output_folder

_LIST_KEY = ("connector_id", "feed")
_USER_FIELDS = ("user_name__v", "user_email__v", "study_name")


def _stage_list_pages(spark: SparkSession, source: str, record_type: str) -> DataFrame:
    pages = read_table(spark, source, "api_pages").filter(
        F.col("feed").endswith("_list")
    )
    return stage_pages(pages, record_type)


def _complete_extracts(pages: DataFrame) -> DataFrame:
    return summarise_extracts(pages).filter("complete").select(*EXTRACT_KEY)


def _entry_name(user_name_col: str, name_col: str) -> Column:
    return F.when(F.col("feed").endswith("_user_list"), F.col(user_name_col)).otherwise(
        F.col(name_col)
    )


def reference_lists_from_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh each connector's study, site and user lists from their latest complete extracts.

    The ``lists`` table is partitioned by feed and keeps sites nested. A stored list is only
    replaced by a complete extract that is at least as recent. Returns all entries.
    """
    pages = _stage_list_pages(spark, source, LIST_RECORD)
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/lists", partition_by=["feed"]
    )
    landed_pages = pages.select(*EXTRACT_KEY, "page_id", "data")
    stored_entries = table.read(
        explode_page_records(landed_pages, *EXTRACT_KEY, "page_id").schema
    )

    candidates = (
        _complete_extracts(pages)
        .withColumn("landed", F.lit(True))
        .union(stored_entries.select(*EXTRACT_KEY, F.lit(False)))
    )
    latest_extracts = latest(candidates, _LIST_KEY, F.struct("extract_id", "landed"))
    latest_pages = join_lookup(
        landed_pages, latest_extracts.filter("landed"), EXTRACT_KEY, "left_semi"
    )
    retained_entries = join_lookup(
        stored_entries, latest_extracts.filter("NOT landed"), EXTRACT_KEY, "left_semi"
    )
    entries = table.replace(
        explode_page_records(latest_pages, *EXTRACT_KEY, "page_id").unionByName(
            retained_entries
        )
    )
    return entries.select(
        "page_id",
        "record_no",
        *EXTRACT_KEY,
        _entry_name("user_name__v", "name__v").alias("entry_name"),
        F.col("user_email__v").alias("user_email"),
        F.array_size("sites__vr.data").alias("site_count"),
    )


def list_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Report the list entries added or removed between consecutive complete extracts.

    Each entry is a candidate for ADDED when compared with the previous extract, and for REMOVED
    when compared with the next. It has changed if a comparison contains only one of the two.
    """
    pages = _stage_list_pages(
        spark, source, "struct<name__v: string, user_name__v: string>"
    )
    order = GroupOrder.of(pages, _LIST_KEY, "extract_id")
    adjacent_id = last_non_null(F.col("extract_id")).exclusive()
    extracts = order.scan(
        order.hold(_complete_extracts(pages)),
        previous=adjacent_id,
        following=adjacent_id.backwards(),
    )

    def build_comparison(earlier_col: str, later_col: str, added: bool) -> Column:
        return F.struct(
            F.col(earlier_col).alias("previous_extract_id"),
            F.col(later_col).alias("extract_id"),
            F.lit(added).alias("added"),
        )

    entry_names = normalise_names(_entry_name("data.user_name__v", "data.name__v"))
    names_by_page = compute_once(pages, names=entry_names).select(*EXTRACT_KEY, "names")
    comparisons = F.array(
        build_comparison("previous", "extract_id", True),
        build_comparison("extract_id", "following", False),
    )
    return (
        join_lookup(names_by_page, extracts, EXTRACT_KEY, "inner")
        .select(*_LIST_KEY, "names", F.inline(comparisons))
        .dropna(subset=["previous_extract_id", "extract_id"])
        .withColumn("entry_name", F.explode("names"))
        .groupBy(*EXTRACT_KEY, "entry_name", "previous_extract_id")
        .agg(
            F.bool_or("added").alias("in_later"),
            F.bool_or(~F.col("added")).alias("in_earlier"),
        )
        .filter(F.col("in_later") != F.col("in_earlier"))
        .withColumn(
            "change_kind", F.when(F.col("in_later"), "ADDED").otherwise("REMOVED")
        )
        .drop("in_later", "in_earlier")
    )


def users_by_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    study: str | None = None,
) -> DataFrame:
    """Export CDMS users from the per-study endpoint, both in full and filtered to one study.

    Writes ``all_users_csv`` and ``study_users_csv``. ``study`` defaults to the study with the most
    records; '' gives an empty filtered list. Returns both lists, labelled by ``study_filter``.
    """
    output = resolve_output_folder(spark, output)
    pages = read_table(spark, source, "api_pages").filter(
        F.col("feed") == "cdms_study_users"
    )
    records = get_complete_extract_records(
        stage_pages(pages, STUDY_USER_RECORD, "users"), array="users"
    )
    records = materialize(records.select("page_id", "record_no", *_USER_FIELDS))
    if study is None:
        study_counts = (
            records.filter(F.col("study_name") != "").groupBy("study_name").count()
        )
        largest_study = study_counts.orderBy(F.desc("count"), "study_name").first()
        study = largest_study.study_name if largest_study else ""

    def export_users(users: DataFrame, study_filter: str, name: str) -> DataFrame:
        write_csv(users.select(*_USER_FIELDS), f"{output}/{name}")
        return users.select(F.lit(study_filter).alias("study_filter"), "*")

    all_users = export_users(records, "", "all_users_csv")
    study_users = records.filter(F.col("study_name") == (study or None))
    return all_users.union(export_users(study_users, study, "study_users_csv"))
