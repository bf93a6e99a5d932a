"""Per-feed watermarks and schema drift profiles, derived from landed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.joins import join_lookup
from trialsync.operators.paged_sync import advance_watermarks
from trialsync.operators.running import GroupOrder, running_max
from trialsync.sources.pages import EXTRACT_KEY, parse_pages, summarise_extracts
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder

CHANGE_FEEDS = ("study_changes", "person_changes")


def feed_watermarks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_watermark: str = rules.FIRST_WATERMARK,
) -> DataFrame:
    """Build the watermark history of every connector's change feeds.

    Only a complete extract advances a watermark, and watermarks never decrease. Overwrites and
    returns ``watermark_history``, and stores the current values in ``watermarks``.
    """
    output = resolve_output_folder(spark, output)
    pages = read_table(spark, source, "api_pages").filter(
        F.col("feed").isin(*CHANGE_FEEDS)
    )
    extracts = summarise_extracts(
        parse_pages(pages, "struct<modified_date__v: string>"),
        records=(F.sum, F.zeroifnull(F.array_size("data"))),
        newest=(F.max, F.array_max("data.modified_date__v")),
    )
    candidate_watermark = F.when(F.col("complete"), F.col("newest"))
    order = GroupOrder.of(pages, ["connector_id", "feed"], "extract_id")
    previous_watermark = F.greatest("earlier", F.lit(first_watermark))
    history = order.scan(
        order.hold(extracts), earlier=running_max(candidate_watermark).exclusive()
    ).select(
        *EXTRACT_KEY,
        "complete",
        F.when(F.col("complete"), F.col("records")).otherwise(0).alias("record_count"),
        previous_watermark.alias("watermark_before"),
        F.greatest(previous_watermark, candidate_watermark).alias("watermark_after"),
    )
    history = write_table(history, f"{output}/watermark_history")
    advance_watermarks(history, "watermark_after", f"{output}/watermarks")
    return history


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile each feed's records to detect new fields, missing fields and type changes."""
    pages = parse_pages(read_table(spark, source, "api_pages"), "map<string, variant>")
    fields = (
        pages.select(
            "feed", "fetched_at", F.explode(F.coalesce("data", "users")).alias("record")
        )
        .filter(F.col("record").isNotNull())
        .select("*", F.posexplode_outer("record").alias("at", "field_name", "value"))
    )
    # Count each record once: it has exactly one row at position 0, or null if it has no fields.
    profiles = materialize(
        fields.groupBy(
            "feed",
            "field_name",
            F.substring_index(F.schema_of_variant("value"), "<", 1).alias("sql_type"),
        ).agg(
            F.count("*").alias("values"),
            F.count_if(F.zeroifnull("at") == 0).alias("records"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    sql_type = F.col("sql_type")
    is_null = F.coalesce(sql_type, F.lit("VOID")) == "VOID"
    json_type = F.when(
        sql_type.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(sql_type)
    )
    json_types = F.collect_set(json_type.when(~is_null, "number"))
    field_stats = (
        profiles.filter(F.col("field_name").isNotNull())
        .groupBy("feed", "field_name")
        .agg(
            F.sum("values").alias("present_records"),
            F.sum(F.when(is_null, F.col("values")).otherwise(0)).alias("null_records"),
            F.array_join(F.sort_array(json_types), ",").alias("json_types"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    feed_totals = profiles.groupBy("feed").agg(F.sum("records").alias("records"))
    return join_lookup(field_stats, feed_totals, ["feed"]).select(
        "feed",
        "field_name",
        "present_records",
        "null_records",
        (F.col("records") - F.col("present_records")).alias("absent_records"),
        "json_types",
        "first_seen",
    )
