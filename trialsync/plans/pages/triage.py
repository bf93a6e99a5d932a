"""Data quality checks for landed pages and their extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.page_walk import resolve_page_chains
from trialsync.sources.pages import EXTRACT_KEY, parse_pages, summarise_extracts
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder, stage

_EXCERPT_LENGTH = 200


def page_triage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify every landed response as OK or by its error type.

    Failed pages are written to ``faulty_pages`` with their full body; the result has an excerpt.
    """
    has_error = F.col("page_status") != "OK"
    pages = parse_pages(read_table(spark, source, "api_pages")).drop(
        "data", "users", "next_page"
    )
    pages = materialize(pages.withColumn("body", F.when(has_error, F.col("body"))))
    failed_pages = pages.filter(has_error).drop("record_count")
    write_table(failed_pages, f"{resolve_output_folder(spark, output)}/faulty_pages")
    excerpt = F.substring("body", 1, _EXCERPT_LENGTH).alias("excerpt")
    return pages.select("page_id", "feed", "page_status", "record_count", excerpt)


def extract_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Check that each extract's first page and every linked next page landed without errors."""
    return summarise_extracts(parse_pages(read_table(spark, source, "api_pages")))


def page_chain_walk(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconstruct each extract's page order, and recover the leading pages of incomplete extracts.

    Records from usable pages are written to ``records`` as JSON, with their position in the
    extract. Watermarks are not advanced. Returns the accepted pages and why each traversal ended.
    """
    pages = parse_pages(read_table(spark, source, "api_pages"), "string")
    pages = stage(pages.drop("body"))
    page_chains = materialize(resolve_page_chains(pages))
    usable_pages = page_chains.filter("usable").select("page_id", "records_before")
    records = (
        pages.join(usable_pages, "page_id")
        .select(
            *EXTRACT_KEY,
            "page_id",
            "records_before",
            F.posexplode(F.coalesce("data", "users")),
        )
        .select(
            *EXTRACT_KEY,
            "page_id",
            (F.col("records_before") + F.col("pos") + 1).alias("record_position"),
            F.col("col").alias("record"),
        )
    )
    write_table(records, f"{resolve_output_folder(spark, output)}/records")
    return page_chains
