"""Parse landed API pages into page status, extract completeness and records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.sources.responses import parse_responses
from trialsync.storage.workspace import stage

# The columns that identify an extract, which is one run of one paginated query.
EXTRACT_KEY = ("connector_id", "feed", "extract_id")
FIRST_PAGE_PATH = "/query"


def parse_pages(pages: DataFrame, record_type: str = "struct<>") -> DataFrame:
    """Add ``page_status``, ``next_page``, ``record_count`` and the ``data`` and ``users`` arrays.

    Only pages with status 'OK' have a next page or records. The default record type skips all
    fields, which is the cheapest way to count records.
    """
    parsed = parse_responses(
        pages,
        f"responseDetails struct<next_page: string>, "
        f"data array<{record_type}>, users array<{record_type}>",
    )
    return parsed.selectExpr(
        "*", "if(fault IS NULL, response, NULL) AS good"
    ).selectExpr(
        *pages.columns,
        "coalesce(fault, 'OK') AS page_status",
        "nullif(good.responseDetails.next_page, '') AS next_page",
        "coalesce(array_size(good.data), array_size(good.users), 0) AS record_count",
        "good.data",
        "good.users",
    )


def stage_pages(pages: DataFrame, record_type: str, array: str = "data") -> DataFrame:
    """Parse each body once and stage its status, next-page link and the given record array.

    Completeness checks and record extraction then share one parse, and each reads only the columns
    it needs.
    """
    metadata_columns = (
        "page_id",
        "page_path",
        "page_status",
        "next_page",
        "record_count",
    )
    return stage(
        parse_pages(pages, record_type).select(*EXTRACT_KEY, *metadata_columns, array)
    )


def summarise_extracts(
    parsed: DataFrame, **metrics: tuple[Callable[[str], Column], Column]
) -> DataFrame:
    """Return one row per extract, indicating whether all of its pages landed without errors.

    Each page emits its own path as landed and its next page as expected, so two aggregations find
    the missing pages without a join. ``metrics`` defines extra aggregate columns as (``F.sum`` or
    ``F.max``, per-page value) pairs.
    """
    metrics = {
        "page_count": (F.sum, F.lit(1)),
        "failed_pages": (F.sum, (F.col("page_status") != "OK").cast("int")),
        **metrics,
    }
    exploded_paths = parsed.select(
        *EXTRACT_KEY,
        F.array_compact(F.array("page_path", "next_page")).alias("paths"),
        *(value.alias(name) for name, (_, value) in metrics.items()),
    ).select("*", F.posexplode_outer("paths").alias("mark", "path"))
    is_own_path = F.col("mark") == 0
    path_metrics = exploded_paths.groupBy(*EXTRACT_KEY, "path").agg(
        *(
            agg(F.when(is_own_path, F.col(name))).alias(name)
            for name, (agg, _) in metrics.items()
        )
    )
    has_landed = F.col("page_count").isNotNull()
    extracts = path_metrics.groupBy(*EXTRACT_KEY).agg(
        *(agg(name).alias(name) for name, (agg, _) in metrics.items()),
        F.count_if(~has_landed).alias("missing_pages"),
        F.bool_or(has_landed & (F.col("path") == FIRST_PAGE_PATH)).alias(
            "has_first_page"
        ),
    )
    all_pages_ok = (F.col("failed_pages") == 0) & (F.col("missing_pages") == 0)
    return extracts.withColumn("complete", F.col("has_first_page") & all_pages_ok)


def incomplete_extracts(parsed: DataFrame) -> DataFrame:
    """Return the incomplete extracts, which must not be used, each with a ``reason``."""
    reason = (
        F.when(~F.col("has_first_page"), "NO_FIRST_PAGE")
        .when(F.col("failed_pages") > 0, "FAILED_PAGES")
        .otherwise("MISSING_PAGES")
    )
    extracts = summarise_extracts(parsed)
    return (
        extracts.filter(~F.col("complete"))
        .withColumn("reason", reason)
        .drop("complete")
    )


def explode_page_records(
    parsed: DataFrame, *keep: str, array: str = "data"
) -> DataFrame:
    """Explode a record array into the ``keep`` columns, a one-based ``record_no`` and the fields."""
    return (
        parsed.select(*keep, F.posexplode_outer(array).alias("position", "record"))
        .filter(F.col("record").isNotNull())
        .select(*keep, (F.col("position") + 1).alias("record_no"), "record.*")
    )


def get_complete_extract_records(
    parsed: DataFrame, incomplete: DataFrame | None = None, array: str = "data"
) -> DataFrame:
    """Return the records of complete extracts, with extract key, ``page_id`` and ``record_no``.

    Takes the output of :func:`stage_pages` and, if already stored, its :func:`incomplete_extracts`.
    """
    if incomplete is None:
        incomplete = incomplete_extracts(parsed)
    valid_pages = join_lookup(
        parsed, incomplete.select(*EXTRACT_KEY), EXTRACT_KEY, "left_anti"
    )
    return explode_page_records(valid_pages, *EXTRACT_KEY, "page_id", array=array)
