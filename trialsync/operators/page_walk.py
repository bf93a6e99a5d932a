"""Resolve the pagination links of landed extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.operators.chains import rank_chains
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import latest
from trialsync.operators.running import GroupOrder, running_max, running_sum
from trialsync.sources.pages import EXTRACT_KEY, FIRST_PAGE_PATH
from trialsync.storage.workspace import materialize

# Errors that also invalidate the preceding pages of the extract.
_FATAL_STATUSES = ("SESSION_EXPIRED", "NETWORK_ERROR", "BAD_BODY")


def resolve_page_chains(parsed_pages: DataFrame) -> DataFrame:
    """Return the valid pages reachable from each extract's first page, with their chain positions.

    Pages with the same path in an extract are deduplicated, keeping the latest.
    """
    pages = parsed_pages.select(
        *EXTRACT_KEY, "page_path", "page_id", "page_status", "next_page", "record_count"
    )
    pages = materialize(latest(pages, [*EXTRACT_KEY, "page_path"], "page_id"))
    link_targets = pages.select(
        *EXTRACT_KEY,
        F.col("page_path").alias("next_page"),
        F.col("page_id").alias("next_node"),
    )
    # The reason pagination ended, assuming this page is the last in its chain.
    end_reason = (
        F.when(F.col("page_status") != "OK", F.col("page_status"))
        .when(F.col("next_page").isNull(), "DONE")
        .when(F.col("next_node").isNull(), "MISSING")
        .otherwise("LOOP")
    )
    nodes = join_lookup(pages, link_targets, [*EXTRACT_KEY, "next_page"]).select(
        *EXTRACT_KEY,
        F.col("page_id").alias("node"),
        "next_node",
        (F.col("page_path") == FIRST_PAGE_PATH).alias("is_head"),
        (F.col("page_status") == "OK").alias("accepted"),
        end_reason.alias("ending"),
        "record_count",
    )
    reachable = materialize(rank_chains(nodes, EXTRACT_KEY))
    chains = GroupOrder.of(reachable, EXTRACT_KEY, "position").scan(
        reachable,
        records_before=running_sum(F.col("record_count")).exclusive(),
        last=running_max(F.struct("position", "ending")).backwards(),
    )
    return chains.filter("accepted").select(
        F.col("node").alias("page_id"),
        "extract_id",
        F.col("position").cast("int").alias("chain_position"),
        "records_before",
        F.col("last.ending").alias("chain_end"),
        (~F.col("last.ending").isin(*_FATAL_STATUSES)).alias("usable"),
    )
