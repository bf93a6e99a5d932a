"""Raw ingestion of paginated query results from the remote systems."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.times import utc_now
from trialsync.operators.joins import join_lookup
from trialsync.operators.paged_sync import read_watermarks
from trialsync.operators.remote_calls import (
    validate_connection_count,
    map_calls,
    wave_row_id,
)
from trialsync.sources.pages import EXTRACT_KEY, FIRST_PAGE_PATH, parse_pages
from trialsync.sources.remote import Client, HttpClient, paginate
from trialsync.sources.schemas import TABLE_SCHEMAS
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import materialize, resolve_output_folder

_PAGE_KEY = [*EXTRACT_KEY, "page_path"]
_FETCHED_SCHEMA = """
    extract_id bigint, connector_id bigint, feed string, page_path string, http_status int,
    body string, fetched_at timestamp_ntz
"""
_LANDED_SCHEMA = f"""
    {TABLE_SCHEMAS["api_pages"]}, wave int, page_status string, next_page string, record_count int
"""


def connect_to(request: dict) -> Client:
    """Create an HTTP client for a ``feed_requests`` row."""
    return HttpClient(request["base_url"], request["session_file"])


def _fetch_pages(
    connect: Callable[[dict], Client], max_pages: int, requests: Iterator[dict]
) -> Iterator[dict]:
    for request in requests:
        pages = paginate(connect(request), request["query"], request["page_path"])
        for path, response in islice(pages, max_pages):
            response_fields = {
                "page_path": path,
                "http_status": response.status,
                "body": response.body,
            }
            yield {**request, **response_fields, "fetched_at": utc_now()}


def _pending_page_requests(
    requests: DataFrame, landed: DataFrame, first_wave: int
) -> DataFrame:
    """Pair each request with its next page, skipping pages already OK or attempted in this run."""
    first_pages = requests.select(
        *EXTRACT_KEY, F.lit(FIRST_PAGE_PATH).alias("page_path")
    )
    expected_pages = first_pages.union(
        landed.select(*EXTRACT_KEY, "next_page").dropna()
    ).distinct()
    processed_pages = landed.filter(
        (F.col("page_status") == "OK") | (F.col("wave") >= first_wave)
    )
    return expected_pages.join(processed_pages, _PAGE_KEY, "left_anti").join(
        requests, list(EXTRACT_KEY)
    )


def land_extracts(
    requests: DataFrame,
    response_log: AppendLog,
    connect: Callable[[dict], Client] = connect_to,
    *,
    connections: int = 8,
    pages_per_wave: int = 1000,
    max_waves: int | None = None,
) -> DataFrame:
    """Fetch the requested extracts in batches (waves), and return every response in the log.

    Pagination within an extract is sequential, so extracts are distributed across connections.
    Each wave fetches and commits up to ``pages_per_wave`` pages per extract. The resume position
    is derived from the log alone, so a run can be interrupted at any point. A failed page stops
    its extract for this run and is retried in the next run.
    """
    validate_connection_count(connections)
    if pages_per_wave < 1:
        raise ValueError("pages_per_wave must be at least 1")
    first_wave = response_log.next_version()
    for wave in islice(count(first_wave), max_waves):
        landed = response_log.read(_LANDED_SCHEMA)
        pending_requests = materialize(
            _pending_page_requests(requests, landed, first_wave)
        )
        if pending_requests.isEmpty():
            break
        partitioned_requests = pending_requests.repartitionByRange(
            connections, *EXTRACT_KEY
        ).sortWithinPartitions(*EXTRACT_KEY)
        pages = map_calls(
            partitioned_requests,
            partial(_fetch_pages, connect, pages_per_wave),
            _FETCHED_SCHEMA,
        )
        # A pagination cycle can refetch pages from an earlier wave, which the task cannot detect.
        new_pages = (
            pages.join(
                landed.filter(F.col("page_status") == "OK"), _PAGE_KEY, "left_anti"
            )
            .coalesce(connections)
            .withColumns({"page_id": wave_row_id(wave), "wave": F.lit(wave)})
        )
        response_log.append(parse_pages(new_pages).drop("data", "users"), wave)
    return response_log.read(_LANDED_SCHEMA)


def get_latest_attempts(landed: DataFrame) -> DataFrame:
    """Return the latest response for each page, with its number of ``attempts``."""
    latest_response = F.max_by(
        F.struct(*landed.drop(*_PAGE_KEY).columns), "page_id"
    ).alias("response")
    pages = landed.groupBy(*_PAGE_KEY).agg(
        latest_response, F.count("*").alias("attempts")
    )
    return pages.select(*_PAGE_KEY, "response.*", "attempts")


def api_feed_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    watermarks: str | None = None,
    connections: int = 8,
    pages_per_wave: int = 1000,
) -> DataFrame:
    """Send the queries in the ``feed_requests`` table to the remote systems and land the pages.

    A query's ``{watermark}`` placeholder is replaced with the feed's value from a page sync's
    ``watermarks`` table. All responses are stored in ``landed``. The latest response per page is
    published as ``api_pages.parquet``, so the output folder can be the source of the page jobs.
    """
    output = resolve_output_folder(spark, output)
    requests = read_table(spark, source, "feed_requests")
    watermark = F.lit(rules.FIRST_WATERMARK)
    if watermarks:
        requests = join_lookup(
            requests, read_watermarks(spark, watermarks), ["connector_id", "feed"]
        )
        watermark = F.coalesce("watermark", watermark)
    requests = requests.withColumn(
        "query", F.replace("query", F.lit("{watermark}"), watermark)
    )
    response_log = AppendLog(spark, f"{output}/landed")
    landed = land_extracts(
        requests, response_log, connections=connections, pages_per_wave=pages_per_wave
    )
    requested_pages = join_lookup(
        landed, requests.select(*EXTRACT_KEY), EXTRACT_KEY, "left_semi"
    )
    return write_table(
        get_latest_attempts(requested_pages), f"{output}/api_pages.parquet"
    ).drop("body")
