"""Fetch changed studies from a remote CTMS with column pruning and predicate pushdown."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsync import rules
from trialsync.plans.pages.landing import connect_to
from trialsync.sources.paged_query import SOURCE_KEY, RemoteObject, fetch_extracts
from trialsync.sources.schemas import TABLE_SCHEMAS
from trialsync.sources.tables import read_table
from trialsync.storage.files import replace_table
from trialsync.storage.workspace import resolve_output_folder

# Fields required for study creation.
IDENTIFYING_FIELDS = ("id", "name__v", "global_id__sys", "modified_date__v")

# Filters for studies awaiting a CDMS counterpart. A scalar means equality, a list IN, and None IS NULL.
AWAITING_CDMS = {
    "connect_to_vault_cdms__v": False,
    "state__v": rules.ACTIVE_STATE,
    "milestone_master_set__v": rules.CDMS_MILESTONE_SETS,
    "external_id__v": None,
}


def remote_studies() -> RemoteObject:
    """Return the remote CTMS study object, accessed over HTTP, excluding struct fields."""
    study_schema = StructType.fromDDL(TABLE_SCHEMAS["ctms_studies"])
    flat_fields = [
        field for field in study_schema if not isinstance(field.dataType, StructType)
    ]
    return RemoteObject("study__v", StructType(flat_fields), connect_to)


def _has_value(remote: RemoteObject, field: str, expected: object) -> Column:
    if expected is None:
        return F.col(field).isNull()
    # Cast the literals rather than the column so that Spark can still push down the predicate.
    values = expected if isinstance(expected, list | tuple) else [expected]
    return F.col(field).isin(
        [F.lit(value).cast(remote.schema[field].dataType) for value in values]
    )


def query_studies(
    remote: RemoteObject,
    sources: DataFrame,
    output: str,
    *,
    watermark: str,
    fields: Sequence[str] = IDENTIFYING_FIELDS,
    conditions: Mapping[str, object] = AWAITING_CDMS,
    where: str = "true",
    connections: int = 8,
    push_down: bool = True,
) -> DataFrame:
    """Run the :func:`remote_study_query` logic against arbitrary sources and connection types."""
    if not fields or not {*fields, *conditions} <= set(remote.schema.names):
        raise ValueError(f"fields and conditions must be among {remote.schema.names}")
    predicates = [
        _has_value(remote, field, expected) for field, expected in conditions.items()
    ]
    row_filter = reduce(
        and_, [*predicates, F.col("modified_date__v") > watermark, F.expr(where)]
    )
    where_fields = [
        name for name in remote.schema.names if re.search(rf"(?i)\b{name}\b", where)
    ]
    implicit_fields = remote.unasked.names if remote.unasked else ()
    studies, incomplete_extracts = fetch_extracts(
        remote,
        sources,
        [*fields, *where_fields],
        lambda df: df.filter(row_filter).select(
            *implicit_fields, *SOURCE_KEY, *fields, "query_text"
        ),
        connections=connections,
        push_down=push_down,
    )
    replace_table(incomplete_extracts, f"{output}/incomplete_extracts")
    return replace_table(studies, f"{output}/studies")


def remote_study_query(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    watermark: str = rules.FIRST_WATERMARK,
    fields: Sequence[str] = IDENTIFYING_FIELDS,
    conditions: Mapping[str, object] = AWAITING_CDMS,
    where: str = "true",
    connections: int = 8,
    push_down: bool = True,
) -> DataFrame:
    """Query each CTMS in ``feed_requests`` for changed studies, fetching only the required fields.

    The query text is built from ``fields``, ``conditions`` and ``watermark``. ``where`` is an
    additional Spark SQL predicate: the parts that the remote system supports are pushed down, and
    the rest is evaluated in Spark. Overwrites ``studies`` and ``incomplete_extracts``; the latter
    lists sources whose pagination did not complete, which contribute no rows. Returns the studies,
    each with the query that fetched it.
    """
    sources = read_table(spark, source, "feed_requests").filter(
        "feed = 'study_changes'"
    )
    return query_studies(
        remote_studies(),
        sources.drop("query"),
        resolve_output_folder(spark, output),
        watermark=watermark,
        fields=fields,
        conditions=conditions,
        where=where,
        connections=connections,
        push_down=push_down,
    )
