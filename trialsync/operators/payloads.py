"""Batch template rows into bulk-import request payloads of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trialsync import rules
from trialsync.functions.template import alias_to_cdms_headers
from trialsync.operators.running import GroupOrder, running_sum
from trialsync.storage.files import csv_line, empty_dataframe, string_schema


def assign_batch_numbers(
    rows: DataFrame, order: GroupOrder, batch_size: int, only: Column | None = None
) -> DataFrame:
    """Add ``batch_no``, starting at 1 in each group. Only a group's last batch may be partial.

    Rows that do not satisfy the ``only`` condition get a null ``batch_no``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    only = F.lit(True) if only is None else only
    counted = order.scan(rows, rows_before=running_sum(only.cast("int")).exclusive())
    batch_no = F.when(only, F.expr(f"int(rows_before div {batch_size:d} + 1)"))
    return counted.withColumn("batch_no", batch_no).drop("rows_before")


def build_batch_payloads(rows: DataFrame, group_col: str, order: str) -> DataFrame:
    """Return one row per batch with its user count, ``order`` range and JSON ``payload``."""
    return rows.groupBy(group_col, "batch_no").agg(
        F.count("*").alias("user_count"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        json_body(order).alias("payload"),
    )


def json_body(order: str) -> Column:
    """Aggregate a batch into a JSON import body that appends to existing site and country access."""
    append_flag = F.lit(True).alias("append_site_country_access")
    return F.to_json(F.struct(append_flag, _collect_sorted_users(order).alias("users")))


def csv_body(order: str) -> Column:
    """Aggregate a batch into CSV text in the template format."""
    return template_text(_collect_sorted_users(order))


def template_text(users: Column) -> Column:
    """Render an array of users as CSV text with the template header."""
    header = F.lit(",".join(rules.TEMPLATE_HEADERS))
    return F.concat_ws("\n", header, F.transform(users, csv_line), F.lit(""))


def parse_payload_users(payload_col: str) -> Column:
    """Parse the users in a JSON payload into structs with the template headers as field names."""
    user_schema = string_schema(rules.TEMPLATE_HEADERS)
    return F.from_json(payload_col, StructType().add("users", ArrayType(user_schema)))[
        "users"
    ]


def read_payloads(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the folders recursively, returning one ``request`` per line.

    ``run_no`` is parsed from the file path and defaults to 0.
    """
    if not folders:
        return empty_dataframe(spark, "request string, run_no int")
    run_no = F.regexp_extract(
        "_metadata.file_path", r"/run_no=(\d+)/[^/]+$", 1
    ).try_cast("int")
    lines = spark.read.text(list(folders), recursiveFileLookup=True)
    return lines.select(
        F.col("value").alias("request"), F.zeroifnull(run_no).alias("run_no")
    )


def _collect_sorted_users(order: str) -> Column:
    entry = F.struct(order, F.struct(*alias_to_cdms_headers()).alias("user"))
    return F.sort_array(F.collect_list(entry))["user"]
