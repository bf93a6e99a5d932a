"""Parse uploaded CSV files of any size, each with its own schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trialsync.functions import csv_text
from trialsync.operators.rows import compute_once
from trialsync.sources.csv_ranges import split_contents_into_ranges, split_ranges
from trialsync.storage.workspace import stage


def parse_files(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` column into ranges and parse them with :func:`parse_ranges`."""
    return parse_ranges(split_contents_into_ranges(files))


def parse_ranges(ranges: DataFrame) -> DataFrame:
    """Return one row per range, with its raw data ``records`` and their offset, ``records_before``.

    Every row also has its file's ``header``, ``record_count`` and ``defect``. The defect is null
    for a readable file, otherwise MISSING, NO_HEADER, OPEN_QUOTE or WIDE_RECORD; a file with a
    defect has null header and records. The source is scanned once. Single-range files do not
    depend on other ranges, so they are parsed during that scan without a shuffle.
    """
    metadata_cols = ranges.drop("whole", "text").columns
    is_whole_file = F.col("whole")
    first_pass = _validate_and_parse(
        _split_whole_files(ranges), *metadata_cols, "whole", "text"
    )
    first_pass = first_pass.withColumn("text", F.when(~is_whole_file, F.col("text")))
    observation = Observation()
    staged = stage(
        first_pass.observe(observation, F.count_if(~is_whole_file).alias("parts"))
    )
    parsed = staged.filter(is_whole_file).drop("whole", "text")
    if not observation.get["parts"]:
        return parsed
    partial_ranges = split_ranges(
        staged.filter(~is_whole_file).select(*metadata_cols, "text")
    )
    return parsed.unionByName(_validate_and_parse(partial_ranges, *metadata_cols))


def _split_whole_files(ranges: DataFrame) -> DataFrame:
    """Compute the same columns as :func:`split_ranges` for ranges that span a whole file."""
    text = F.when(F.col("whole"), F.col("text"))
    return compute_once(
        compute_once(ranges, lines=csv_text.split_records(text)),
        lines_before=F.lit(0).cast("bigint"),
        line_count=F.array_size("lines").cast("bigint"),
        header_line=F.get("lines", 0),
        widest=F.array_max(F.transform("lines", csv_text.field_count)),
        ends_open=csv_text.has_unclosed_quote(text),
    )


def _validate_and_parse(ranges: DataFrame, *keep_cols: str) -> DataFrame:
    lines = F.col("lines")
    line_offset = F.col("lines_before")
    header = F.transform(csv_text.split_fields(F.col("header_line")), csv_text.unquote)
    defect = (
        F.when(lines.isNull(), "MISSING")
        .when(F.col("line_count") == 0, "NO_HEADER")
        .when(F.col("ends_open"), "OPEN_QUOTE")
        .when(F.col("widest") > F.size("_header"), "WIDE_RECORD")
    )
    records = F.slice(lines, F.when(line_offset == 0, 2).otherwise(1), F.size(lines))
    return compute_once(ranges, _header=header).select(
        *keep_cols,
        defect.alias("defect"),
        F.when(defect.isNull(), F.col("_header")).alias("header"),
        F.when(defect.isNull(), F.col("line_count") - 1).alias("record_count"),
        F.greatest(line_offset - 1, F.lit(0)).alias("records_before"),
        F.when(defect.isNull(), records).alias("records"),
    )


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Return one row per parsed file, without its records."""
    return parsed.filter("range_no = 0").drop("range_no", "records_before", "records")


def missing_headers(headers: Sequence[str]) -> Column:
    """Return the ``headers`` missing from a parsed file, in the given order; null if unreadable."""
    return F.array_except(F.lit(list(headers)).cast("array<string>"), "header")


def explode_file_records(
    parsed: DataFrame, columns: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Explode parsed files into one row per data record.

    Each row has ``file_id``, ``keep_cols``, a 1-based ``record_no`` and the requested columns.
    ``columns`` maps column names to exact headers. Missing columns, missing fields and null
    markers become ''; all other values are kept as unmodified strings. A file without records
    yields one row with a null ``record_no``, so the same pass can feed file-level reports.
    """
    positions = F.transform(
        F.lit(list(columns.values())),
        lambda header: F.array_position("header", header).cast("int") - 1,
    )
    has_no_records = F.col("records").isNull() | (F.col("record_count") == 0)
    parsed = parsed.filter(
        (F.array_size("records") > 0) | (has_no_records & (F.col("range_no") == 0))
    )
    records = compute_once(parsed, positions=positions).select(
        "file_id",
        *keep_cols,
        "positions",
        "records_before",
        F.posexplode_outer("records").alias("index", "record"),
    )
    records = compute_once(records, fields=csv_text.split_fields(F.col("record")))
    raw_values = F.transform(
        "positions", lambda position: csv_text.unquote(F.get("fields", position))
    )
    return compute_once(
        records, cells=F.transform(raw_values, csv_text.cell_value)
    ).selectExpr(
        "file_id",
        *keep_cols,
        "records_before + index + 1 AS record_no",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(columns)),
    )
