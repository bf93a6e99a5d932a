"""Split CSV files into ranges for parallel parsing, with support for multiline fields.

A range consists of whole physical lines, so it starts either at a record boundary or inside a
quoted field, and only the preceding text determines which. Three passes over the ranges resolve
this without any task reading more than one range plus one record:

1. Compute each range's ending quote state for both possible starting states. A prefix scan composes
   these state transitions.
2. Compute the number of records that start in each range, their field counts, and the fragments at
   the range boundaries. A prefix sum numbers the records, and fragments with the same record number
   are concatenated.
3. Emit the records that start in each range.

A ranges DataFrame has the file-level columns, including ``file_id``, plus a zero-based
``range_no``, ``text``, and ``whole`` (whether the range covers the entire file).
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trialsync.functions import csv_text
from trialsync.operators.rows import compute_once
from trialsync.session import get_csv_range_bytes, get_shuffle_partitions
from trialsync.storage.task_files import resolve_filesystem
from trialsync.storage.workspace import materialize

_RANGE_KEY = ["file_id", "range_no"]


def split_contents_into_ranges(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` column into ranges. Null content yields one null range."""
    range_size = get_csv_range_bytes(files.sparkSession)
    content = F.col("content")
    range_pattern = rf"(?s)(?!\z).{{0,{range_size - 1}}}+[^\n]*+\n?+"
    texts = F.when(
        F.octet_length(content) > range_size,
        F.regexp_extract_all(content, F.lit(range_pattern), 0),
    ).otherwise(F.array(content))
    split_files = compute_once(files, _texts=texts).withColumn(
        "whole", F.size("_texts") == 1
    )
    ranges = F.posexplode("_texts").alias("range_no", "text")
    return split_files.select(*files.drop("content").columns, "whole", ranges)


def read_ranges(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read a folder's plain UTF-8 files as ranges, with each task reading by byte offset.

    Each file, regardless of size, is identified by ``file_name`` and a ``file_id`` hashed from it.
    Invalid UTF-8 bytes are replaced with U+FFFD. Empty files are skipped.
    """
    range_size = get_csv_range_bytes(spark)
    file_name = F.substring_index("path", "/", -1)
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    last_range_no = F.expr(f"int(greatest(length - 1, 0) div {range_size})")
    ranges = files.select(
        "path",
        F.shiftrightunsigned(F.xxhash64(file_name), 1).alias("file_id"),
        file_name.alias("file_name"),
        (F.col("length") <= range_size).alias("whole"),
        F.explode(F.sequence(F.lit(0), last_range_no)).alias("range_no"),
    )

    def read_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = zip(batch["path"].to_pylist(), batch["range_no"].to_pylist())
            for row_index, (path, range_no) in enumerate(locations):
                text = _read_lines_in_range(
                    path, range_no * range_size, (range_no + 1) * range_size
                )
                yield batch.slice(row_index, 1).append_column("text", pa.array([text]))

    schema = ranges.withColumn("text", F.lit("")).schema
    return (
        ranges.repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_text, schema)
        .drop("path")
    )


def _read_lines_in_range(uri: str, start: int, end: int) -> str:
    filesystem, path = resolve_filesystem(uri)
    with io.BufferedReader(filesystem.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(end - start + 1)
        lines = stream.read(end - stream.tell())
        if lines and not lines.endswith(b"\n"):
            lines += stream.readline()
    return lines.decode(errors="replace")


def split_ranges(ranges: DataFrame) -> DataFrame:
    """Replace each range's text with the ``lines`` (header or complete records) that start in it.

    Adds ``lines_before`` and the file-level columns ``line_count``, ``header_line``, ``widest``
    (maximum field count) and ``ends_open``. Fragments are not merged for a file that ends inside
    quotes, so an unclosed quote never pulls the rest of the file into a single record.
    """
    repartitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), *_RANGE_KEY
    )
    texts = repartitioned.select(*_RANGE_KEY, "text")
    # The join hints shuffle the small metadata rows to the text partitions. Otherwise Spark might
    # broadcast the text to a single task.
    quote_states = _with_quote_states(texts).hint("shuffle_hash")
    layout = materialize(
        _layout(_with_line_fragments(texts.join(quote_states, _RANGE_KEY)))
    ).hint("shuffle_hash")
    lines = F.concat("closed_lines", F.array_compact(F.array("last_line")))
    return _with_line_fragments(repartitioned.join(layout, _RANGE_KEY)).select(
        *ranges.drop("text").columns,
        lines.alias("lines"),
        "lines_before",
        "line_count",
        "header_line",
        "widest",
        "ends_open",
    )


def _prefix_quote_state(in_quotes: Column) -> Column:
    """Prefix the text with a character that puts the parser in the range's starting state."""
    prefix = F.when(in_quotes, '"').when(F.col("range_no") > 0, "\n").otherwise("")
    return F.concat(prefix, "text")


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Compute quote states: ``starts_inside`` and ``ends_inside`` per range, ``ends_open`` per file.

    A two-state transition preserves the state, toggles it, or resets it to a constant. The state
    after a range is therefore that of the last reset, flipped once for each subsequent toggle.
    """
    transitions = compute_once(
        ranges,
        from_outside=csv_text.has_unclosed_quote(_prefix_quote_state(F.lit(False))),
        from_inside=csv_text.has_unclosed_quote(_prefix_quote_state(F.lit(True))),
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    range_window = Window.partitionBy("file_id").orderBy("range_no")
    toggle_count = F.count_if(from_outside & ~from_inside).over(range_window)
    reset_offset = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("swaps")
    )
    flips = F.zeroifnull(
        F.last(reset_offset, ignorenulls=True).over(range_window)
    ) + F.col("swaps")
    return (
        transitions.withColumn("swaps", toggle_count)
        .withColumn("ends_inside", flips % 2 == 1)
        .select(
            *_RANGE_KEY,
            F.lag("ends_inside", 1, False).over(range_window).alias("starts_inside"),
            "ends_inside",
            F.max_by("ends_inside", "range_no").over(_file_window()).alias("ends_open"),
        )
    )


def _with_line_fragments(ranges: DataFrame) -> DataFrame:
    """Add ``head`` (continuation of an earlier line), ``closed_lines`` and an unfinished ``tail``."""
    starts_inside = F.col("starts_inside")
    segments = F.col("_pieces")
    offset = starts_inside.cast("int")
    has_tail = F.col("ends_inside") & (F.size(segments) > offset)
    closed_lines = F.slice(
        segments, offset + 1, F.size(segments) - offset - has_tail.cast("int")
    )
    return compute_once(
        compute_once(
            ranges, _pieces=csv_text.split_records(_prefix_quote_state(starts_inside))
        ),
        head=F.when(starts_inside, F.substr(F.get(segments, 0), F.lit(2))),
        closed_lines=closed_lines,
        tail=F.when(has_tail, F.try_element_at(segments, F.lit(-1))),
    )


def _layout(ranges: DataFrame) -> DataFrame:
    """Return per-range metadata: the line offset and any ``last_line`` that extends past the range."""
    started_line_count = F.size("closed_lines") + F.col("tail").isNotNull().cast("int")
    range_window = Window.partitionBy("file_id").orderBy("range_no")
    summaries = materialize(
        ranges.select(
            *_RANGE_KEY,
            "starts_inside",
            "ends_inside",
            "ends_open",
            *(
                F.when(~F.col("ends_open"), F.col(name)).alias(name)
                for name in ("head", "tail")
            ),
            started_line_count.alias("started"),
            F.get("closed_lines", 0).alias("first_line"),
            F.array_max(F.transform("closed_lines", csv_text.field_count)).alias(
                "widest"
            ),
        )
    )
    line_offsets = summaries.select(
        *_RANGE_KEY,
        (F.sum("started").over(range_window) - F.col("started")).alias("lines_before"),
    )
    with_offsets = summaries.join(line_offsets, _RANGE_KEY)
    first_line = F.coalesce("first_line", "last_line")
    max_field_count = F.greatest("widest", csv_text.field_count(F.col("last_line")))
    return (
        with_offsets.drop("head", "tail")
        .join(_merge_line_fragments(with_offsets), _RANGE_KEY, "left")
        .withColumn("header_line", F.when(F.col("lines_before") == 0, first_line))
        .withColumns(
            {
                "header_line": F.max("header_line").over(_file_window()),
                "line_count": F.sum("started").over(_file_window()),
                "widest": F.max(max_field_count).over(_file_window()),
            }
        )
        .drop("started", "first_line")
    )


def _merge_line_fragments(summaries: DataFrame) -> DataFrame:
    fragments = summaries.selectExpr(
        *_RANGE_KEY,
        "stack(2, lines_before, head, lines_before + started, tail) AS (line_no, fragment)",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("range_no", "fragment")))[
        "fragment"
    ]
    return (
        fragments.dropna(subset="fragment")
        .groupBy("file_id", "line_no")
        .agg(
            F.min("range_no").alias("range_no"),
            F.array_join(sorted_fragments, "").alias("last_line"),
        )
        .drop("line_no")
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id")
