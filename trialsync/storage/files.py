"""File sinks. Each overwrites the dataset at its path, so rerunning a job is idempotent."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialsync.storage.drafts import Draft, resolve_published_path

Schema = StructType | str

# RFC 4180, preserving whitespace and line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row = F.lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(1).filter("false").select(row).select("row.*")


def string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps don't recompute it."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but an interrupted write leaves the old table intact."""
    with Draft(df.sparkSession, path) as draft:
        df.write.parquet(draft.path, mode="append")
        draft.replace(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame, path: str, should_publish: Callable[[], bool] = lambda: True
) -> None:
    """Replace a CSV snapshot. After a crash at any point, readers see the old one or the new one.

    ``should_publish`` is called after the write; if it returns False, the old snapshot is kept.
    """
    with Draft(df.sparkSession, path) as draft:
        write_csv_files(df, draft.path)
        if should_publish():
            draft.replace(path)


def write_csv_files(df: DataFrame, path: str) -> None:
    """Append CSV files to a folder, each with a header. Field values are preserved exactly."""
    if len(df.columns) == 1:
        # A single null would produce a blank line, which readers skip. An empty string is quoted.
        df = df.fillna("")
    df.write.options(maxRecordsPerFile=0, **_CSV_OPTIONS).mode("append").csv(path)


def csv_line(record: Column) -> Column:
    """Serialize a struct as :func:`write_csv` would, without the line terminator."""
    return F.to_csv(record, {name: str(value) for name, value in _CSV_OPTIONS.items()})


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_csv` as strings, with '' for empty fields.

    ``columns`` are the headers in file order, followed by any partition columns.
    """
    reader = spark.read.options(multiLine=True, **_CSV_OPTIONS)
    return reader.csv(
        resolve_published_path(spark, path), string_schema(columns)
    ).fillna("")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as lines of text, such as JSON request bodies."""
    df.select(column).write.mode("overwrite").text(path)
