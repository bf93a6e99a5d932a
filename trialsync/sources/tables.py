"""Read raw tables, each stored in the source folder as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def table_stamp(spark: SparkSession, source: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(reader.load(f"{source}/{name}.parquet").agg(fingerprint).first()[0])


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{source}/{{{name}.parquet}}")
