"""Read corpus tables from a source directory, where each is stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, labels, pages, embeddings or conversations."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if the DataFrame has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
