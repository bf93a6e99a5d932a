"""Streaming version of the study sync."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.plans.studies.sync import pending_studies
from trialsync.sources.tables import stream_table
from trialsync.storage.workspace import resolve_output_folder
from trialsync.streaming.runner import run_available_now


def stream_study_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming studies that are pending creation in CDMS to the ``studies`` table.

    Each source file is processed exactly once. There is no date-based high-water mark, so changes
    with old, tied or null modification dates are all included. Returns the ``studies`` table.
    """
    output = resolve_output_folder(spark, output)
    study_stream = stream_table(spark, source, "ctms_studies", files_per_batch)
    pending = pending_studies(study_stream, irt_partners)
    path = f"{output}/studies"
    run_available_now(
        pending.writeStream.format("parquet").option("path", path), output
    )
    study_class = F.col("organization_names").alias("study_class")
    stored = spark.read.schema(pending.schema).parquet(path)
    return stored.select(
        "id", "name__v", "global_id__sys", "modified_date__v", study_class
    )
