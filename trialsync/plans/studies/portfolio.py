"""Study portfolio report by partner organization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import is_active, mentions_irt_partner
from trialsync.functions.text import normalise_names
from trialsync.operators.rows import compute_once
from trialsync.sources.tables import read_table


def organization_portfolio(
    spark: SparkSession,
    source: str,
    *,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS
) -> DataFrame:
    """Count studies per organization, and flag the name variants that match the IRT partner rule."""
    studies = compute_once(
        read_table(spark, source, "ctms_studies"),
        partners=normalise_names("organization_names.data.name__v"),
    )
    partnerships = studies.select(
        is_active().alias("active"), (F.size("partners") == 1).alias("sole"), "partners"
    ).select("active", "sole", F.explode("partners").alias("organization"))
    return (
        partnerships.groupBy("organization")
        .agg(
            F.count("*").alias("study_count"),
            F.count_if("active").alias("active_study_count"),
            F.count_if("sole").alias("sole_partner_count"),
        )
        .withColumn(
            "is_irt_partner", mentions_irt_partner("organization", irt_partners)
        )
    )
