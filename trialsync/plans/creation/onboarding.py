"""Generate study creation requests directly from changed CTMS studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import tidy
from trialsync.operators.increment import sync_increment
from trialsync.operators.joins import join_lookup
from trialsync.plans.creation.reconcile import mark_registered
from trialsync.plans.creation.requests import request_body
from trialsync.plans.studies.sync import pending_studies
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_lines, write_table
from trialsync.storage.sync_state import Run, SyncState
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import materialize, resolve_output_folder


def _with_onboarding_decision(
    changed_studies: DataFrame, cdms_studies: DataFrame, requested_names: DataFrame
) -> DataFrame:
    studies = pending_studies(changed_studies, rules.IRT_PARTNERS).select(
        "id",
        tidy("name__v").alias("study_master_name"),
        tidy("external_id__v").alias("external_id"),
        F.col("organization_names").alias("study_class"),
        "modified_date__v",
        ((tidy("name__v") != "") & (tidy("global_id__sys") != "")).alias("identified"),
    )
    min_id_by_name = (
        studies.filter("identified")
        .groupBy("study_master_name")
        .agg(F.min("id").alias("first"))
    )
    decision = (
        F.when(~F.col("identified"), "REJECT")
        .when(F.col("in_registry"), "REGISTERED")
        .when(F.col("requested"), "REQUESTED_BEFORE")
        .when(F.col("id") != F.col("first"), "SAME_NAME")
        .otherwise("REQUEST")
    )
    flagged_studies = mark_registered(
        join_lookup(studies, min_id_by_name, ["study_master_name"]), cdms_studies
    )
    requested_lookup = requested_names.withColumn("requested", F.lit(True))
    flagged_studies = join_lookup(
        flagged_studies, requested_lookup, ["study_master_name"]
    )
    return flagged_studies.select(
        *studies.drop("identified").columns, decision.alias("decision")
    )


def study_onboarding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fallback: str = rules.FIRST_WATERMARK,
    organization: str = rules.SPONSOR,
) -> DataFrame:
    """Run the incremental study sync and build creation requests without an intermediate CSV file.

    The decision is REQUEST unless the study lacks an identifier (REJECT), or its name exists in
    CDMS (REGISTERED), was requested by an earlier run (REQUESTED_BEFORE), or duplicates that of a
    study with a smaller id in this run (SAME_NAME). Writes this run's partition of ``requests`` and
    ``not_requested``, appends to ``requested_names``, and only then advances the watermark in
    ``state``.
    """
    output = resolve_output_folder(spark, output)
    studies = read_table(spark, source, "ctms_studies")
    is_request = F.col("decision") == "REQUEST"
    requested_names_log = AppendLog(spark, f"{output}/requested_names")

    def select_increment(run: Run) -> DataFrame:
        changed_studies = studies.filter(
            F.col("modified_date__v") > run.watermark_before
        )
        requested_names = requested_names_log.read(
            "study_master_name string", before=run.run_no
        )
        return materialize(
            _with_onboarding_decision(
                changed_studies,
                read_table(spark, source, "cdms_studies"),
                requested_names,
            )
        )

    def export_increment(rows: DataFrame, run: Run) -> None:
        requests = rows.filter(is_request).withColumn(
            "organization_name", F.lit(organization)
        )
        partition_dir = f"run_no={run.run_no}"
        write_lines(
            requests.select(request_body()),
            "body",
            f"{output}/requests/{partition_dir}",
        )
        write_table(rows.filter(~is_request), f"{output}/not_requested/{partition_dir}")
        requested_names_log.append(requests.select("study_master_name"), run.run_no)

    decisions, _ = sync_increment(
        SyncState(spark, f"{output}/state", fallback),
        select_increment,
        export_increment,
    )
    return decisions.select("id", "study_master_name", "study_class", "decision")
