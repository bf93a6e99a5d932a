"""Incremental person sync that reads newly landed changes instead of the full feed history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import (
    build_import_columns,
    build_template_columns,
    alias_to_cdms_headers,
)
from trialsync.operators.persons import (
    Directories,
    import_fields,
    select_site_staff,
    with_study_and_site,
)
from trialsync.operators.rows import latest
from trialsync.sources.tables import read_table, table_stamp
from trialsync.storage.bucketed import StoredLookup
from trialsync.storage.clustered import DEFAULT_ROWS_PER_FILE, ClusteredTable
from trialsync.storage.drafts import Draft
from trialsync.storage.files import empty_dataframe, write_csv, write_table
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import resolve_output_folder, stage

_VERSION_COLUMNS = ["id", "change_id", "landed_at"]


def version_table(
    spark: SparkSession, output: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> ClusteredTable:
    """Return the table of each assignment's latest ``change_id``.

    Its index tracks the maximum ``landed_at``, which serves as the ingestion watermark.
    """
    max_landed_at = F.max("landed_at").alias("last_landed_at")
    return ClusteredTable(
        spark, f"{output}/versions", "id", rows_per_file, [max_landed_at]
    )


def newer_changes(changes: DataFrame, versions: ClusteredTable) -> DataFrame:
    """Return the latest change for each assignment whose stored version is older or missing.

    Changes are filtered on the table's ``landed_at`` watermark, a predicate that is pushed down to
    the scan. Changes exactly at the watermark are re-read, then dropped if already stored.
    """
    index = versions.index()
    if index is not None and (
        max_landed_at := index.agg(F.max("last_landed_at")).first()[0]
    ):
        watermark = F.lit(max_landed_at.isoformat()).cast("timestamp_ntz")
        changes = changes.filter(F.col("landed_at") >= watermark)
    latest_changes = stage(latest(changes, ["id"], F.struct("change_id", "landed_at")))
    stored_versions = versions.read(
        latest_changes.select(*_VERSION_COLUMNS).schema,
        keys=latest_changes.select("id"),
    )
    joined_df = latest_changes.join(
        stored_versions.select("id", F.col("change_id").alias("known")), "id", "left"
    )
    return joined_df.filter("known IS NULL OR change_id > known").drop("known")


def _checkpoint_changes(
    changes: DataFrame, versions: ClusteredTable, path: str
) -> DataFrame:
    """Return :func:`newer_changes` as checkpointed at ``path`` by the first non-empty attempt."""
    spark = changes.sparkSession
    if not Folder(spark, path).exists():
        with Draft(spark, path) as draft:
            if write_table(newer_changes(changes, versions), draft.path).isEmpty():
                return empty_dataframe(spark, changes.schema)
            draft.claim(path)
    return spark.read.schema(changes.schema).parquet(path)


def _stored_directories(
    spark: SparkSession, source: str, folder: str, staff: DataFrame
) -> Directories:
    """Load the studies and sites referenced by ``staff`` from bucketed copies of the tables."""

    def read_referenced_rows(table_name: str, foreign_key: str) -> DataFrame:
        lookup = StoredLookup(spark, f"{folder}/{table_name}", ["id"]).refresh(
            lambda: read_table(spark, source, table_name).select(
                "id", "name__v", "status__v"
            ),
            table_stamp(spark, source, table_name),
        )
        return lookup.matching(staff.select(F.col(foreign_key).alias("id")))

    return Directories(
        pick_lists=read_table(spark, source, "ref_names"),
        studies=read_referenced_rows("ctms_studies", "study__clin"),
        sites=read_referenced_rows("sites", "site__clin"),
    )


def person_sync_indexed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landed_before: str | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    store_directories: bool = False,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
) -> DataFrame:
    """Build the import template from the staff changes that landed since the last run.

    Changes are compared with ``versions``, a table clustered by assignment, so a run reads and
    rewrites only the affected files. Progress is tracked by arrival time, so late-arriving changes
    are included. ``landed_before`` is the exclusive cutoff time for a backfill step. With
    ``store_directories``, studies and sites are bucketed in ``directories`` to avoid shuffling them.

    A run checkpoints its changes in ``taken_changes``, writes its partition of ``template_csv`` and
    then commits ``versions``. A restarted or concurrent run therefore exports the same changes and
    leaves later ones for the next run. Returns the template rows with their assignment ``id``.
    """
    output = resolve_output_folder(spark, output)
    versions = version_table(spark, output, rows_per_file)
    run_no = versions.next_version()
    changes = read_table(spark, source, "study_persons").select(
        *import_fields(), "landed_at"
    )
    if landed_before:
        changes = changes.filter(
            F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz")
        )
    new_changes = _checkpoint_changes(
        changes, versions, f"{output}/taken_changes/run_no={run_no}"
    )

    eligible_changes = new_changes.filter(
        F.col("modified_date__v") > rules.FIRST_WATERMARK
    )
    if store_directories:
        directories = _stored_directories(
            spark, source, f"{output}/directories", eligible_changes
        )
    else:
        directories = Directories.read(spark, source)
    staff = with_study_and_site(
        select_site_staff(eligible_changes, directories, role_map), directories
    )
    import_rows = stage(staff.select("id", *build_import_columns(role_map)))
    template = import_rows.select("id", *build_template_columns(constants))
    if not new_changes.isEmpty():
        write_csv(
            template.select(*alias_to_cdms_headers()),
            f"{output}/template_csv/run_no={run_no}",
        )
        versions.upsert(new_changes.select(*_VERSION_COLUMNS), run_no)
    return template
