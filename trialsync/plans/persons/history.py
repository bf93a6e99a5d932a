"""Current state and history of person assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.running import GroupOrder, last_non_null, running_count
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.versioned import MergedTable
from trialsync.storage.workspace import resolve_output_folder


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    version = F.struct(*rows.drop("id", "first_landed_at").columns)
    assignments = rows.groupBy("id").agg(
        F.max_by(version, "change_id").alias("version"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    return assignments.select("id", "version.*", "first_landed_at")


def assignment_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of current assignments, with all feed columns.

    Merges keep the entire row with the highest ``change_id`` for each assignment.
    ``first_landed_at`` retains the earliest arrival time.
    """
    return MergedTable(spark, f"{output}/current_assignments", _get_latest_versions)


def merge_person_changes(table: MergedTable, changes: DataFrame) -> DataFrame:
    """Upsert changes and return the merged table. The merge is idempotent and order-independent."""
    return table.merge(changes.withColumn("first_landed_at", F.col("landed_at")))


def person_feed_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the source's person changes into ``current_assignments``, and return that table."""
    table = assignment_table(spark, resolve_output_folder(spark, output))
    return merge_person_changes(table, read_table(spark, source, "study_persons"))


def person_assignment_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 audit history of each assignment's role, site and state.

    Overwrites and returns the ``assignment_history`` table.
    """
    changes = read_table(spark, source, "study_persons")
    order = GroupOrder.of(changes, ["id"], "change_id")
    tracked_attributes = F.struct("team_role__v", "site__clin", "state__v").alias(
        "terms"
    )
    valid_from = F.col("modified_date__v").alias("valid_from")
    versions = order.scan(
        changes.select("id", "change_id", tracked_attributes, valid_from).distinct(),
        previous_terms=last_non_null(F.col("terms")).exclusive(),
        versions_left=running_count().backwards(),
    )
    periods = order.scan(
        order.hold(
            versions.filter(~F.col("terms").eqNullSafe(F.col("previous_terms")))
        ),
        following=last_non_null(F.struct("valid_from", "versions_left"))
        .exclusive()
        .backwards(),
        period_no=running_count(),
    )
    history = periods.select(
        "id",
        F.col("period_no").cast("int"),
        "terms.*",
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
        (F.col("versions_left") - F.zeroifnull("following.versions_left")).alias(
            "versions"
        ),
        F.col("following").isNull().alias("is_current"),
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/assignment_history"
    )
