"""Streaming jobs that consume the person change feed."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import build_import_columns, build_template_columns
from trialsync.operators.persons import (
    Directories,
    import_fields,
    select_site_staff,
    with_study_and_site,
)
from trialsync.sources.tables import stream_table
from trialsync.storage.clustered import ClusteredTable
from trialsync.storage.versioned import AppendLog, MergedTable
from trialsync.storage.workspace import materialize, resolve_output_folder
from trialsync.streaming.runner import run_foreach_batch

_SITE_KEY = ("study__clin", "site__clin")
_STAFFING_SCHEMA = "study__clin string, assignment_count bigint, active_assignments bigint, staffed_sites bigint"


def stream_person_template(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append exactly one template line to ``template_lines`` for each site staff change.

    Changes are deduplicated within each batch and then anti-joined against the output table.
    Stateful deduplication would retain every change ID indefinitely and shuffle all duplicates of
    a change to a single task. Returns only the columns that vary between lines.
    """
    output = resolve_output_folder(spark, output)
    directories = Directories.read(spark, source)
    log = AppendLog(spark, f"{output}/template_lines")

    def build_template_lines(changes: DataFrame) -> DataFrame:
        staff = select_site_staff(changes, directories, role_map).distinct()
        staff = with_study_and_site(staff, directories)
        lines = staff.select("change_id", "id", *build_import_columns(role_map))
        return lines.select("change_id", "id", *build_template_columns(constants))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = build_template_lines(batch)
        if log.committed(before=batch_id):
            # Change IDs increase over time, so this filter skips most earlier batches' files.
            min_change_id = batch.agg(F.min("change_id")).first()[0]
            existing_lines = log.read(lines.schema, before=batch_id).filter(
                F.col("change_id") >= min_change_id
            )
            lines = lines.join(existing_lines, "change_id", "left_anti")
        log.append(lines, batch_id)

    changes = stream_table(spark, source, "study_persons", files_per_batch).select(
        *import_fields()
    )
    run_foreach_batch(changes, output, process_batch)
    return log.read(build_template_lines(changes).schema).select(
        "change_id",
        "id",
        "user_name",
        "activation_date",
        "study",
        "site_access",
        "study_role",
    )


def _get_assignment_changes(
    batch: DataFrame, assignments: ClusteredTable, batch_id: int
) -> DataFrame:
    """Return new or updated assignments with their new (``post``) and old (``old_post``) values."""
    assignment = F.struct(
        "change_id",
        "study__clin",
        "site__clin",
        F.col("state__v").eqNullSafe(rules.ACTIVE_STATE).alias("active"),
    )
    incoming = batch.groupBy("id").agg(F.max_by(assignment, "change_id").alias("post"))
    existing = assignments.read(
        incoming.schema, batch_id, keys=incoming.select("id")
    ).toDF("id", "old_post")
    is_newer = F.col("old_post").isNull() | (
        F.col("post.change_id") > F.col("old_post.change_id")
    )
    return incoming.join(existing, "id", "left").filter(is_newer)


def _compute_site_deltas(assignment_changes: DataFrame) -> DataFrame:
    """Compute count deltas per site: +1 for an assignment's new version, -1 for its old one."""

    def build_delta(struct_name: str, sign: int) -> Column:
        return F.struct(
            *(f"{struct_name}.{name}" for name in _SITE_KEY),
            F.lit(sign).alias("assignment_count"),
            F.when(F.col(f"{struct_name}.active"), sign)
            .otherwise(0)
            .alias("active_assignments"),
        )

    deltas = assignment_changes.select(
        F.inline(F.array(build_delta("post", 1), build_delta("old_post", -1)))
    )
    return _sum_counts_by_key(_SITE_KEY, deltas.dropna(subset="study__clin"))


def _compute_study_deltas(
    site_deltas: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Convert site deltas to study deltas.

    ``staffed_sites`` changes when a site gains its first active assignment or loses its last.
    """
    previous = previous_counts.select(
        *_SITE_KEY, F.col("active_assignments").alias("were_active")
    )
    previous_active_count = F.zeroifnull("were_active")
    is_staffed = (previous_active_count + F.col("active_assignments") > 0) & F.col(
        "site__clin"
    ).isNotNull()
    staffed_delta = (
        is_staffed.cast("bigint") - (previous_active_count > 0).cast("bigint")
    ).alias("staffed_sites")
    deltas = site_deltas.join(previous, list(_SITE_KEY), "left")
    return deltas.select(
        "study__clin", "assignment_count", "active_assignments", staffed_delta
    )


def _sum_counts_by_key(key: Sequence[str], counts: DataFrame) -> DataFrame:
    """Sum the count columns by key, dropping keys whose sums are all zero."""
    count_columns = counts.drop(*key).columns
    sums = counts.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in count_columns))


def staffing_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of assignment, active assignment and staffed site counts per study."""
    return MergedTable(
        spark, f"{output}/staffing", partial(_sum_counts_by_key, ["study__clin"])
    )


def stream_study_staffing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the ``staffing`` table as assignments start, move and end.

    Each batch is compared with the current ``posts`` files that cover its IDs, and only the deltas
    are merged into ``site_counts`` and ``staffing``. Returns the ``staffing`` table.
    """
    output = resolve_output_folder(spark, output)
    assignments = ClusteredTable(spark, f"{output}/posts", "id")
    site_counts = MergedTable(
        spark, f"{output}/site_counts", partial(_sum_counts_by_key, _SITE_KEY)
    )
    staffing = staffing_table(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        assignment_changes = materialize(
            _get_assignment_changes(batch, assignments, batch_id)
        )
        site_deltas = _compute_site_deltas(assignment_changes)
        previous_counts = site_counts.read(
            site_deltas.schema, batch_id, keys=site_deltas.select(*_SITE_KEY)
        )
        staffing.merge(_compute_study_deltas(site_deltas, previous_counts), batch_id)
        site_counts.merge(site_deltas, batch_id)
        assignments.upsert(assignment_changes.drop("old_post"), batch_id)

    changes = stream_table(spark, source, "study_persons", files_per_batch)
    run_foreach_batch(
        changes.select("id", "change_id", *_SITE_KEY, "state__v"), output, process_batch
    )
    return staffing.read(_STAFFING_SCHEMA)
