"""Match study-creation calls to the subsequent registry lookups that verify them."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.followers import with_min_follower, assign_time_slots
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import latest
from trialsync.sources.calls import parse_calls
from trialsync.sources.tables import stream_table
from trialsync.storage.versioned import AppendLog, MergedTable
from trialsync.storage.workspace import resolve_output_folder
from trialsync.streaming.runner import run_foreach_batch

_STUDY_KEY = ("file_id", "study_master_name")
_MATCH_SCHEMA = """
    call_id bigint, file_id bigint, study_master_name string, verify_call_id bigint,
    outcome string, batch_id bigint
"""


def _match_verification_calls(slotted_df: DataFrame) -> DataFrame:
    verification = F.struct("call_id", "session_expired", "found")
    outcome = (
        F.when(
            F.col("session_expired") | F.col("follower.session_expired"),
            "SESSION_EXPIRED",
        )
        .when(F.col("follower").isNull(), "UNCONFIRMED")
        .when(F.col("follower.found"), "VERIFIED")
        .when(F.col("http_status") == 200, rules.CREATED_NOT_FOUND)
        .otherwise(rules.REQUEST_FAILED)
    )
    return with_min_follower(slotted_df, _STUDY_KEY, verification).select(
        "call_id",
        *_STUDY_KEY,
        F.col("follower.call_id").alias("verify_call_id"),
        outcome.alias("outcome"),
    )


def match_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of creation outcomes, which keeps the latest batch's row for each call."""
    return MergedTable(
        spark, f"{output}/matches", partial(latest, key=["call_id"], order="batch_id")
    )


def stream_create_verify_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_seconds: int = 60,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each creation call to the lookup that follows it, and flag unconfirmed creations.

    A stream-stream join would drop late calls and delay unmatched ones. Instead, each batch is
    appended to ``calls``, and creations close in time to its calls are rematched in ``matches``. A
    creation is UNCONFIRMED until its lookup arrives. Returns the latest outcome of each creation.
    """
    output = resolve_output_folder(spark, output)
    call_log = AppendLog(spark, f"{output}/calls")
    matches = match_table(spark, output)

    def with_time_slots(calls_df: DataFrame) -> DataFrame:
        return assign_time_slots(
            calls_df, "called_at", F.col("call_kind") == "verify", within_seconds
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slotted_df = with_time_slots(call_log.append(batch_df, batch_id))
        if call_log.committed(before=batch_id):
            # Calls in one slot are less than 2 * within_seconds apart, so older files are skipped.
            min_called_at = slotted_df.agg(F.min("called_at").cast("string")).first()[0]
            cutoff = F.lit(min_called_at).cast("timestamp_ntz") - timedelta(
                seconds=2 * within_seconds
            )
            history_df = call_log.read(batch_df.schema, batch_id).filter(
                F.col("called_at") >= cutoff
            )
            slots_df = slotted_df.select(*_STUDY_KEY, "slot").distinct()
            slotted_df = slotted_df.unionByName(
                join_lookup(
                    with_time_slots(history_df), slots_df, slots_df.columns, "left_semi"
                )
            )
        outcomes_df = _match_verification_calls(slotted_df)
        matches.merge(
            outcomes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    calls_df = stream_table(spark, source, "create_calls", files_per_batch)
    calls_df = parse_calls(calls_df.filter(F.col("call_kind").isin("create", "verify")))
    calls_df = calls_df.withColumn("found", F.col("match_count") > 0).drop(
        "body", "fault", "match_count"
    )
    run_foreach_batch(calls_df, output, process_batch)
    return matches.read(_MATCH_SCHEMA).drop("batch_id")
