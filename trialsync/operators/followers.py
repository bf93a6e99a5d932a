"""Find the minimum value among the events that follow each leading event within a time limit.

A range join would pair every leader with every follower of a hot key. Instead, events are bucketed
into time slots as long as the limit. A leader's range then spans the rest of its own slot and the
start of the next, and two running minima cover both parts without generating any pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.functions.times import seconds_between
from trialsync.operators.joins import join_lookup
from trialsync.operators.running import GroupOrder, running_min


def assign_time_slots(
    events: DataFrame, time_col: str, is_follower: Column, seconds: int
) -> DataFrame:
    """Add each event's time ``slot``, its ``offset`` in the slot (microseconds) and its ``role``.

    Followers are duplicated into the previous slot, as they may be in range of its leaders. Each
    slot can then be processed independently.
    """
    if seconds < 1:
        raise ValueError("the time limit must be at least one second")
    epoch_seconds = seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time_col)
    )
    offset = F.pmod(epoch_seconds, F.lit(seconds))
    roles = F.when(is_follower, F.lit(["same_slot", "next_slot"])).otherwise(
        F.lit(["leader"])
    )
    shift = F.when(F.col("role") == "next_slot", seconds).otherwise(0)
    return events.withColumn("role", F.explode(roles)).withColumns(
        {
            "slot": (epoch_seconds - offset).cast("bigint") - shift,
            "offset": (offset * 10**6).cast("bigint"),
        }
    )


def with_min_follower(
    slotted_events: DataFrame, key: Sequence[str], value: Column
) -> DataFrame:
    """Return leading events with ``follower``, the minimum ``value`` in their inclusive range."""
    time_key = [*key, "slot", "offset"]
    role = F.col("role")
    min_by_time = slotted_events.groupBy(*time_key).agg(
        *(
            F.min(F.when(role == name, value)).alias(name)
            for name in ("same_slot", "next_slot")
        )
    )
    scanned = GroupOrder.of(slotted_events, [*key, "slot"], "offset").scan(
        min_by_time,
        rest_of_slot=running_min(F.col("same_slot")).backwards(),
        start_of_next=running_min(F.col("next_slot")),
    )
    minima = scanned.select(
        *time_key, F.least("rest_of_slot", "start_of_next").alias("follower")
    )
    return join_lookup(slotted_events.filter(role == "leader"), minima, time_key)
