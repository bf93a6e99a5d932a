"""Parse the study sync's text log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.functions.times import CLOCK_PATTERN, DAY_PATTERN
from trialsync.operators.rows import compute_once

_LOG_PREFIX_PATTERN = (
    rf"\A{DAY_PATTERN} {CLOCK_PATTERN},\d{{3}} \[(?:INFO|WARNING|ERROR)\] "
)
_TIMESTAMP_LENGTH = len("2025-03-01 08:15:00,123")


def parse_log_entries(log: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``connector_id``, ``line_id``, ``logged_at`` and ``message``.

    Truncated lines and continuation lines of multiline messages are dropped.
    """
    lines = compute_once(
        log, prefix=F.regexp_extract("log_line", _LOG_PREFIX_PATTERN, 0)
    )
    timestamp_str = F.replace(
        F.substring("prefix", 1, _TIMESTAMP_LENGTH), F.lit(","), F.lit(".")
    )
    return (
        compute_once(lines, logged_at=timestamp_str.try_cast("timestamp_ntz"))
        .filter(F.col("logged_at").isNotNull())
        .select(
            "connector_id",
            "line_id",
            "logged_at",
            F.substr("log_line", F.length("prefix") + 1).alias("message"),
        )
    )
