"""Parse the recorded study creation API calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.sources.responses import parse_responses


def parse_calls(calls: DataFrame) -> DataFrame:
    """Add ``fault``, ``session_expired`` and ``match_count`` (studies returned) to each call."""
    parsed = parse_responses(calls, "study_masters array<string>")
    match_count = F.when(
        F.col("http_status") == 200, F.array_size("response.study_masters")
    )
    return parsed.select(
        *calls.columns,
        "fault",
        F.col("fault").eqNullSafe("SESSION_EXPIRED").alias("session_expired"),
        F.zeroifnull(match_count).alias("match_count"),
    )
