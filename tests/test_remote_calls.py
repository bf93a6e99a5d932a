"""Tests that tasks making remote calls keep memory usage bounded. Payloads are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from trialsync.operators.remote_calls import map_calls


def test_requests_are_deserialized_in_small_batches(spark):
    def process_partition(requests):
        tracemalloc.start()
        ids = [request["id"] for request in requests]
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        # Exclude the Arrow batch itself, which arrives as a single buffer before any conversion.
        yield {"ids": ids, "peak": peak_bytes - len(ids) * 10_000}

    requests_df = spark.range(2001, numPartitions=1).withColumn(
        "body", F.lit("x" * 10_000)
    )
    result = map_calls(
        requests_df, process_partition, "ids array<long>, peak long"
    ).first()
    assert result.ids == list(range(2001))
    assert result.peak < 2_000_000


def test_large_responses_are_flushed_incrementally(spark):
    def process_partition(requests):
        # Arrow imports pandas on its first conversion, so trigger that before measuring memory.
        pa.array([""])
        tracemalloc.start()
        for request in requests:
            _, peak_bytes = tracemalloc.get_traced_memory()
            yield request | {
                "body": "x" * (500_000 + request["id"]),
                "peak": peak_bytes,
            }
        tracemalloc.stop()

    responses_df = map_calls(
        spark.range(101, numPartitions=1),
        process_partition,
        "id long, body string, peak long",
    )
    rows = responses_df.select("id", F.length("body"), "peak").collect()
    assert [row[:2] for row in rows] == [(n, 500_000 + n) for n in range(101)]
    assert rows[-1].peak < 10_000_000
