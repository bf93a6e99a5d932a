"""Make remote calls from Spark tasks and stream the responses back as rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Each row may hold a full response body, so flush a batch when it reaches either limit.
_ROWS_PER_BATCH = 256
_CHARACTERS_PER_BATCH = 2 << 20

# Requests use several times more memory as Python objects, so convert them in small slices.
_REQUESTS_PER_SLICE = 32

# Row id layout: Spark's row number in the low 33 bits, 11 bits of partition id, then the wave.
_WAVE_SHIFT = 44
MAX_CONNECTIONS = 2048


def map_calls(
    requests: DataFrame,
    handler: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to each partition's rows in order, buffering responses in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_responses(handler(_iter_requests(batches)), arrow_schema)

    return requests.mapInArrow(process_partition, schema)


def _iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _REQUESTS_PER_SLICE):
            yield from batch.slice(start, _REQUESTS_PER_SLICE).to_pylist()


def _batch_responses(
    responses: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    column_names, rows, char_count = schema.names, [], 0
    for response in responses:
        rows.append({name: response.get(name) for name in column_names})
        char_count += sum(
            len(value) for value in rows[-1].values() if isinstance(value, str)
        )
        if len(rows) == _ROWS_PER_BATCH or char_count >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, char_count = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def validate_connection_count(connections: int) -> None:
    """Raise ValueError if ``connections`` is outside the range :func:`wave_row_id` supports."""
    if not 1 <= connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be between 1 and {MAX_CONNECTIONS}")


def wave_row_id(wave: int) -> Column:
    """Generate a unique row id that increases within a connection and across waves of calls."""
    return F.lit(wave << _WAVE_SHIFT) + F.monotonically_increasing_id()
