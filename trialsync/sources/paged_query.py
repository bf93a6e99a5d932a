"""Spark data source for the remote systems' paginated query API.

When the caller filters the DataFrame, Catalyst offers eligible predicates to the reader for
pushdown. Those supported by the query language form the WHERE clause sent to every source. Spark
evaluates the rest, so the results are the same with or without pushdown.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialsync.operators.joins import join_lookup
from trialsync.session import create_isolated_session
from trialsync.sources.remote import Client, Response, paginate
from trialsync.storage.folder import Folder
from trialsync.storage.task_files import resolve_filesystem, write_file_atomically
from trialsync.storage.workspace import resolve_output_folder

# The columns that identify a source.
SOURCE_KEY = ["connector_id", "extract_id"]
_SOURCE_SCHEMA = "connector_id bigint, extract_id bigint"
_FAULT_SCHEMA = f"{_SOURCE_SCHEMA}, page_path string, http_status int, reason string"

_COMPARISON_OPERATORS = {
    datasource.EqualTo: "=",
    datasource.EqualNullSafe: "=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
}
_NULL_PREDICATES = {datasource.IsNull: "= null", datasource.IsNotNull: "!= null"}


@dataclass(frozen=True)
class RemoteObject:
    """A remote record type and the client factory used to query it.

    ``schema`` lists the queryable fields. ``unasked`` declares fields that a source adds to every
    record without being requested. ``connect`` creates a client from a source row, inside a task.
    """

    name: str
    schema: StructType
    connect: Callable[[dict], Client]
    unasked: StructType | None = None


def fetch_extracts(
    remote: RemoteObject,
    sources: DataFrame,
    selected_fields: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    connections: int = 8,
    push_down: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Query each source once and return the rows of complete extracts and the errors of the rest.

    ``transform`` filters and projects a DataFrame of ``SOURCE_KEY``, ``query_text`` and all fields.
    Spark does not push projections down to Python data sources, so ``selected_fields`` must list
    every field that ``transform`` uses other than in a comparison with a literal. The remaining
    fields are not fetched.
    """
    spark = sources.sparkSession
    folder = resolve_output_folder(sources.sparkSession, None)
    partitioned = sources.repartitionByRange(
        connections, *SOURCE_KEY
    ).sortWithinPartitions(*SOURCE_KEY)
    partitioned.write.parquet(f"{folder}/sources")
    staging_folder = Folder(spark, folder)
    reader = _QueryReader(remote, selected_fields, push_down, staging_folder)

    class PagedQuery(datasource.DataSource):
        def schema(self) -> StructType:
            return reader.schema

        def reader(self, schema: StructType) -> datasource.DataSourceReader:
            return reader

    session = create_isolated_session(
        spark, {"spark.sql.python.filterPushdown.enabled": "true"}
    )
    session.dataSource.register(PagedQuery)
    results = transform(session.read.format(PagedQuery.name()).load())
    results.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(results.schema).parquet(f"{folder}/rows")
    errors = spark.read.json(f"{folder}/faults", _FAULT_SCHEMA)
    return (
        join_lookup(rows, errors.select(*SOURCE_KEY), SOURCE_KEY, "left_anti").select(
            *rows.columns
        ),
        errors,
    )


def compile_filter(condition: datasource.Filter) -> str | None:
    """Compile a filter to the query language, or return None if it has no exact equivalent.

    The remote system's handling of ``!=`` on nulls and of quotes in strings is undocumented.
    """
    field = _get_filter_field(condition)
    filter_type = type(condition)
    if filter_type is datasource.Not:
        child = condition.child
        is_bool_equality = isinstance(child, datasource.EqualTo) and isinstance(
            child.value, bool
        )
        return (
            f"{field} = {_format_literal(not child.value)}"
            if is_bool_equality
            else None
        )
    if filter_type in _NULL_PREDICATES:
        return f"{field} {_NULL_PREDICATES[filter_type]}"
    if filter_type in _COMPARISON_OPERATORS and _format_literal(condition.value):
        return f"{field} {_COMPARISON_OPERATORS[filter_type]} {_format_literal(condition.value)}"
    if (
        filter_type is datasource.In
        and condition.value
        and all(map(_format_literal, condition.value))
    ):
        return f"({' OR '.join(f'{field} = {_format_literal(value)}' for value in condition.value)})"
    return None


def _get_filter_field(condition: datasource.Filter) -> str:
    is_negation = isinstance(condition, datasource.Not)
    return (
        _get_filter_field(condition.child)
        if is_negation
        else ".".join(condition.attribute)
    )


def _format_literal(value: object) -> str | None:
    if isinstance(value, int):
        return json.dumps(value)
    if isinstance(value, str) and value.isprintable() and not {"'", "\\"} & set(value):
        return f"'{value}'"
    return None


class _QueryReader(datasource.DataSourceReader):
    """Reader with one partition per sources file, each querying one source at a time."""

    def __init__(
        self,
        remote: RemoteObject,
        selected_fields: Sequence[str],
        push_down: bool,
        staging_folder: Folder,
    ):
        metadata_schema = StructType.fromDDL(f"{_SOURCE_SCHEMA}, query_text string")
        self.schema = StructType(
            [*metadata_schema, *(remote.unasked or ()), *remote.schema]
        )
        self._remote = remote
        self._push_down = push_down
        self._conditions = []
        self._selected = list(selected_fields if push_down else remote.schema.names)
        self._uri = staging_folder.uri()
        self._lanes = staging_folder.find("sources/*.parquet")

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        pushed = []
        for condition in filters:
            is_remote_field = _get_filter_field(condition) in self._remote.schema.names
            if self._push_down and is_remote_field and compile_filter(condition):
                pushed.append(condition)
                continue
            if is_remote_field:
                self._selected.append(_get_filter_field(condition))
            yield condition
        # Drop the redundant IsNotNull filter that Catalyst adds for each comparison.
        compared_fields = {
            _get_filter_field(f) for f in pushed if type(f) not in _NULL_PREDICATES
        }
        self._conditions = [
            compile_filter(f)
            for f in pushed
            if not (
                isinstance(f, datasource.IsNotNull)
                and _get_filter_field(f) in compared_fields
            )
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        return [datasource.InputPartition(index) for index in range(len(self._lanes))]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield records page by page. Errors are written to a file so filters cannot drop them."""
        (filesystem, root), errors = resolve_filesystem(self._uri), []
        schema = to_arrow_schema(self.schema)
        query = self._query_text()
        sources_file = pq.ParquetFile(
            f"{root}/{self._lanes[partition.value]}", filesystem=filesystem
        )
        for source in (
            row for batch in sources_file.iter_batches() for row in batch.to_pylist()
        ):
            source_key = {name: source[name] for name in SOURCE_KEY}
            for path, response in paginate(self._remote.connect(source), query):
                if reason := response.fault():
                    error = {
                        "page_path": path,
                        "http_status": response.status,
                        "reason": reason,
                    }
                    errors.append(json.dumps(source_key | error) + "\n")
                elif rows := _rows(
                    response, source_key | {"query_text": query}, schema
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)
        write_file_atomically(
            filesystem, f"{root}/faults/lane-{partition.value}.json", errors
        )

    def _query_text(self) -> str:
        fields = ", ".join(dict.fromkeys(self._selected))
        where_clause = (
            f" WHERE {' AND '.join(self._conditions)}" if self._conditions else ""
        )
        return f"SELECT {fields} FROM {self._remote.name}{where_clause}"


def _rows(response: Response, metadata: dict, schema: pa.Schema) -> list[dict]:
    data = response.document().get("data")
    records = (
        (r | metadata for r in data if isinstance(r, dict))
        if isinstance(data, list)
        else ()
    )
    types = dict(zip(schema.names, schema.types))
    return [
        {name: _coerce_value(r.get(name), dtype) for name, dtype in types.items()}
        for r in records
    ]


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    """JSON-encode non-string values for string columns. Other type mismatches become null."""
    if value is None:
        return None
    if pa.types.is_string(dtype):
        return (
            value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
        )
    return (
        value if type(value) is (bool if pa.types.is_boolean(dtype) else int) else None
    )
