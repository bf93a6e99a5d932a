"""Test helpers for building source directories and reading job output without Spark."""

import csv
import json
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialsync.session import CSV_RANGE_SETTING, GROUP_ROWS_SETTING
from trialsync.sources.schemas import TABLE_SCHEMAS

# Force small tables through the large-input code paths, in a time zone with daylight saving.
LARGE_INPUT_CONF = {
    GROUP_ROWS_SETTING: "8",
    CSV_RANGE_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@cache
def arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


class Source:
    """A directory of raw source tables stored as Parquet."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.path = str(folder)

    @classmethod
    def empty(cls, folder):
        source = cls(folder)
        for table in TABLE_SCHEMAS:
            source.add(table, [])
        return source

    def add(self, table, rows):
        """Append a part file to a table. Rows are dicts; missing columns default to null."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), part_path)

    def rows(self, table):
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def sql(self, query):
        """Run a DuckDB query against the source tables and return the rows as dicts."""
        with duckdb.connect() as connection:
            for path in (self.folder / f"{table}.parquet" for table in TABLE_SCHEMAS):
                if path.exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.read_parquet(str(files)).create_view(path.stem)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, rounding floats to six decimals."""

    def to_multiset(rows):
        return Counter(
            frozenset(
                (k, round(v, 6) if isinstance(v, float) else v) for k, v in row.items()
            )
            for row in rows
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    extra_rows = [dict(sorted(row)) for row in (actual - expected).elements()]
    missing_rows = [dict(sorted(row)) for row in (expected - actual).elements()]
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def read_parquet_output(path):
    return pq.read_table(path).to_pylist()


def read_csv_output(path):
    """Read a CSV output directory with Python's csv module and return its header and records."""
    headers, records = set(), []
    for file in sorted(Path(path).rglob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream, strict=True)
        headers.add(tuple(header))
        records += [dict(zip(header, row, strict=True)) for row in rows]
    (header,) = headers
    return header, records


def read_json_output(path):
    files = sorted(Path(path).rglob("*.txt"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses a job's exception handlers."""


def stop(*_arguments, **_options):
    raise SimulatedCrash
