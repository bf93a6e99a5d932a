"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialsync.specs import load_sql

# Synthetic texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 + 34 = 46 ½ ²",
    "It's we'Re 'r 'l'll ''s !'s ' don't",
    "İSTANBUL ΟΔΟΣ ǅ Straße e\u0301 a\u0323\u0307 \u1100\u1161",
    "no\xa0break\x85next\u2003em\u3000wide \x1c \u200b",
    "nul\0byte \0 tab\there",
    "中文没有空格 😀😀 👩‍🔬 \U000e0041",
    "<|endoftext|>\u0338x<|startoftext|><|ENDOFTEXT|> <s></s> a</w>b <0x41>",
    "  leading and trailing   ",
    "a" * 3001 + " " * 300 + "ab" * 700 + "!" * 500,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def generate_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(length)]


def create_df(spark, rows, schema, partitions=2):
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema)).repartition(
        partitions
    )


def documents(spark, texts, partitions=2):
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string", partitions)


def collect_sorted_by_id(df, column="doc_id"):
    """Collect the rows as dicts sorted by id, nulls last."""
    return df.toArrow().sort_by(column).to_pylist()


def read_parquet_rows(data_dir, table):
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def run_job_sql(data_dir, job_name):
    """Run a job's SQL statement in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        result = connection.sql(load_sql(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
