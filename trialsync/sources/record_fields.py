"""Infer the fields and types of schemaless records and convert them to columns.

A loosely typed record maps each key to its value's ``kind`` and ``text``. Kinds are bit flags, so
a field's types across any number of records reduce to a bitwise OR, which tasks can partially
aggregate before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parsing a JSON object as this type preserves all of its keys.
VARIANT_RECORD = "map<string, variant>"

# Type flags for JSON values. LONG marks an integer with more digits than a double can preserve.
BOOLEAN = 1
INTEGER = 2
FRACTION = 4
NESTED = 8
TEXT = 16
LONG = 32

# Field types from narrowest to widest, with the type flags each accepts. 'string' accepts all.
_TYPE_WIDENING = {
    "boolean": BOOLEAN,
    "integer": INTEGER | LONG,
    "number": INTEGER | FRACTION | LONG,
    "nested": NESTED,
}
_SQL_TYPES = {"boolean": "boolean", "integer": "bigint", "number": "double"}


@dataclass(frozen=True)
class Field:
    """A field name and the combined type flags of its non-null values."""

    name: str
    kinds: int

    @property
    def field_type(self) -> str:
        """The narrowest type compatible with all values, or 'string' if there are no values."""
        compatible_types = (
            name for name, mask in _TYPE_WIDENING.items() if not self.kinds & ~mask
        )
        return next(compatible_types, "string") if self.kinds else "string"

    @property
    def sql_type(self) -> str:
        """The column type. Nested values and numbers that a double would round are JSON strings."""
        if self.field_type == "number" and self.kinds & LONG:
            return "string"
        return _SQL_TYPES.get(self.field_type, "string")

    def value(self, record: Column) -> Column:
        """Extract and cast this field from a loosely typed record. A missing key yields null."""
        return record[self.name]["text"].cast(self.sql_type)


def loose_record(record: Column) -> Column:
    """Convert a ``VARIANT_RECORD`` to a loosely typed record, keeping the last value per key."""
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), record
    ).otherwise(F.map_from_entries(F.filter(F.map_entries(record), is_last_occurrence)))
    return F.transform_values(
        deduplicated, lambda _key, value: _describe_variant(value)
    )


def _describe_variant(value: Column) -> Column:
    def classify_value(variant_info: Column) -> Column:
        sql_type = variant_info["sql_type"]
        text = variant_info["text"]
        long_flag = F.when(text.rlike(r"\A-?\d{16,}\z"), LONG).otherwise(0)
        type_flags = (
            F.when(text.isNull(), 0)
            .when(sql_type == "STRING", TEXT)
            .when(sql_type == "BOOLEAN", BOOLEAN)
            .when(sql_type == "BIGINT", INTEGER + long_flag)
            .when(sql_type.contains("<"), NESTED)
            .otherwise(FRACTION + long_flag)
        )
        return F.struct(type_flags.cast("tinyint").alias("kind"), text.alias("text"))

    text = F.try_variant_get(value, "$", "string").alias("text")
    # Wrap the expressions in a single-element array so they are evaluated only once.
    wrapped = F.array(F.struct(F.schema_of_variant(value).alias("sql_type"), text))
    return F.transform(wrapped, classify_value)[0]


def infer_fields(records: DataFrame, group_column: str) -> dict[str, list[Field]]:
    """Infer each group's fields from the loosely typed ``record`` column, preserving field order.

    All records are scanned, so even a key that occurs once is found. Only the schemas are collected
    to the driver.
    """
    type_flags = F.transform_values("record", lambda _key, value: value["kind"])
    profile = (
        records.select(
            group_column, F.posexplode_outer(type_flags).alias("place", "name", "kind")
        )
        .groupBy(group_column, "name")
        .agg(F.bit_or("kind").alias("kinds"), F.max("place").alias("place"))
    )
    schemas = {}
    for row in sorted(
        profile.collect(), key=lambda row: (row.place or 0, row.name or "")
    ):
        fields = schemas.setdefault(row[group_column], [])
        if row.name is not None:
            fields.append(Field(row.name, row.kinds))
    return schemas


def json_encoded_fields(record: Column, fields: Sequence[Field]) -> Column:
    """Return the names of the record's string fields that hold fractional or nested JSON values.

    This makes type widening lossless: the number 1.5 stays distinguishable from the string '1.5'.
    """
    json_mask = FRACTION | NESTED
    widened_fields = [
        f.name for f in fields if f.field_type == "string" and f.kinds & json_mask
    ]
    names = F.lit(widened_fields).cast("array<string>")
    return F.filter(names, lambda name: record[name]["kind"].bitwiseAND(json_mask) > 0)
