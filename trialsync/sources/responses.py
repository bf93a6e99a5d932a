"""Parse recorded HTTP responses: rows with an ``http_status`` and a JSON ``body``."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from trialsync.operators.rows import compute_once

# The error type that both systems return for an expired session.
EXPIRED_SESSION_ERROR = "INVALID_SESSION_ID"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# An unguessable key, so a body cannot forge the start or end of the JSON envelope that wraps it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

_SESSION_EXPIRED_SQL = f"""
    array_contains(
        try_variant_get({{}}.errors, '$', 'array<struct<type: string>>').type,
        '{EXPIRED_SESSION_ERROR}')
"""

_FAULT_SQL = f"""
    CASE
        WHEN http_status IS NULL THEN 'NETWORK_ERROR'
        WHEN http_status = 401 AND {_SESSION_EXPIRED_SQL.format("_object")} THEN 'SESSION_EXPIRED'
        WHEN http_status != 200 THEN 'HTTP_ERROR'
        WHEN _object IS NULL THEN 'BAD_BODY'
        WHEN _object.errors IS NOT NULL THEN 'API_ERROR'
    END
"""


def parse_responses(responses: DataFrame, fields: str) -> DataFrame:
    """Parse each body once against the declared ``fields``; other keys are ignored.

    Adds ``response`` (null unless the body is a single valid JSON object) and ``fault``: the first
    match among NETWORK_ERROR, SESSION_EXPIRED, HTTP_ERROR, BAD_BODY and API_ERROR (the body has an
    ``errors`` key), otherwise null. Values that do not match their declared type become null.
    """
    # Spark's JSON parsers ignore text after the first value. The envelope makes them parse it.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}": ['), "body", F.lit(f', {{"{_SENTINEL}": true}}]}}')
    )
    body_ddl = f"errors variant, {fields}, {_SENTINEL} boolean"
    envelope_ddl = f"{_SENTINEL} array<struct<{body_ddl}>>, misfit string"
    sentinel_ddl = f"{_SENTINEL} array<struct<{_SENTINEL} boolean>>, misfit string"

    # Parsing with a schema is fastest but fails on type mismatches. Those bodies fall back to
    # variant parsing, then to level-by-level parsing for duplicate keys, which variants reject.
    typed = F.from_json(envelope, envelope_ddl, _STRICT_JSON_OPTIONS)
    lenient = F.try_variant_get(
        F.try_parse_json(envelope), "$", f"struct<{envelope_ddl}>"
    )
    parsed = F.when(F.expr("_typed.misfit IS NULL"), F.col("_typed")).otherwise(lenient)
    values = F.col("_values")
    sentinel_values = F.from_json(envelope, sentinel_ddl, _STRICT_JSON_OPTIONS)[
        _SENTINEL
    ]
    nested_parse_sql = _build_nested_parse_sql(
        r"trim(LEADING ' \t\r\n' FROM body)", StructType.fromDDL(body_ddl)
    )
    body_object = F.when(_ends_with_sentinel(values), values[0]).when(
        values.isNull(),
        F.when(_ends_with_sentinel(sentinel_values), F.expr(nested_parse_sql)),
    )
    parsed_responses = (
        responses.withColumn("_typed", typed)
        .withColumn("_values", parsed[_SENTINEL])
        .withColumn("_object", body_object)
    )
    classified = compute_once(
        parsed_responses, response=F.col("_object"), fault=F.expr(_FAULT_SQL)
    )
    return classified.drop("_typed", "_values", "_object")


def has_expired_session_error() -> Column:
    """Check a parsed ``response`` for an expired-session error, regardless of HTTP status."""
    return F.expr(_SESSION_EXPIRED_SQL.format("response")).eqNullSafe(True)


def _ends_with_sentinel(values: Column) -> Column:
    """Check whether the envelope contains exactly one value followed by the sentinel."""
    return values[_SENTINEL] == F.lit([None, True])


def _build_nested_parse_sql(json_expr: str, dtype: DataType) -> str:
    """Build SQL that parses JSON as ``dtype``, first reading each level's members as strings."""
    if isinstance(dtype, ArrayType):
        elements = f"from_json({json_expr}, 'array<string>')"
        parse_sql = f"transform({elements}, element -> {_build_nested_parse_sql('element', dtype.elementType)})"
        return f"if(startswith({json_expr}, '['), {parse_sql}, NULL)"
    if isinstance(dtype, MapType):
        entries = f"from_json({json_expr}, 'map<string, string>')"
        return f"transform_values({entries}, (key, value) -> {_build_nested_parse_sql('value', dtype.valueType)})"
    if isinstance(dtype, VariantType):
        return f"coalesce(try_parse_json(coalesce({json_expr}, 'null')), cast({json_expr} AS variant))"
    if not isinstance(dtype, StructType):
        return f"try_cast({json_expr} AS {dtype.simpleString()})"
    field_exprs = []
    for field in dtype:
        value = _build_nested_parse_sql(f"level.texts.`{field.name}`", field.dataType)
        if isinstance(field.dataType, VariantType):
            has_key = f"array_contains(json_object_keys(level.raw), '{field.name}')"
            value = f"if({has_key}, {value}, NULL)"
        field_exprs.append(f"{value} AS `{field.name}`")
    string_fields = ", ".join(f"`{name}`: string" for name in dtype.names)
    level = f"struct({json_expr} AS raw, from_json({json_expr}, 'struct<{string_fields}>') AS texts)"
    parse_sql = (
        f"transform(array({level}), level -> struct({', '.join(field_exprs)}))[0]"
    )
    return f"if(startswith({json_expr}, '{{'), {parse_sql}, NULL)"
