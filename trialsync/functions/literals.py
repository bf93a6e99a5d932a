"""Parse nested records that a legacy export serialised as Python literals.

A cell looks like ``{'data': [{'name__v': 'A'}, {'name__v': "O'Brien"}]}``. Cells that match the
export format exactly are parsed with a regex. The rest, such as those with escapes, tuples or
manual edits, fall back to ``ast.literal_eval``, which never executes code.
"""

import ast
import json
import warnings

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r"""(?:'[^'\\\r\n\x00]*+'|"[^"\\\r\n\x00]*+")"""
_DETAIL_PATTERN = r"'[a-z_]++': (?:None|True|False|0|[1-9]\d{0,17}+)"
_ELEMENT_PATTERN = rf"\{{'name__v': {_STRING_PATTERN}\}}"
_REPR_LAYOUT_PATTERN = (
    rf"\A\{{(?:'responseDetails': \{{{_DETAIL_PATTERN}(?:, {_DETAIL_PATTERN})*+\}}, )?+"
    rf"'data': \[(?:{_ELEMENT_PATTERN}(?:, {_ELEMENT_PATTERN})*+)?+\]\}}\z"
)
_REPR_NAME_PATTERN = r"""(?s)\{'name__v': (['"])(.*?)\1\}"""


def nested_names(cell: Column) -> Column:
    """The ``name__v`` texts of a cell as ``struct<names: array<string>, intact: boolean>``.

    Elements without that key are skipped. Reading stops at the first element that is no dict or
    whose name is no text: ``names`` then holds the earlier names and ``intact`` is false. A null,
    unparsable or otherwise shaped cell has no names and is not intact.
    """
    matches_export_format = cell.rlike(_REPR_LAYOUT_PATTERN)
    regex_result = F.struct(
        F.regexp_extract_all(cell, F.lit(_REPR_NAME_PATTERN), 2).alias("names"),
        F.lit(True).alias("intact"),
    )
    parse_udf = F.pandas_udf(_parse_cells, "names array<string>, intact boolean")
    return F.when(matches_export_format, regex_result).otherwise(
        parse_udf(F.when(~matches_export_format, cell))
    )


def parse_nested_value(cell: Column, schema: str) -> Column:
    """Parse a JSON or Python-literal cell using ``schema``; return null if it is neither."""

    @F.pandas_udf("string")
    def literal_to_json(cells: pd.Series) -> pd.Series:
        return cells.map(
            lambda text: json.dumps(_try_literal_eval(text), skipkeys=True, default=str)
        )

    is_json = F.json_object_keys(cell).isNotNull()
    return F.from_json(
        F.when(is_json, cell).otherwise(literal_to_json(F.when(~is_json, cell))), schema
    )


def _try_literal_eval(cell: str | None) -> object:
    if not cell:
        return None
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.literal_eval(cell)
    except (
        ValueError,
        SyntaxError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None


def _parse_cells(cells: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_parse_cell(cell) for cell in cells], columns=["names", "intact"]
    )


def _parse_cell(cell: str | None) -> tuple[list[str], bool]:
    value = _try_literal_eval(cell)
    if not isinstance(value, dict) or not isinstance(value.get("data"), (list, tuple)):
        return [], False
    names = []
    for element in value["data"]:
        name = element.get("name__v", "") if isinstance(element, dict) else None
        if not isinstance(name, str):
            return names, False
        if "name__v" in element:
            # An escape sequence can produce a lone surrogate, which UTF-8 cannot encode.
            names.append(name.encode(errors="replace").decode())
    return names, True
