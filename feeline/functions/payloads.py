"""Strict parsing of JSON messages."""

import json
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8, when

from feeline.frames import extend

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_WHITESPACE = " \t\r\n"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = re.compile(
    rf"[{_WHITESPACE}]*({_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,])"
)
# The characters that can start a JSON value.
_VALUE_START_CHARS = '{["-0123456789tfn'


def with_json_fields(
    rows: DataFrame, payload: str, names: Sequence[str], into: str
) -> DataFrame:
    """Add a struct of the named top-level fields; null unless ``payload`` is a single JSON object.

    Strings are decoded, nulls stay null, and all other values are kept as raw JSON text.
    Spark's parser handles the common case, where the named fields are strings or null. It reformats
    other values and limits nesting depth, so the remaining payloads fall back to a Python UDF.
    """
    schema = f"STRUCT<{', '.join(f'{name}: STRING' for name in names)}>"
    # Matches a named field that is neither string nor null, or an escape that could be in a name.
    fallback_pattern = rf'"(?:{"|".join(names)})"\s*:\s*[^\s"n]|\\u00[2-7]'
    native_expr = f"IF({payload} RLIKE r'{fallback_pattern}', NULL, {_parse_single_object(payload, schema, names[0])})"
    fallback_udf = arrow_udf(_make_exact_parser(names), schema)
    unparsed = when(col(into).isNull(), make_valid_utf8(payload))
    return extend(rows, **{into: native_expr}).withColumn(
        into, coalesce(into, fallback_udf(unparsed))
    )


def _parse_single_object(payload: str, schema: str, field: str) -> str:
    """Parse an object with ``from_json``, rejecting any trailing content.

    The payload is wrapped in an array that must end with a sentinel holding the payload's digest.
    """
    wrapped = f"""concat('[', {payload}, ',{{"{field}":"', md5({payload}), '"}}]')"""
    is_single_object = f"size(items) = 2 AND get(items, 1).{field} = md5({payload})"
    return (
        f"transform(array(from_json({wrapped}, 'ARRAY<{schema}>', {_STRICT_JSON_OPTIONS})),"
        f" items -> IF({is_single_object}, get(items, 0), NULL))[0]"
    )


def _make_exact_parser(names: Sequence[str]) -> Callable[[pa.Array], pa.Array]:
    """Build the Python fallback parser for the named fields.

    The functions are nested so they are pickled by value and executors do not need this module.
    """

    def extract_raw_values(payload: str) -> dict[str, str] | None:
        """Extract each top-level value's raw text without recursion; None if not a JSON object."""
        raw_values = {}
        bracket_stack = []
        expected = "{"
        position = 0
        expects_key = False
        while (match := _TOKEN.match(payload, position)) and (
            kind := match[1][0]
        ) in expected:
            position = match.end()
            if expected == _VALUE_START_CHARS and len(bracket_stack) == 1:
                start = match.start(1)
            if kind == '"' and expects_key:
                if len(bracket_stack) == 1:
                    key = json.loads(match[1])
                expected = ":"
            elif kind in "{[":
                bracket_stack.append("}" if kind == "{" else "]")
                expected = '"}' if kind == "{" else f"{_VALUE_START_CHARS}]"
            elif kind in ":,":
                expected = (
                    '"'
                    if (kind, bracket_stack[-1]) == (",", "}")
                    else _VALUE_START_CHARS
                )
            else:
                if kind in "}]":
                    bracket_stack.pop()
                if not bracket_stack:
                    return None if payload[position:].strip(_WHITESPACE) else raw_values
                if len(bracket_stack) == 1:
                    raw_values[key] = payload[start:position]
                expected = f",{bracket_stack[-1]}"
            expects_key = expected in ('"', '"}')
        return None

    def decode_value(value: str) -> str | None:
        if value.startswith('"'):
            return json.loads(value).encode(errors="replace").decode()
        return None if value == "null" else value

    def parse(payloads: pa.Array) -> pa.Array:
        objects = (
            extract_raw_values(text) if text else None for text in payloads.to_pylist()
        )
        fields = [
            (
                None
                if values is None
                else tuple(decode_value(values.get(name, "null")) for name in names)
            )
            for values in objects
        ]
        return pa.array(fields, pa.struct(dict.fromkeys(names, pa.string())))

    return parse


def parse_iso_date(text: str) -> str:
    """Parse ``text`` as a valid date in strict yyyy-mm-dd format; null otherwise."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS DATE), NULL)"


def parse_amount(text: str) -> str:
    """Parse an amount of up to 16 digits with an optional minus sign and cents; null otherwise."""
    pattern = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS DECIMAL(18,2)), NULL)"
