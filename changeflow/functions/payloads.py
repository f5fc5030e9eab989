"""Strict base64 and JSON handling for stream payloads."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from changeflow.functions.text import quoted
from changeflow.functions.times import (
    PAYLOAD_TIME_PATTERN,
    PAYLOAD_TIME_FORMAT,
    parse_time,
)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING = f'"{_STRING_BODY}"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Prefix used to tag strings. No other JSON value starts with this letter.
_STRING_TAG = "s"
_END_SENTINEL = '{"end":1}'
# Spark's parser rejects numbers over 1,000 characters, so the integer, fraction and exponent parts are each truncated
# to this length. That still exceeds the range and precision of every type.
_MAX_DIGITS = 330


def is_strict_base64(payload: Column, decoded: Column) -> Column:
    """Check whether `payload` is strictly standard, padded base64, given Spark's `decoded` result.

    Spark also accepts whitespace and missing padding. Both can be detected by comparing lengths, which is much
    cheaper than a regex match.
    """
    unpadded_length = F.octet_length(F.rtrim(payload, F.lit("=")))
    return (F.octet_length(payload) % 4 == 0) & unpadded_length.eqNullSafe(
        F.ceil(F.length(decoded) * 4 / 3)
    )


def to_base64(text: Column) -> Column:
    """Encode UTF-8 `text` as base64, without the line breaks that Spark inserts by default."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def to_payload(row: Column) -> Column:
    """Serialize a struct as base64-encoded JSON, keeping null fields and using the payload timestamp format."""
    return to_base64(
        F.to_json(
            row,
            {"ignoreNullFields": "false", "timestampNTZFormat": PAYLOAD_TIME_FORMAT},
        )
    )


def parse_strict_json(text: Column, field_names: Iterable[str]) -> Column:
    """Parse `text` once for use by `is_json`, `is_json_object` and `get_typed_member` lookups of `field_names`.

    Spark's parser is lenient in two ways. First, it coerces any value to a string, making 7 and "7" indistinguishable,
    so all strings are tagged before parsing. Second, it ignores anything after the first value, so the text is wrapped
    in an array and followed by a sentinel. The sentinel is untagged, so the input can't forge it, and it is the second
    element only if the text is exactly one value. The wrapper uses two of the parser's 1,000 nesting levels; input
    that exceeds the limit is invalid.
    """
    truncated = F.regexp_replace(
        text, rf'("{_STRING_BODY}"?)|(\d{{1,{_MAX_DIGITS}}}+)\d*+', "$1$2"
    )
    parsable = F.when(F.octet_length(text) > 3 * _MAX_DIGITS, truncated).otherwise(text)
    tagged = F.regexp_replace(parsable, f'"({_STRING_BODY}"?)', f'"{_STRING_TAG}$1')
    prefix = F.when(text.rlike(r"\A\s*\{"), '{"objects":[').otherwise('{"others":[')
    fields_ddl = "".join(
        f"{quoted(_STRING_TAG + name)}: string, " for name in field_names
    )
    schema = f"objects array<struct<{fields_ddl}end: int>>, others array<string>, flawed string"
    return F.from_json(
        F.concat(prefix, tagged, F.lit(f",{_END_SENTINEL}]}}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(parsed: Column) -> Column:
    """Check whether the parsed input was exactly one strictly valid JSON object."""
    return parsed["flawed"].isNull() & F.get(parsed["objects"], 1)["end"].isNotNull()


def is_json(parsed: Column) -> Column:
    """Check whether the parsed input was exactly one strictly valid JSON value of any type."""
    return is_json_object(parsed) | (
        parsed["flawed"].isNull() & F.get(parsed["others"], 1).eqNullSafe(_END_SENTINEL)
    )


def get_typed_member(parsed: Column, name: str, data_type: DataType) -> Column:
    """Return a top-level field of the parsed object, or null if it is missing or has a different JSON type.

    Values are not coerced. For duplicate keys, the last value is used.
    """
    return get_typed_field(_get_root_object(parsed), name, data_type)


def get_nested_object(parsed: Column, name: str, field_names: Iterable[str]) -> Column:
    """Parse top-level field `name` for `get_typed_field` lookups of `field_names`. Returns null if not an object."""
    raw_value = _get_root_object(parsed)[_STRING_TAG + name]
    schema = ", ".join(
        f"{quoted(_STRING_TAG + field_name)} string" for field_name in field_names
    )
    return F.from_json(F.when(raw_value.startswith("{"), raw_value), schema)


def _get_root_object(parsed: Column) -> Column:
    return F.when(is_json_object(parsed), F.get(parsed["objects"], 0))


def get_typed_field(json_object: Column, name: str, data_type: DataType) -> Column:
    """Return a field of a `get_nested_object` result, following the same rules as `get_typed_member`."""
    raw_value = json_object[_STRING_TAG + name]
    if isinstance(data_type, NumericType):
        return raw_value.try_cast(data_type)
    text = F.when(
        raw_value.startswith(_STRING_TAG),
        F.substr(raw_value, F.lit(len(_STRING_TAG) + 1)),
    )
    if data_type == StringType():
        return text
    if data_type == TimestampNTZType():
        return parse_time(text, PAYLOAD_TIME_PATTERN)
    raise ValueError(
        f"payload member {name} can't be read as {data_type.simpleString()}"
    )


def replace_string_member(text: Column, name: str, value: Column) -> Column:
    """Set every top-level string field called `name` to `value`. `text` must be a valid JSON object.

    The text is edited directly rather than parsed and reserialized, so all other fields are preserved verbatim,
    including numbers that no Spark type can represent. Only objects that may contain nested objects are scanned
    token by token, to distinguish top-level fields from nested ones.
    """
    name_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name
    )
    field_pattern = rf'"{name_pattern}"\s*+:\s*+{_JSON_STRING}'
    bracket_pattern = r"[{}\[\]]"
    other_pattern = rf'(?:(?!{field_pattern}){_JSON_STRING}|[^"{{}}\[\]]++)++'
    tokens = F.regexp_extract_all(
        text, F.lit(f"{field_pattern}|{bracket_pattern}|{other_pattern}"), 0
    )
    field_json = F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"})
    replacement = F.substr(field_json, F.lit(2), F.length(field_json) - 2)

    def append_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        output = F.when(
            (acc["depth"] == 1) & token.rlike(rf"\A{field_pattern}"), replacement
        ).otherwise(token)
        return F.struct(
            (acc["depth"] + depth_delta).alias("depth"),
            F.concat(acc["text"], output).alias("text"),
        )

    nested_result = F.aggregate(
        tokens, F.expr("named_struct('depth', 0, 'text', '')"), append_token
    )["text"]
    escaped = F.regexp_replace(replacement, r"[\\$]", r"\\$0")
    is_flat = F.locate("{", text, 2) == 0
    return F.when(
        is_flat, F.regexp_replace(text, rf"(?<=[{{,\s]){field_pattern}", escaped)
    ).otherwise(nested_result)
