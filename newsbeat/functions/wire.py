"""Strict JSON parsing and serialization in the source's wire format."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from newsbeat.functions.binding import bind
from newsbeat.schemas import ARTICLE, BOOLEAN, STRING, record

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match the source's article format: explicit nulls and UTC timestamps with second precision.
WIRE_FORMAT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssZ",
    "timeZone": "UTC",
}


# Generated randomly in each process so that it does not collide with payload content.
_SENTINEL = f"seal{secrets.token_hex(12)}"

# Matches up to the next number outside a string literal that may overflow a double.
_LARGE_NUMBER = r"-?(?:\d++(?:\.\d++)?+[eE]\+?\d{3,}+|\d{200,}+[-+.\deE]*+)"
_UP_TO_LARGE_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LARGE_NUMBER})[-+.\deE]++)*+)({_LARGE_NUMBER})'


def decode_payload(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def encode_article() -> Column:
    """Serialize the row's 11 article columns as a single line of JSON."""
    return F.to_json(F.struct(*ARTICLE.names), WIRE_FORMAT_OPTIONS)


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` as exactly one well-formed JSON object, returning null otherwise.

    The result is a struct of `value`, the parsed object, and `mistyped`, which is true if a field
    did not match the schema and was read as null.

    Valid input is parsed once. Spark reports both type mismatches and syntax errors as corrupt
    records, so those records are parsed again without types to distinguish the two.
    """
    is_map = isinstance(schema, MapType)

    def validate_and_unwrap(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        end_marker = F.get(parsed[_SENTINEL], 1)
        is_corrupt = parsed["error"].isNotNull()
        is_well_formed = (
            ~is_corrupt | _parse_with_sentinel(text, STRING)["error"].isNull()
        )
        payload = value if is_map else value.dropFields(_SENTINEL)
        result = F.struct(payload.alias("value"), is_corrupt.alias("mistyped"))
        return F.when(
            end_marker[_SENTINEL].isNotNull() & value.isNotNull() & is_well_formed,
            result,
        )

    parse_schema = schema if is_map else record(schema, **{_SENTINEL: BOOLEAN})
    return bind(_parse_with_sentinel(text, parse_schema), validate_and_unwrap)


def _parse_with_sentinel(text: Column, schema: DataType) -> Column:
    """Parse `text` as the first element of an array, since `from_json` ignores trailing content.

    The sentinel is used in both the array's field name and its second element. Input that closes
    the array early or adds elements displaces that element and cannot forge it or reopen the array.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    wrapper_schema = record(**{_SENTINEL: ArrayType(schema)}, error=STRING)
    return F.from_json(
        wrapped,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def extract_json_literals(
    json: Column, extract: Callable[[Column, str], Column]
) -> Column:
    """Extract values from well-formed `json` as JSON literals, preserving type and value.

    `extract(text, prefix)` must return the values as strings, prepending `prefix` to every field
    name it looks up. That extraction unquotes strings and turns very large numbers into
    `"Infinity"`. To compensate, large numbers are encoded as sentinel-wrapped strings. Strings are
    detected in a copy of the text with a space after every quote, where only they start with one.
    """

    def restore_literal(value: Column, padded: Column) -> Column:
        unwrapped = F.coalesce(
            F.regexp_replace(value, f'"?{_SENTINEL}"?', ""), F.lit("null")
        )
        return F.when(padded.startswith(" "), _to_json_string(value)).otherwise(
            unwrapped
        )

    escaped_json = F.regexp_replace(
        json, _UP_TO_LARGE_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    return F.zip_with(
        extract(escaped_json, ""),
        extract(F.replace(json, F.lit('"'), F.lit('" ')), " "),
        restore_literal,
    )


def replace_member(
    json: Column, name: str, transform: Callable[[Column], Column]
) -> Column:
    """Apply `transform` to the JSON text of member `name`, leaving other members unchanged."""

    def parse_members(text: Column) -> Column:
        return F.from_json(text, "map<string, string>", STRICT_JSON_OPTIONS)

    def serialize_member(key: Column, value: Column) -> Column:
        return F.concat(
            _to_json_string(key),
            F.lit(":"),
            F.coalesce(F.when(key == name, transform(value)), value),
        )

    values = extract_json_literals(
        json, lambda text, _: F.map_values(parse_members(text))
    )
    serialized = F.array_join(
        F.zip_with(F.map_keys(parse_members(json)), values, serialize_member), ","
    )
    return F.concat(F.lit("{"), serialized, F.lit("}"))


def _to_json_string(text: Column) -> Column:
    return F.to_json(text.cast("variant"))
