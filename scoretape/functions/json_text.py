"""Strict JSON parsing for string columns.

By default, ``from_json`` accepts single quotes and unquoted NaN, ignores trailing content after the first value,
and does not distinguish malformed JSON from a type mismatch. These expressions detect all of these cases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    substr,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from scoretape.functions.arrays import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A string is exactly one JSON value if "[text, sentinel]" parses to two elements and the second is the sentinel.
# Objects are parsed with a schema containing only the sentinel key, so their content is validated but not converted.
# The sentinel is randomly generated on each run so that it cannot collide with the input.
_SENTINEL_KEY = "end of text"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":"{uuid.uuid4().hex}"}}'
_SENTINEL_ARRAY = f"[{_SENTINEL_OBJECT}]"
_SENTINEL_SCHEMA = f"struct<`{_SENTINEL_KEY}`:string>"

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null."""
    return _parse_single_value(text, _SENTINEL_SCHEMA, _SENTINEL_OBJECT).isNotNull()


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a ``schema`` struct, or return null unless it is exactly one valid JSON object."""
    # Fast path: most records need no second parse, as they parse cleanly and end at their only closing brace.
    ends_at_only_brace = text.startswith("{") & (instr(text, "}") == length(text))

    def null_if_invalid(parsed: Column) -> Column:
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & ends_at_only_brace
        ) | is_json_object(text)
        return when(is_valid, parsed.dropFields(_CORRUPT_RECORD_COLUMN))

    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return evaluate_once(
        from_json(
            text,
            parse_schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        ),
        null_if_invalid,
    )


def json_array_size(text: Column) -> Column:
    """Return the number of elements, or null unless the text is exactly one valid JSON array."""
    object_array = _parse_single_value(
        text, f"array<{_SENTINEL_SCHEMA}>", _SENTINEL_ARRAY
    )
    string_array = _parse_single_value(text, "array<string>", _SENTINEL_ARRAY)
    return coalesce(array_size(object_array), array_size(string_array))


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON array into structs. Elements and values of the wrong type become null."""
    parsed_per_element = zip_with(
        from_json(text, "array<string>", STRICT_JSON_OPTIONS),
        from_json(_tag_strings(text), "array<string>", STRICT_JSON_OPTIONS),
        lambda element, tagged: when(
            tagged.startswith("{"), from_json(element, schema, STRICT_JSON_OPTIONS)
        ),
    )
    parsed_array = from_json(text, ArrayType(schema), STRICT_JSON_OPTIONS)
    return when(
        json_array_size(text).isNotNull(), coalesce(parsed_array, parsed_per_element)
    )


def variant_to_integer(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` if it is an in-range integer literal; ``"67"`` and ``72.0`` become null."""
    return when(
        schema_of_variant(value) == "BIGINT",
        value.try_cast("bigint").try_cast(data_type),
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse a valid JSON object into its top-level ``key`` and ``value`` pairs, with strings tagged.

    Read the pairs with ``decode_member_key`` and ``json_value_type``. Duplicate keys keep only their last value.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys, size = members["key"], F.size(members)
        deduplicated = F.filter(
            members,
            lambda member, index: ~array_contains(
                F.slice(keys, index + 2, size), member["key"]
            ),
        )
        return when(F.size(array_distinct(keys)) == size, members).otherwise(
            deduplicated
        )

    return evaluate_once(
        map_entries(
            from_json(_tag_strings(text), "map<string,string>", STRICT_JSON_OPTIONS)
        ),
        deduplicate_keys,
    )


def decode_member_key(tagged_key: Column) -> Column:
    """Strip the tag from a key returned by ``parse_tagged_members``."""
    return substr(tagged_key, lit(len(_STRING_TAG) + 1))


def json_value_type(tagged_value: Column) -> Column:
    """Return the JSON type of a tagged value. Numbers are ``integer`` or ``fraction`` based on their notation."""
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.rlike(r"\A-?[0-9]++\z"), "integer")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("fraction")
    )


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string with a tag so that ``"17"`` and ``17`` remain distinct when parsed as strings."""
    return regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1"')


def _parse_single_value(text: Column, value_type: str, sentinel: str) -> Column:
    """Parse the text as exactly one ``value_type`` value, or return null. ``sentinel`` must have the same type."""
    parsed = from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<{value_type}>",
        STRICT_JSON_OPTIONS,
    )
    expected_tail = array(from_json(lit(sentinel), value_type))
    return evaluate_once(
        parsed,
        lambda values: when(F.slice(values, 2, 2) == expected_tail, get(values, 0)),
    )
