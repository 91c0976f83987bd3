"""Strict JSON parsing on top of Spark's permissive parser.

By default, `from_json` accepts single quotes and NaN, and ignores content after the first value, so
`{...} junk` parses. Parser options disable the first two. To detect trailing content, the input is wrapped in an
array and followed by a sentinel element, which parses as the second element only if nothing lies in between.
The sentinel has a random field name so that the input cannot spoof it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_NO_SIZE_LIMITS = dict.fromkeys(
    ("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_NO_SIZE_LIMITS,
}
_SEAL, _SECOND_SEAL = (f"seal{secrets.token_hex(8)}" for _ in range(2))
_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# The three token types matched by `shape`. Capture groups mark the parts of each token to preserve.
_VALID_STRING_VALUE = (
    r'(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+(")(?![ \t\r\n]*:)'
)
_KEY_OR_MALFORMED_STRING = r'("(?:[^"\\]++|\\[\s\S])*+")'
_DIGITS = r"([1-9])[0-9]++"


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Returns false for null or empty strings."""
    is_object = F.exists(
        F.array(parse_wrapped(text, StructType())),
        lambda parsed: unwrap_object(parsed).isNotNull(),
    )
    # Other values are skipped at any depth. Only a single value is valid both inside an array and as a field value.
    wrapped = F.concat(
        F.lit('{"a":['),
        text,
        F.lit(f'],"{_SEAL}":1,"b":'),
        text,
        F.lit(f',"{_SECOND_SEAL}":1}}'),
    )
    is_value = F.from_json(
        wrapped, f"{_SEAL} int, {_SECOND_SEAL} int", _STRICT_OPTIONS
    ).eqNullSafe(F.struct(F.lit(1), F.lit(1)))
    return F.when(starts_with_object(text), is_object).otherwise(is_value)


def starts_with_object(text: Column) -> Column:
    """Check whether `text` starts with a JSON object rather than an array or a scalar."""
    return text.rlike(r"\A[ \t\r\n]*\{")


def parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse and validate `text` in one pass. Store the result in a column and read it with `unwrap_object`."""
    wrapper_schema = (
        StructType()
        .add(_SEAL, ArrayType(StructType([*schema]).add(_SEAL, "integer")))
        .add("flaw", "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SEAL}":['),
        _quote_numbers(text, schema),
        F.lit(f',{{"{_SEAL}":1}}]}}'),
    )
    return F.from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )


def unwrap_object(wrapped: Column) -> Column:
    """Return the parsed struct, or null unless the input was a single JSON object matching the schema's types."""
    elements = wrapped[_SEAL]
    return F.when(
        wrapped["flaw"].isNull()
        & (F.size(elements) == 2)
        & (F.get(elements, 1)[_SEAL] == 1),
        F.get(elements, 0),
    )


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse the fields in `schema` from a string already known to be a JSON object."""
    return F.from_json(_quote_numbers(text, schema), schema, _STRICT_OPTIONS)


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. In valid JSON they can only be whitespace, so the content is unchanged."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def shape(text: Column) -> Column:
    """Normalize JSON to its structure by emptying string values and truncating numbers to one significant digit.

    The result is valid JSON if and only if `text` is, and has the same field names and types. A producer emits
    few distinct shapes, so structural checks can run once per shape instead of once per message.
    """
    return F.regexp_replace(
        text, f"{_VALID_STRING_VALUE}|{_KEY_OR_MALFORMED_STRING}|{_DIGITS}", "$1$2$3$4"
    )


def field_types(text: Column) -> Column:
    """Return `(field_name, json_type)` for each top-level field of a JSON object, in source order.

    `2` and `"2"` are indistinguishable once parsed as strings, so every string literal is first prefixed with `s`.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')
    # The parser can skip values at any depth, but cannot return deeply nested ones as strings.
    parse_attempts = [
        F.from_json(candidate, "map<string,string>", _STRICT_OPTIONS)
        for candidate in (marked, _empty_nested_containers(marked))
    ]
    return F.transform(
        F.map_entries(F.coalesce(*parse_attempts)),
        lambda field: F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            _infer_marked_type(field["value"]).alias("json_type"),
        ),
    )


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numeric values in the string fields of `schema`, since the parser would normalize `1.50` to `1.5`."""
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if not string_fields:
        return text
    name_pattern = "|".join(
        "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in name)
        for name in string_fields
    )
    field_pattern = rf'([{{,]{_WHITESPACE}"(?:{name_pattern})"{_WHITESPACE}:{_WHITESPACE})({_NUMBER})(?={_WHITESPACE}[,}}])'
    needs_quoting = text.rlike(rf'"{_WHITESPACE}:{_WHITESPACE}(?:-0|-?[0-9]++[.eE])')
    return F.when(
        needs_quoting, F.regexp_replace(text, field_pattern, '$1"$2"')
    ).otherwise(text)


def _empty_nested_containers(text: Column) -> Column:
    """Remove the contents of nested arrays and objects from a valid JSON object."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        output = F.concat(
            acc["kept"], F.when(F.least(depth, acc["depth"]) <= 1, token).otherwise("")
        )
        return F.struct(depth.alias("depth"), output.alias("kept"))

    tokens = F.regexp_extract_all(text, F.lit(rf"{_STRING_LITERAL}|[\s\S]"), 0)
    return F.aggregate(
        tokens,
        F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")),
        consume_token,
    )["kept"]


def _infer_marked_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )
