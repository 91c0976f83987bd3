"""Check the JSON column expressions against Python's `json` parser."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_order_json, rows
from tillstream.functions import json_text
from tillstream.schema import struct_of

TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    dict: "object",
    list: "array",
}
VALID_JSON_TEXTS = [
    make_order_json(),
    '{"a\\"b": "c\\\\", "n": -0.50e+10, "z": 0, "list": [10, {"x": "1: 2"}],\r\n "t": true, "u": "\\u00e9", "o": {}}',
    '{"10": null, "": "200" }',
    "null",
    '"text"',
    "[]",
    "120",
]


def is_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


@pytest.fixture(scope="module")
def texts(spark):
    # Valid JSON plus deliberately corrupted copies, either truncated or with one character changed.
    rng = random.Random(1)
    variants = {
        *VALID_JSON_TEXTS,
        "NaN",
        "{'a': 1}",
        "{} {}",
        "1, 2",
        '{"a": 1,}',
        "012",
        " ",
    }
    # Injection attempts that close or extend the JSON wrapper passed to the parser.
    suffixes = [
        ",null]}",
        ",null]} junk",
        ',"end of message"] junk',
        "]}",
        '],"pair":[{}',
        ',"b":2',
        "}",
        '],"a":[1',
    ]
    variants.update(
        value + suffix
        for value in ("1", "{}", make_order_json())
        for suffix in suffixes
    )
    for text in VALID_JSON_TEXTS:
        for i in range(len(text)):
            variants.add(text[:i])
            variants.update(
                text[:i] + replacement + text[i + 1 :]
                for replacement in rng.sample(["", *'"\\{}[],: 0x\n\t'], 6)
            )
    return make_df(spark, struct_of(text="string"), [[text] for text in variants])


def test_json_validation_is_strict(texts):
    validity_by_text = dict(
        rows(texts.select("text", json_text.is_json(F.col("text"))))
    )
    assert validity_by_text == {text: is_json(text) for text in validity_by_text}


def test_accepts_long_numbers_and_deep_nesting(spark):
    nested_array = "[" * 5000 + "]" * 5000
    values = [nested_array, "9" * 5000, f'{{"a": {nested_array}, "b": {"9" * 5000}}}']
    df = make_df(spark, struct_of(text="string"), [[value] for value in values])
    assert rows(df.select(json_text.is_json(F.col("text")))) == [(True,)] * 3
    fields_df = df.filter(json_text.starts_with_object(F.col("text"))).select(
        F.inline(json_text.field_types(F.col("text")))
    )
    assert rows(fields_df) == [("a", "array"), ("b", "integer")]


def test_shape_preserves_json_validity(texts):
    shapes = dict(rows(texts.select("text", json_text.shape(F.col("text")))))
    assert [
        text for text, shape in shapes.items() if is_json(text) != is_json(shape)
    ] == []
    assert shapes['{"10": null, "": "200" }'] == '{"10": null, "": "" }'


def test_field_types_are_inferred_from_shape(texts):
    text_col = F.col("text")
    objects_df = texts.filter(
        json_text.is_json(text_col) & json_text.starts_with_object(text_col)
    )
    for raw_json, fields in objects_df.select(
        text_col, json_text.field_types(json_text.shape(text_col))
    ).collect():
        assert dict(fields) == {
            name: TYPE_NAMES.get(type(value), "null")
            for name, value in json.loads(raw_json).items()
        }


def test_to_single_line_preserves_parsed_value(texts):
    text_col = F.col("text")
    for raw_json, single_line in rows(
        texts.filter(json_text.is_json(text_col)).select(
            text_col, json_text.to_single_line(text_col)
        )
    ):
        assert json.loads(single_line) == json.loads(raw_json)
        assert not {"\n", "\r"} & set(single_line)
