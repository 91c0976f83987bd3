"""Canonicalize and fingerprint JSON so that equivalent values match regardless of formatting."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import is_json
from tillstream.operators.frames import compute_once, let

# Integers with up to this many trailing zeros are written in full; all other numbers use an exponent.
_MAX_TRAILING_ZEROS = 18
_SIMPLE_MEMBER_PATTERN = rf'("[^"\\]*+")\s*+:\s*+("[^"\\]*+"|0|-?[1-9][0-9]{{0,{_MAX_TRAILING_ZEROS}}}+|true|false|null)\s*+[,}}]'
_SIMPLE_OBJECT_PATTERN = rf"\A\s*+\{{(?:\s*+{_SIMPLE_MEMBER_PATTERN})++\s*+\z"
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{}\s,:]++')
_NUMBER_PATTERN = re.compile(r"(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Keep the rows whose `value` is valid JSON and add a `fingerprint` of its canonical form.

    Key order, whitespace, escapes and number formatting are ignored, and duplicate keys take the last value.
    Numbers and strings are compared exactly. Only values other than simple flat objects are sent to the Python UDF.
    """
    value = F.col("value")
    json_df = compute_once(
        df.filter(is_json(value)), _plain=_canonicalize_simple_object(value)
    )
    udf_fallback = F.arrow_udf(_canonicalize_json_batch, "string").asNondeterministic()(
        F.when(F.col("_plain").isNull(), value)
    )
    return json_df.withColumn(
        "fingerprint", F.unhex(F.sha2(F.coalesce("_plain", udf_fallback), 256))
    ).drop("_plain")


def _canonicalize_simple_object(text: Column) -> Column:
    """Match `_canonicalize_json` for flat objects without escapes, fractions or duplicate keys; else return null."""

    def build_sorted_object(keys: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(_SIMPLE_MEMBER_PATTERN), 2)
        members = F.sort_array(
            F.zip_with(keys, values, lambda key, value: F.concat_ws(":", key, value))
        )
        canonical = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), canonical)

    return F.when(
        text.rlike(_SIMPLE_OBJECT_PATTERN),
        let(
            F.regexp_extract_all(text, F.lit(_SIMPLE_MEMBER_PATTERN), 1),
            build_sorted_object,
        ),
    )


def _canonicalize_json_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _canonicalize_json(text) for text in texts.to_numpy(False)],
        pa.string(),
    )


def _canonicalize_json(text: str) -> str:
    """Return the canonical form of a JSON value. Nested containers become digests so that depth adds no cost."""
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            canonical = _canonicalize_container(stack.pop(), is_object=token == "}")
            is_nested = len(stack) > 1
            stack[-1].append(
                f"#{hashlib.sha256(canonical.encode()).hexdigest()}"
                if is_nested
                else canonical
            )
        else:
            stack[-1].append(_canonicalize_scalar(token))
    return stack[0][0]


def _canonicalize_container(items: list[str], is_object: bool) -> str:
    if not is_object:
        return "[" + ",".join(items) + "]"
    members = dict(zip(items[::2], items[1::2]))
    return "{" + ",".join(sorted(map(":".join, members.items()))) + "}"


def _canonicalize_scalar(token: str) -> str:
    if not (number_match := _NUMBER_PATTERN.fullmatch(token)):
        return (
            json.dumps(json.loads(token), ensure_ascii=False)
            .encode(errors="backslashreplace")
            .decode()
        )
    sign, integer_part, fraction_part, exponent_part = number_match.groups()
    digits = (integer_part + fraction_part).lstrip("0")
    if not (significand := digits.rstrip("0")):
        return "0"
    exponent = (
        int(Decimal(exponent_part or 0))
        - len(fraction_part)
        + len(digits)
        - len(significand)
    )
    return (
        sign
        + significand
        + ("0" * exponent if 0 <= exponent <= _MAX_TRAILING_ZEROS else f"^{exponent:x}")
    )
