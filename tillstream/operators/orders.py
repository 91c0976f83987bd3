"""Order serialization, parsing and validation, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import amounts, json_text
from tillstream.functions.clock import event_day, event_hour, event_instant
from tillstream.operators.frames import compute_once
from tillstream.schema import (
    NUMBER_FIELDS,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    REQUIRED_FIELDS,
    struct_of,
)

_DERIVED_COLUMNS = ("day", "hour", "amount")
_REQUIRED_METRIC_COLUMNS = ("item_id", "category", *NUMBER_FIELDS, "day", "hour")
_DECIMAL_LIMIT = 1e12


def encode(orders: DataFrame) -> DataFrame:
    """Serialize each order to a single-line JSON `value`, including null fields."""
    return orders.select(
        F.to_json(F.struct(*ORDER_FIELDS), {"ignoreNullFields": "false"}).alias("value")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each `value` into order fields. Only rejected rows keep their raw value and get a `reject_reason`.

    The reason is the first match among `bad_json`, `not_object`, `missing_field`, `bad_number` and
    `bad_time`. Valid messages are parsed once; only rejected ones are reparsed to determine the reason.
    """
    return _with_reject_reason(messages, ORDER_FIELDS)


def decode_for_metrics(messages: DataFrame) -> DataFrame:
    """Decode messages and add `day`, `hour` and the exact `amount`, which are null if and only if rejected."""
    return _with_reject_reason(messages, (*ORDER_FIELDS, *_DERIVED_COLUMNS))


def parse_valid_orders(messages: DataFrame) -> DataFrame:
    """Return the rows that `decode_for_metrics` accepts, without computing reject reasons."""
    return (
        _parse_messages(messages, ORDER_SCHEMA)
        .dropna(subset=_REQUIRED_METRIC_COLUMNS)
        .drop("value", "_is_typed")
    )


def parse_fractional_orders(messages: DataFrame) -> DataFrame:
    """Parse messages that may contain fractional numbers and return the valid orders with their `day`.

    Numbers are parsed as exact decimals and rounded to two places, with ties away from zero. Quoted numbers
    and those of 10^12 or more make an order invalid.
    """
    schema = struct_of(
        **{
            name: "double" if name in NUMBER_FIELDS else "string"
            for name in ORDER_FIELDS
        }
    )
    parsed_df = compute_once(
        _parse_messages(messages, schema),
        **{name: _parse_exact_decimal(name) for name in NUMBER_FIELDS},
    )
    return parsed_df.dropna(subset=[*REQUIRED_FIELDS, "day", "hour"]).select(
        *ORDER_FIELDS, "day"
    )


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return decoded_df.filter(F.col("reject_reason").isNull()).drop(
        "value", "reject_reason"
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their source metadata, raw `value` and `reject_reason`."""
    return decoded_df.filter(F.col("reject_reason").isNotNull()).drop(
        *ORDER_FIELDS, *_DERIVED_COLUMNS
    )


def fail_on_reject(decoded_df: DataFrame) -> DataFrame:
    """Enforce strict mode: return the same rows, but fail any action at the first rejected message."""
    error_message = F.concat_ws(
        ": ", F.lit("rejected message"), "reject_reason", "value"
    )
    return decoded_df.filter(
        F.assert_true(F.col("reject_reason").isNull(), error_message).isNull()
    )


def enrich(orders: DataFrame) -> DataFrame:
    """Add `day`, `hour`, a 64-bit `amount` and an `is_valid` completeness flag to typed orders."""
    enriched_df = amounts.cast_amounts_to_long(_with_derived_columns(orders))
    return enriched_df.withColumn(
        "is_valid", _all_not_null(map(F.col, (*_REQUIRED_METRIC_COLUMNS, "amount")))
    )


def filter_valid(orders: DataFrame) -> DataFrame:
    """Return the typed orders that are valid for metrics, with `day`, `hour` and the exact `amount`."""
    return _with_derived_columns(orders).filter(
        _all_not_null(map(F.col, _REQUIRED_METRIC_COLUMNS))
    )


def with_instant(orders: DataFrame) -> DataFrame:
    """Add `instant` and `amount` to typed orders; `instant` is null unless `event_time` is an exact timestamp."""
    return compute_once(orders, instant=event_instant(F.col("event_time"))).withColumn(
        "amount", _amount()
    )


def _amount() -> Column:
    return amounts.multiply_exact(F.col("quantity"), F.col("unit_price"))


def _with_derived_columns(orders: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    return compute_once(
        orders, day=event_day(event_time), hour=event_hour(event_time)
    ).withColumn("amount", _amount())


def _parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed fields, all null unless the message is a JSON object matching `schema` (`_is_typed`)."""
    wrapped_df = compute_once(
        messages, _order=json_text.parse_wrapped(F.col("value"), schema)
    )
    parsed_df = wrapped_df.withColumn(
        "_order", json_text.unwrap_object(F.col("_order"))
    )
    fields = [f"_order.{name}" for name in schema.names]
    return _with_derived_columns(
        parsed_df.select(
            *messages.columns, *fields, F.col("_order").isNotNull().alias("_is_typed")
        )
    )


def _with_reject_reason(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    output_cols = {
        "value": F.when(~is_valid, F.col("value")),
        **{name: F.when(is_valid, F.col(name)) for name in fields},
    }
    validated_df = compute_once(
        _parse_messages(messages, ORDER_SCHEMA), reject_reason=_reject_reason()
    )
    return validated_df.withColumns(output_cols).select(
        *messages.columns, *fields, "reject_reason"
    )


def _reject_reason() -> Column:
    raw_json = F.col("value")
    string_fields = json_text.parse_fields(
        raw_json, struct_of(**dict.fromkeys(REQUIRED_FIELDS, "string"))
    )
    parse_error = (
        F.when(~json_text.is_json(raw_json), "bad_json")
        .when(~json_text.starts_with_object(raw_json), "not_object")
        .when(
            ~_all_not_null(string_fields[name] for name in REQUIRED_FIELDS),
            "missing_field",
        )
        .otherwise("bad_number")
    )
    return (
        F.when(~F.col("_is_typed"), parse_error)
        .when(~_all_not_null(map(F.col, REQUIRED_FIELDS)), "missing_field")
        .when(F.col("day").isNull() | F.col("hour").isNull(), "bad_time")
    )


def _all_not_null(columns: Iterable[Column]) -> Column:
    return reduce(and_, [column.isNotNull() for column in columns])


def _parse_exact_decimal(name: str) -> Column:
    """Cast whole numbers directly, but reparse fractions as decimals: a double cannot hold 1.005 exactly."""
    double_value = F.col(name)
    decimal_value = json_text.parse_fields(
        F.col("value"), struct_of(**{name: "decimal(38,26)"})
    )[name]
    is_safe_integer = (double_value == F.rint(double_value)) & (
        F.abs(double_value) < _DECIMAL_LIMIT
    )
    return F.when(is_safe_integer, double_value.try_cast("decimal(15,2)")).when(
        F.abs(double_value) <= _DECIMAL_LIMIT, decimal_value.try_cast("decimal(15,2)")
    )
