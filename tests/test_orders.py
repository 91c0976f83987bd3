import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df, make_order_json, order, rows
from tillstream.jobs.decoding import decode_messages
from tillstream.operators import orders
from tillstream.schema import ORDER_FIELDS, struct_of
from tillstream.sources.store import REJECTS_TABLE, Store


def make_messages_df(spark, values):
    return make_df(spark, struct_of(number="long", value="string"), enumerate(values))


def test_decode_reports_first_matching_reject_reason(spark):
    # These messages are deliberately malformed.
    expected = {
        None: "bad_json",
        "": "bad_json",
        make_order_json()[:-1]: "bad_json",
        make_order_json() + " junk": "bad_json",
        make_order_json() + ",null]}": "bad_json",
        make_order_json() + ",null]} junk": "bad_json",
        make_order_json(item_id="NUMBER").replace('"NUMBER"', "01.5"): "bad_json",
        make_order_json().replace('"', "'"): "bad_json",
        "null": "not_object",
        f"[{make_order_json()}]": "not_object",
        "{}": "missing_field",
        make_order_json(item_id=None, quantity=1.5): "missing_field",
        make_order_json().replace("category", "Category"): "missing_field",
        make_order_json(quantity=2.0, event_time="noon"): "bad_number",
        make_order_json(unit_price="100"): "bad_number",
        make_order_json(unit_price=2**63): "bad_number",
        make_order_json(event_time="2024-02-30T08:00:00Z"): "bad_time",
        make_order_json(event_time="2024-03-01"): "bad_time",
        make_order_json(
            order_id=None,
            user_id=None,
            item_id="",
            category="",
            quantity=0,
            unit_price=-(2**63),
        ): None,
    }
    decoded_df = orders.decode(make_messages_df(spark, expected))
    assert rows(decoded_df, "number", "reject_reason") == list(
        enumerate(expected.values())
    )
    assert set(rows(decoded_df.dropna(subset="reject_reason"), *ORDER_FIELDS)) == {
        (None,) * len(ORDER_FIELDS)
    }


def test_decode_ignores_formatting_key_order_and_unknown_fields(spark):
    fields = order(item_id=' "i":\né\U0001f35c ')
    payloads = [
        json.dumps(fields, indent=2),
        json.dumps(fields, sort_keys=True, ensure_ascii=False, separators=(",", ":")),
        json.dumps({"note": {"quantity": 9}, "flaw": 1, **fields, "day": "x"}),
        json.dumps({"long": 10**1100, "deep": "NESTED", **fields}).replace(
            '"NESTED"', "[" * 1100 + "]" * 1100
        ),
    ]
    assert rows(orders.decode(make_messages_df(spark, payloads)), *ORDER_FIELDS) == [
        tuple(fields.values())
    ] * len(payloads)


def test_number_in_string_field_is_decoded_as_string(spark):
    assert rows(
        orders.decode(
            make_messages_df(spark, [make_order_json(order_id=17, item_id=4)])
        ),
        "order_id",
        "item_id",
    ) == [("17", "4")]


def test_number_in_string_field_preserves_original_literal(spark):
    literals = [
        "1.5",
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "10000000.0",
        "12345678901234567890.5",
    ]
    template = make_order_json(item_id="NUMBER", category='{"item_id": 1.50}')
    values = [template.replace('"NUMBER"', literal) for literal in literals]
    values.append(template.replace('"item_id": "NUMBER"', '"item\\u005Fid"\n:2.50 '))
    assert rows(
        orders.decode(make_messages_df(spark, values)), "number", "item_id", "category"
    ) == [
        (i, literal, '{"item_id": 1.50}')
        for i, literal in enumerate([*literals, "2.50"])
    ]


def test_large_amounts_are_exact(spark):
    values = [
        make_order_json(quantity=-(2**63), unit_price=2**63 - 1),
        make_order_json(quantity=3),
    ]
    assert rows(
        orders.decode_for_metrics(make_messages_df(spark, values)),
        "day",
        "hour",
        "amount",
        "reject_reason",
    ) == [
        (date(2024, 3, 1), 8, -(2**63) * (2**63 - 1), None),
        (date(2024, 3, 1), 8, 300, None),
    ]


def test_fractional_prices_are_parsed_exactly_and_rounded_half_away_from_zero(spark):
    prices = [
        "2",
        "2.0",
        "1.005",
        "-1.005",
        "1.00499999999999999999",
        "15e-1",
        '"2"',
        "1e12",
        "true",
    ]
    values = [
        make_order_json(unit_price="PRICE").replace('"PRICE"', price)
        for price in prices
    ]
    expected = ["2", "2", "1.01", "-1.01", "1", "1.5"]
    assert rows(
        orders.parse_fractional_orders(make_messages_df(spark, values)), "unit_price"
    ) == sorted((Decimal(price),) for price in expected)


def test_rejected_messages_are_stored_with_their_raw_value(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    decode_messages(make_messages_df(spark, [make_order_json(), "till offline"]), store)
    assert rows(store.read(REJECTS_TABLE)) == [(1, "till offline", "bad_json")]


def test_strict_mode_fails_and_publishes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="bad_json: till offline"):
        decode_messages(
            make_messages_df(spark, [make_order_json(), "till offline"]),
            store,
            strict=True,
        )
    assert not store.snapshot().tables
    assert (
        decode_messages(
            make_messages_df(spark, [make_order_json()]), store, strict=True
        ).count()
        == 1
    )
