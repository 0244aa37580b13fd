"""Compare the strict JSON parsers with a Python reference, using edge cases for every field.

All inputs are synthetic, and most are deliberately invalid.
"""

import json
import random
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlake.functions import json_fields as js
from orderlake.operators.outbox import to_messages
from orderlake.schemas import API_REQUESTS, OUTBOX, TOPIC_MESSAGES
from tests.build import parse_utc, make_df, message, outbox_row
from tests.compare import collect_dicts, collect_sorted_tuples

NUMBERS = """0 -0 -0.0 1 -1 2 2.0 2.5 0.004 0.005 12.345 -12.345 1e2 1E+2 1020000e-1 25e-1 1e-30
    1e30 1e400 99999999.994 99999999.995 -99999999.995 2147483647 2147483648 4294967295 4294967296
    9007199254740993 9223372036854775807 9223372036854775807.0 9223372036854775808
    2.0000000000000000001 2.0000000000000000001e0 9007199254740993e0 0e5000 1e-5000 10e-1 100e-3
    1e-999999999999 1e999999999 0.00499999999999999999999e0 -2e0""".split()
NUMBERS += ["2." + "0" * 50, "2." + "0" * 50 + "1"]
STRING_VALUES = [
    "",
    " ",
    "x",
    "12,000",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "01",
    ".5",
    "0x1",
    "NaN",
    "null",
    "주문",
]
OTHER_JSON_VALUES = [
    "null",
    "true",
    "false",
    "[]",
    "[1]",
    "[null]",
    "[{}]",
    "{}",
    '{"a": 1}',
]
VALUES = [*NUMBERS, *map(json.dumps, NUMBERS + STRING_VALUES), *OTHER_JSON_VALUES]


def try_parse_json(raw_json: str | None) -> object:
    try:
        return json.loads(
            raw_json or "", parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return None


def parse_quoted_number(value: object) -> object:
    is_trimmed_string = isinstance(value, str) and value == value.strip()
    return try_parse_json(value) if is_trimmed_string else value


def cents(value: object) -> Decimal | None:
    if isinstance(value, Decimal) and value.copy_abs() < Decimal("99999999.995"):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def price(value: object) -> Decimal | None:
    value = parse_quoted_number(value)
    return cents(value) if isinstance(value, Decimal) and value > 0 else None


def make_int_parser(low: int, high: int) -> Callable[[object], int | None]:
    def parse_int(value: object) -> int | None:
        is_valid = (
            isinstance(value, Decimal) and low <= value <= high and value == int(value)
        )
        return int(value) if is_valid else None

    return parse_int


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def quantity(value: object) -> int | None:
    return make_int_parser(1, js.MAX_INT)(parse_quoted_number(value))


def generate_field_variants(fields: dict) -> Iterator[str]:
    """Yield JSON with each field in turn omitted, renamed to uppercase or set to each edge case."""
    for name in fields:
        others = {key: value for key, value in fields.items() if key != name}
        yield json.dumps(others)
        yield json.dumps(others | {name.upper(): fields[name]})
        yield from (
            json.dumps(others | {name: "?"}).replace('"?"', value) for value in VALUES
        )


def generate_malformed_json(fields: dict) -> Iterator[str | None]:
    """Yield the JSON object truncated at every length, wrapped, padded or with trailing data."""
    valid_json = json.dumps(fields)
    yield from (valid_json[:length] for length in range(len(valid_json) + 1))
    yield from (
        valid_json + suffix
        for suffix in (
            "x",
            "}",
            "]",
            ",",
            ",null",
            valid_json,
            f",{valid_json}",
            " \n\t",
        )
    )
    yield from (
        valid_json + suffix
        for suffix in (",null] junk", ",0]", ",{}]", "]]", ',{"seal":0}]')
    )
    yield from (
        valid_json[:-1] + f', "x": {token}}}'
        for token in ("01e5", "1.e5", "1e", r'"\": 1e5"', "1e5")
    )
    yield from (
        f"[{valid_json}]",
        json.dumps(valid_json),
        f"\r\n {valid_json}",
        valid_json.replace('"', "'"),
        None,
    )
    yield from (
        valid_json[:-1] + suffix
        for suffix in (",}", ', "x": NaN}', ', "x": null}', *OTHER_JSON_VALUES)
    )
    yield f"{valid_json[:-1]}, {valid_json[1:]}"


def decode_values(
    spark, field_type: js.FieldType, values: list[str]
) -> dict[str, object]:
    rows = [
        message(n, f'{{"field": {value}}}', key=value) for n, value in enumerate(values)
    ]
    decoded_df = js.decode(
        make_df(spark, TOPIC_MESSAGES, rows), "value", [js.Field("field", field_type)]
    )
    return {
        row["key"]: row["field"]
        for row in collect_dicts(decoded_df.select("key", "field"))
    }


@pytest.mark.parametrize(
    ("kind", "read"),
    [
        (js.TEXT, text),
        (js.IDENTIFIER, lambda value: text(value) or None),
        (js.AMOUNT, cents),
        (js.PRICE, price),
        (js.UNSIGNED_INT, make_int_parser(0, js.MAX_UNSIGNED_INT)),
        (js.VERSION, make_int_parser(0, js.MAX_BIGINT)),
        (js.integer_type(1, js.MAX_INT, may_be_quoted=True), quantity),
    ],
    ids=["text", "identifier", "amount", "price", "count", "version", "quantity"],
)
def test_each_field_type_matches_python_reference(spark, kind, read):
    assert decode_values(spark, kind, VALUES) == {
        value: read(try_parse_json(value)) for value in VALUES
    }


def test_timestamps_apply_utc_offset_and_are_floored_to_milliseconds(spark):
    valid = {
        "2025-06-01T08:59:59.9999+09:00": parse_utc("2025-05-31 23:59:59.999"),
        "2025-06-01T00:00:00-0730": parse_utc("2025-06-01 07:30:00"),
        "2025-06-01T00:00+02": parse_utc("2025-05-31 22:00:00"),
        "2025-06-01T00:00:00": parse_utc("2025-06-01 00:00:00"),
        "20250618T120000Z": parse_utc("2025-06-18 12:00:00"),
        "20250618T1230": parse_utc("2025-06-18 12:30:00"),
        "20250618T120001,25+0930": parse_utc("2025-06-18 02:30:01.250"),
        "2025-06-18T12:00:00,5Z": parse_utc("2025-06-18 12:00:00.500"),
        "1969-12-31T23:59:59.9995Z": parse_utc("1969-12-31 23:59:59.999"),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        "2025-06-01",
        "2025-02-30T00:00:00Z",
        "2025-06-01T25:00:00Z",
        "2025-6-1T0:0:0Z",
        "now",
    ]
    expected = {
        json.dumps(value): ts for value, ts in (valid | dict.fromkeys(invalid)).items()
    }
    expected |= dict.fromkeys(VALUES)
    assert decode_values(spark, js.ISO_TIME, list(expected)) == expected


def is_valid_request(body: str | None) -> bool:
    def is_valid_item(item: object) -> bool:
        return (
            isinstance(item, dict)
            and set(item) == {"productId", "quantity", "price"}
            and bool(text(item["productId"]))
            and None not in (quantity(item["quantity"]), price(item["price"]))
        )

    request = try_parse_json(body)
    if not isinstance(request, dict):
        return False
    items = request.get("items")
    return (
        set(request) <= {"userId", "totalAmount", "shippingAddress", "status", "items"}
        and bool(text(request.get("userId")))
        and price(request.get("totalAmount")) is not None
        and all(
            isinstance(request.get(name), str | None)
            for name in ("shippingAddress", "status")
        )
        and (
            items is None or isinstance(items, list) and all(map(is_valid_item, items))
        )
    )


def test_fuzzed_payloads_match_python_validation_and_are_relayed_as_objects(spark):
    rng = random.Random(4)
    tokens = [
        *'{}[],:" ',
        "null",
        "0",
        "2e3",
        '"k":',
        ",null]",
        ',"b":1}',
        "}",
        " junk",
        r"\"",
    ]
    prefixes = [
        '{"a":1}',
        '{"a":1',
        '{"a":"',
        '{"a":[',
        f'{{"a":"{"x: 1e5 " * 9000}","b":1e5',
    ]
    suffixes = ("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2000))
    payloads = [
        rng.choices(prefixes, [20, 20, 20, 20, 1])[0] + suffix for suffix in suffixes
    ]
    outbox_df = make_df(
        spark, OUTBOX, [outbox_row(n, payload) for n, payload in enumerate(payloads)]
    )
    validity_df = js.decode(outbox_df, "payload").selectExpr("id", "json IS NOT NULL")
    assert collect_sorted_tuples(validity_df) == [
        (n, try_parse_json(payload) is not None) for n, payload in enumerate(payloads)
    ]
    for n, value in collect_sorted_tuples(
        to_messages(outbox_df), "message_id", "value"
    ):
        fields = json.loads(payloads[n]) if try_parse_json(payloads[n]) else {}
        assert json.loads(value) == {"eventType": "OrderCreated"} | fields
