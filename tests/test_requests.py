"""Test request body validation against a strict reference built on Python's JSON parser."""

import json
import random
import re
from decimal import Decimal

from tablegate import CUSTOMERS, Kind
from tablegate.operators.requests import distinct_requests
from tests.awkward import EDGE_CASE_BODIES, body
from tests.builders import materialize_rows
from tests.support import index_rows_by_key

DECIMAL = re.compile(r" *[+-]?[0-9]{1,18}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})? *")


def get_expected_field_error(value, field):
    if value is None:
        return "missing_value"
    if field.allowed:
        return None if value in field.allowed else "invalid_category"
    if isinstance(value, str) and DECIMAL.fullmatch(value):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return "invalid_type"
    if field.kind is Kind.INTEGER and value != value.to_integral_value():
        return "invalid_type"
    return None if field.bounds[0] <= value <= field.bounds[1] else "out_of_range"


def get_expected_request_errors(text):
    try:
        payload = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return {None: "invalid_body"}
    errors = {
        name: get_expected_field_error(payload.get(name), CUSTOMERS[name])
        for name in CUSTOMERS.features
    }
    errors = dict.fromkeys(payload, "unexpected_field") | errors
    return {name: code for name, code in errors.items() if code}


def assert_strict_validation(spark, bodies):
    requests_df = materialize_rows(
        spark, [*enumerate(bodies)] * 2, "request_id bigint, body string"
    )
    actual = index_rows_by_key(distinct_requests(requests_df, CUSTOMERS), "request_id")
    for request_id, text in enumerate(bodies):
        assert dict(actual[request_id].errors) == get_expected_request_errors(text), (
            text or ""
        )[:300]
        assert len(actual[request_id].errors) == len(get_expected_request_errors(text))
        if actual[request_id].is_good:
            assert actual[request_id].age == float(json.loads(text)["age"])


def test_edge_case_bodies_produce_expected_errors(spark):
    # Synthetic bodies, most of them intentionally invalid.
    bodies = [
        *EDGE_CASE_BODIES,
        body(note="x\\" * 200_000),
        body(),
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ]
    ages = [
        "9" * 1001,
        "41." + "0" * 1100,
        "41." + "0" * 19 + "1",
        '"41.' + "0" * 30 + '1"',
    ]
    ages += [
        "410e-1",
        "411e-1",
        "4100.0e-2",
        "4.10E+1",
        "4.15e1",
        "0.0e-9",
        "1e-400",
        "-",
        "1.e1",
    ]
    bodies += [body(age="?").replace('"?"', age) for age in ages]
    bodies += ["{1:2}", '{"a":[1,-2.5e3,{"b":0}]}', body(note="x" * 21_000_000)]
    assert_strict_validation(spark, bodies)


def test_long_field_names_and_deep_nesting_produce_expected_errors(spark):
    # Synthetic bodies that exceed Spark's JSON parser limits, some intentionally malformed.
    arrays = "[" * 1100 + '"]",1' + "]" * 1100
    objects = '{"a":' * 1100 + "true" + "}" * 1100
    nested_values = [
        arrays,
        objects,
        arrays[:-1],
        arrays.replace("1", "1,"),
        objects.replace("true", ""),
    ]
    bodies = [
        body(**{name: "?"}).replace('"?"', value)
        for name in ("age", "region", "note")
        for value in nested_values
    ]
    long_name = {'é"[' * 20_000: None}
    bodies += [
        body(**long_name, age=age) for age in (41, "41", 17, None, False, [], {})
    ]
    assert_strict_validation(
        spark, [*bodies, arrays, f"{objects},{{}}", body(**long_name)[:-1]]
    )


def test_fuzzed_bodies_produce_expected_errors(spark):
    # Synthetic bodies with random insertions and deletions. Half also contain a deeply nested value.
    rng, bodies = random.Random(0), []
    tokens = [
        *'{}[]:,"\\ \t0-.e',
        "",
        "true",
        "null",
        '"a"',
        '"a":',
        '{"boxed":',
        '"end":null',
    ]
    for i in range(3000):
        text = body(note=[{"a": [1, "]"], "b": False}, None], deep="?")
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        bodies.append(text.replace('"?"', "[" * 1001 + "]" * 1001) if i % 2 else text)
    assert_strict_validation(spark, bodies)
