"""Test payload validation, decoding and encoding. All corrupt payloads are synthetic."""

import json
import math
from random import Random

from clickmart.functions.payloads import payload_outcome
from clickmart.operators.events import curate_messages, decode_events
from clickmart.sources.publishing import to_messages
from tests.columns import evaluate, make_dataframe
from tests.compare import collect_records

VALID_PAYLOAD = (
    b'{"_id": "e\\u00e9\\"1", "time_stamp": -1.5e3, "recommendation": true, "ip": null,'
    b' "option": [null, {"option_id": 301, "value_id": false}], "extra": {"a": [NaN, -Infinity]}}'
)


def reference_decode_outcome(payload: bytes) -> str:
    try:
        return "json_null" if json.loads(payload.decode()) is None else "accepted"
    except UnicodeDecodeError:
        return "invalid_utf8"
    except ValueError:
        return "invalid_json"


def generate_mutated_payloads(count: int) -> set[bytes]:
    """Generate fuzz inputs by randomly inserting tokens and deleting bytes in short payloads."""
    rng = Random(3)
    tokens = [
        *(bytes([byte]) for byte in b"{}[],:\"'\\ \t\n\x0c\x000-+.e/#\xff"),
        b"NaN",
        b"null",
    ]
    tokens += [b"Infinity", b"INF", b"true", b"1" * 30, b"\\u12", b""]
    tokens += ["\ufeff".encode(), "\u2028".encode()]
    payloads = set()
    while len(payloads) < count:
        payload = rng.choice(
            [VALID_PAYLOAD, b"null", b"[1, 2]", b'"text"', b"0", b"{}"]
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(payload))
            payload = (
                payload[:offset]
                + rng.choice(tokens)
                + payload[offset + rng.randint(0, 2) :]
            )
        payloads.add(payload)
    return payloads


def decode_to_fields(spark, payloads) -> dict[bytes, dict]:
    """Map each payload to its non-null decoded fields."""
    rows = collect_records(
        decode_events(
            make_dataframe(spark, zip(payloads), msg_value="binary"), keep=["msg_value"]
        )
    )
    return {
        row.pop("msg_value"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    }


def test_validation_matches_python_json_parser(spark):
    trailing_data = {b"1] x", b"1} x", b"1,2] x", b"1],[2", b'1,"x":2'}
    payloads = (
        generate_mutated_payloads(20_000)
        | trailing_data
        | {b"", b"1" * 2000, b"[" * 50 + b"]" * 50}
    )
    actual = evaluate(spark, payload_outcome, payloads, "binary")
    assert {
        p: outcome
        for p, outcome in actual.items()
        if outcome != reference_decode_outcome(p)
    } == {}


def test_validation_parses_large_payloads_in_full(spark):
    payload = json.dumps({"url": 'a"\\' * 300_000, "list": ["x"] * 100_000}).encode()
    actual = evaluate(
        spark, payload_outcome, [payload, payload + b"}", payload[:-1], None], "binary"
    )
    assert list(actual.values()) == [
        "accepted",
        "invalid_json",
        "invalid_json",
        "null_value",
    ]


def test_decoding_is_permissive_per_field(spark):
    expected = {
        b'{"ip": "a", "unknown": 1, "IP": "b", "_fault": "c"}': {"ip": "a"},
        b'{"ip": "a", "ip": "b"}': {"ip": "b"},
        b'{"ip": "a", "ip": null}': {},
        b"{'ip': 'a'}": {"ip": "a"},
        b'{"ip": "a"} {"ip": "b"}': {"ip": "a"},
        b'{"ip": " \\u00e9\\n"}': {"ip": " é\n"},
        b'{"ip": 5, "id": false}': {"ip": "5", "id": "false"},
        b'{"_id": {"a": [1, 2]}}': {"_id": '{"a":[1,2]}'},
        b'{"time_stamp": "17", "recommendation": "true", "ip": "a"}': {"ip": "a"},
        b'{"time_stamp": "NaN", "ip": "a"}': {"ip": "a"},
        b'{"time_stamp": -Infinity}': {"time_stamp": -math.inf},
        b'{"option": {"ip": "b"}, "ip": "a"}': {"ip": "a"},
        b'{"option": [{}, 5], "ip": "a"}': {"ip": "a"},
        b'{"option": [null]}': {"option": [None]},
    }
    assert decode_to_fields(spark, expected) == expected


def test_undecodable_payloads_produce_all_null_rows(spark):
    truncated = [VALID_PAYLOAD[:end] for end in range(len(VALID_PAYLOAD))]
    wrong_type_or_encoding = [None, b"5", b"null", b'[{"ip": "a"}]', b'{"ip": "\xff"}']
    malformed = [
        b'{"ip": "a", "option": [{"option_id": tru}], "id": "b"}',
        b'{"ip": "a",}',
    ]
    payloads = truncated + wrong_type_or_encoding + malformed
    assert decode_to_fields(spark, payloads) == {payload: {} for payload in payloads}


def test_curated_options_are_compact_json(spark):
    options = [None, [], [None, {}], [{"value_id": '"é\n', "option_label": "size"}]]
    messages = [(json.dumps({"option": option}).encode(),) for option in options]
    curated = collect_records(
        curate_messages(make_dataframe(spark, messages, msg_value="binary"))
    )
    assert [event["option_json"] for event in curated] == [
        None,
        "[]",
        "[null,{}]",
        '[{"option_label":"size","value_id":"\\"é\\n"}]',
    ]


def test_values_are_serialized_by_data_type(spark):
    expected = {
        "X'ff00'": b"\xff\x00",
        "'é \"x\"'": 'é "x"'.encode(),
        "5": b"5",
        "true": b"true",
        "array('a', null)": b'["a",null]',
        "named_struct('a', map('b', 1.5D))": b'{"a":{"b":1.5}}',
        "CAST(NULL AS int)": None,
        "CAST(NULL AS string)": None,
    }
    for value, encoded in expected.items():
        (message,) = collect_records(
            to_messages(spark.sql(f"SELECT {value} AS v"), key="v", value="v")
        )
        assert message == {"msg_key": encoded, "msg_value": encoded or b"null"}


def test_decoding_handles_parser_edge_cases(spark):
    expected = {
        b'{"time_stamp":5,"time_stamp":"x"}': {"time_stamp": 5.0},
        b'{"time_stamp":5,"time_stamp":"NaN"}': {"time_stamp": 5.0},
        b'{"store_id":NaN}': {"store_id": '"NaN"'},
        b'{"time_stamp":Infinity,"meta":{"time_stamp":"x"}}': {"time_stamp": math.inf},
        b'{"time\\u005fstamp":"NaN"}': {},
        b"{'time_stamp':'\\u004eaN','ip':'\"'}": {"ip": '"'},
        b'{"time_stamp":+INF,"ip":"a"}': {},
        b'{"x":[-INF],"ip":"a"}': {},
        b'{"x":+Infinity,"ip":"a"}': {},
        b'{"ip":"it\'s \\" +INF"} -INF': {"ip": "it's \" +INF"},
    }
    assert decode_to_fields(spark, expected) == expected


def test_oversized_tokens_and_deep_nesting_do_not_drop_events(spark):
    oversized = [b'"x":' + b"1" * 1200, b'"x":0.' + b"1" * 1200]
    oversized += [b'"x":' + b"[" * 5000 + b"]" * 5000]
    oversized += [b'"%b" :1' % name for name in (b"n" * 60_000, "😀".encode() * 25_001)]
    oversized += [b'"x":{"%b":1}' % (b"\\\"'" * 30_000), b'"x":"%b"' % (b"v" * 60_000)]
    payloads = [b'{"_id":"e",%b,"ip":"a"}' % member for member in oversized]
    assert set(evaluate(spark, payload_outcome, payloads, "binary").values()) == {
        "accepted"
    }
    assert list(decode_to_fields(spark, payloads).values()) == [
        {"_id": "e", "ip": "a"}
    ] * len(payloads)
    malformed = [b'{"%b\\x":1}' % (b"n" * 60_000), b"[" * 5000 + b"]" * 4999]
    assert set(evaluate(spark, payload_outcome, malformed, "binary").values()) == {
        "invalid_json"
    }


def test_oversized_values_in_schema_fields_do_not_affect_other_fields(spark):
    values = [b"1" * 1200, b"[" * 1500 + b"]" * 1500]
    numeric_row, nested_row = decode_to_fields(
        spark, [b'{"_id":%b,"ip":"a"}' % value for value in values]
    ).values()
    assert numeric_row == {"_id": "1" * 1200, "ip": "a"} and nested_row["ip"] == "a"
