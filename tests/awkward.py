"""Generate small edge-case tables that conform to the schemas.

All values are synthetic, including the malformed payloads. Columns have low cardinality and
timestamps fall on or near the thresholds that jobs use, so ties, nulls, duplicates and boundary
cases are common. The data is skewed: one device and one product have about a third of the rows.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.folders import DAY, MINUTE, NEW_YEAR, OPTION_FIELDS, SECOND, T0, make_message

_AGENTS = [
    None,
    "",
    "Mozilla/5.0 (Linux; Android 14; KV-1 Build/UP1A) AppleWebKit/537.36 Chrome/1 Mobile Safari/5",
    "Mozilla/5.0 (Linux; Android 9; tab (8) play) AppleWebKit/537.36 Chrome/1 Safari/5 EdgA/1",
    "Mozilla/5.0 (Linux; Android 9; ) AppleWebKit/537.36 OPR/1",
    "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36",
    "Mozilla/5.0 (iPad) FxiOS/1 Mobile/15 Safari/604.1",
    "Mozilla/5.0 (Macintosh) Safari/605 ShelfSPIDER/2",
]

_EVENT_VALUES = {
    "ip": [None, "", "10.0.0.1", "10.0.0.1", "::1", "10.0.0.2, 10.0.0.3"],
    "user_agent": _AGENTS,
    "resolution": [None, "", "390x844", "390x844", "1920x1080"],
    "user_id_db": [None] * 40
    + [""] * 40
    + ["7", "007", "42", "d1", "é", "😀", "\uffff"],
    "device_id": [None, "", " ", "D1", "42", *(f"d{n}" for n in range(12))]
    + ["robot"] * 9,
    "api_version": [None, "", "1.0", "2.0"],
    "store_id": [None, "", "7", "07", "7.0", " 7\t", "-3", "-.", "outlet", "aanwHxEI"],
    "local_time": [
        None,
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-01-07 24:00:00",
        "2024-01-07 00:00:60",
        "2024-09-29 02:50:00",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2024-1-7 1:00:00",
        "2024-01-07T01:00:00",
        "2024-01-07 01:00:00\n",
    ],
    "show_recommendation": [None, "", "true", " TRUE ", "false", "yes", "\ttrue"],
    "current_url": [
        None,
        "https://shop.example/?q=Caf%C3%A9++au%20lait+",
        "https://shop.example/?x=1&q=caf%c3%a9+AU+LAIT&q=second",
        "https://shop.example/?faq=1&q=a%2Bb%2525#q=hidden",
        "https://shop.example/#top?q=hidden",
        "https://shop.example/?q=100%",
        "https://shop.example/?q=%+1",
        "https://shop.example/?q=%ED%A0%80",
        "https://shop.example/?q=%EF%BF%BD%F0%9F%98%80",
        "https://shop.example/?q=&q=second",
        "https://shop.example/?a=?q=nested",
    ],
    "referrer_url": [
        None,
        "",
        "HTTPS://WWW.Seek.Example:8080/x",
        "https://seek.example?x",
        "android-app://www.www.seek.example",
        "seek.example/no-scheme",
        "https://www./",
        "https://own.example/page",
        *(f"http://site{n}.example#top" for n in range(6)),
    ],
    "email_address": [None, "", "a@example.com", "B@example.com ", "b@example.com"],
    "recommendation": [None, True, False],
    "utm_source": [None] * 12 + ["", "  ", "Mail", " mail ", "ads", "start", "BUY"],
    "utm_medium": [None] * 5 + ["", "CPC ", "email"],
    "collection": ["product_view"] * 10
    + ["cart_add"] * 3
    + ["search"] * 2
    + ["purchase", "Product_View", "", None],
    "product_id": [None, "", "01", "1.5", "42", "é", "😀", "\uffff", "2147483648"]
    + ["1"] * 5,
    "id": [None, "t1", "t2"],
}

_EDGE_CASE_TIMESTAMPS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -1500.0,
    -0.5,
    1e9,
    1e10,
    1e15,
    1.7e18,
    9.9e18,
    -62_135_596_800_000.0,
    -62_135_596_800_001.0,
    253_402_300_799_999.0,
    253_402_300_800_000.0,
]

_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" null ",
    b"5",
    b"{}",
    b'[{"_id": "e1"}]',
    b'{"_id": "e1", "ip": ',
    b'{"_id": "e1", "option": [{"value_id": nul',
    b'{"_id": "caf\xe9"}',
    b'{"_id": "\xed\xa0\x80"}',
    b"{'collection': 'heartbeat', 'store_id': '7'}",
    b'{"_id": "e2"} ok',
    b'{"ip": "a", "ip": "b", "IP": "c", "\\u0069d": 5, "NaN": NaN}',
    b'{"time_stamp": "17", "recommendation": "true", "option": {}, "store_id": 7}',
    b'{"option": [null, {}, {"option_id": 301, "value_id": false}], "ip": {"v": [4]}}',
    b'{"option": [{}, 5], "_id": "e3"}',
]

_KEYS = [42, 142_593_372, -3, 1, 1, 1, 7, 2**40]
_DATE_KEYS = [None, 19700101, 20240101, 20240106, 20240201]
_ADDRESSES = [
    None,
    "",
    "::1",
    "10.0.0.256",
    "010.0.0.01",
    " 10.0.0.1",
    "10.0.0.1\n",
    "0.0.0.0",
]


def _random_timestamp(rng: Random) -> float | None:
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    day = rng.choice([0, 0, 0, 1, 6, 7, 8, 14, 27, 28, 34, 35, 36, 41])
    jitter = rng.choice([0, 0, 0, 0.5, 1, -1, MINUTE, 6 * SECOND * rng.randrange(10)])
    return float(
        T0 + day * DAY + 30 * MINUTE * rng.choice([0, 0, 1, 2, 15, 16, 17]) + jitter
    )


def _random_options(rng: Random) -> list | None:
    labels = [None, "", " ", "Size", " size", 'M "tall"\n😀\\']
    elements = [
        (
            {field: rng.choice(labels) for field in OPTION_FIELDS}
            if rng.random() < 0.8
            else None
        )
        for _ in range(rng.randrange(4))
    ]
    return rng.choice([None, elements, elements * 2])


def _events(rng: Random, size: int) -> list[dict]:
    def make_event() -> dict:
        fields = {name: rng.choice(values) for name, values in _EVENT_VALUES.items()}
        event_id = rng.choice(
            [None, "", "5", f"e{rng.randrange(size)}", f"e{rng.randrange(size)}"]
        )
        return {
            **fields,
            "_id": event_id,
            "time_stamp": _random_timestamp(rng),
            "option": _random_options(rng),
        }

    return _with_duplicates(rng, [make_event() for _ in range(size)])


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _topic(rng: Random, payloads: list[bytes | None]) -> list[dict]:
    def make_message_time(index: int):
        return NEW_YEAR + timedelta(days=rng.choice([0, 1, 7]), minutes=5 * (index % 8))

    return [
        make_message(
            2**32 + 3 * index,
            payload,
            rng.choice([0, 0, 1, 5]),
            msg_time=make_message_time(index),
        )
        for index, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]


def _random_facts(rng: Random, size: int) -> list[dict]:
    def make_fact() -> dict:
        timestamp = _random_timestamp(rng)
        address = f"10.0.{rng.choice([0, 63, 64, 65, 200])}.{rng.choice([0, 1, 255])}"
        return {
            **{
                key: rng.choice(_KEYS)
                for key in ("view_id", "device_id", "store_id", "user_id")
            },
            "product_id": rng.choice([*_KEYS, *range(100, 112)]),
            "date_id": rng.choice(_DATE_KEYS),
            "location_id": rng.choice([None, 999]),
            "ip_address": rng.choice([address, address, rng.choice(_ADDRESSES)]),
            "referrer_url": rng.choice(_EVENT_VALUES["referrer_url"]),
            "time_stamp": (
                int(timestamp)
                if timestamp is not None and abs(timestamp) < 2e18
                else None
            ),
        }

    return _with_duplicates(rng, [make_fact() for _ in range(size)])


def _random_rows(rng: Random, size: int, **values: list) -> list[dict]:
    return [
        {name: rng.choice(choices) for name, choices in values.items()}
        for _ in range(size)
    ]


def _random_ip_blocks(rng: Random) -> list[dict]:
    bounds = [
        10 * 2**24 + offset for offset in (0, 1, 255, 16_383, 16_384, 16_641, 40_000)
    ]
    locations = {
        "location_id": [1, 2, 3],
        "country": [None, "A", "B"],
        "city": [None, "X"],
    }
    blocks = _random_rows(rng, 20, first_ip=bounds, last_ip=bounds, **locations)
    blocks.append({"first_ip": -5, "last_ip": 5, "location_id": 4})
    return [{**block, "block_id": 100 - index} for index, block in enumerate(blocks)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    payloads = [
        json.dumps(event).encode() for event in _events(rng, 300)
    ] + _EDGE_CASE_PAYLOADS
    names = [None, "", "Zed", "é", "😀", "\uffff"]
    return {
        "raw_events": _events(rng, 1500),
        "source_messages": _topic(
            rng, [*payloads[200:], *payloads[340:], b"1" * 8192, b"1" * 8193]
        ),
        "view_messages": _topic(rng, payloads),
        "wh_fact_view": _random_facts(rng, 1000),
        "wh_dim_product": _random_rows(
            rng, 12, product_id=[*_KEYS, 5], product_name=names
        ),
        "wh_dim_store": _random_rows(rng, 8, store_id=[*_KEYS, 5], store_name=names),
        "wh_dim_user": _random_rows(
            rng, 8, user_id=_KEYS, email_address=_EVENT_VALUES["email_address"]
        ),
        "wh_dim_device": _random_rows(
            rng, 30, device_id=[*_KEYS[1:], *range(20)], user_agent=_AGENTS, os=names
        ),
        "wh_dim_date": _random_rows(
            rng,
            9,
            date_id=_DATE_KEYS[:-1],
            full_date=[None, date(2024, 1, 1)],
            year=[None, 2023, 2024],
            month=[None, 1, 12],
            is_weekend=[None, True, False],
        ),
        "product_catalog": _random_rows(
            rng,
            30,
            product_id=_EVENT_VALUES["product_id"][1:],
            product_name=names,
            category=[None, "lamps", "tents", "unknown"],
            list_price=[None, Decimal("0.10"), Decimal("99999999.99")],
            updated_at=[NEW_YEAR + timedelta(days=days) for days in (0, 1, 7, 35)],
        ),
        "store_catalog": [
            {
                "store_id": 1,
                "store_name": "One",
                "country": "A",
                "host": "WWW.Own.Example",
            },
            {"store_id": 7, "country": "A"},
            {"store_id": -3, "store_name": "", "country": "unknown"},
            {
                "store_id": 99,
                "store_name": "Unvisited",
                "country": "B",
                "host": "own.example",
            },
        ],
        "ip_blocks": _random_ip_blocks(rng),
    }
