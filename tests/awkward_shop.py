"""A small shop dataset covering edge cases: nulls, ties, duplicates, boundary values and hot keys.

All names, emails, phone numbers and card numbers are synthetic, and the malformed JSON is
intentional.
"""

from __future__ import annotations

import itertools
import json
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

GUEST_CUSTOMER_ID = 7
HUGE_ID = 2**62 + 1
CUSTOMER_IDS = [-3, 0, HUGE_ID, *range(1, 90)]
# Daylight saving time starts in North America on this date, which must not affect results.
START = datetime(2025, 3, 9)
NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    None,
    "",
    " ",
    "ana",
    " o'ra-LEE ",
    "émile  zola",
    "A b\tCd",
    "ЖАНА",
    "𠮷岚",
    "x_2nd",
    "van der",
    "L" * 101,
]
COUNTRIES = [
    None,
    "",
    "United States",
    " canada ",
    "United Kingdom",
    "Germany",
    "germany",
    "Japan\t",
    "Atlantis",
]
BIRTH_DATES = [
    None,
    "",
    "1990-05-03",
    "1990-5-3",
    "1990-02-30",
    "0000-01-01",
    "0001-01-01",
    "1990-05-03\n",
    "3.5.1990",
]
COORDINATES = [
    (52.5, 13.4),
    (52.5, 13.4),
    (48.9, 2.3),
    (40.7, -74.0),
    (-52.5, -166.6),
    (90.0, 180.0),
    (None, 1.0),
    (1.0, None),
    (999.0, 0.0),
    (NAN, 0.0),
]
EVENT_GAPS = [timedelta(hours=hours) for hours in (0, 0, 1, 2, 6, 6, 18, 24, 240)] + [
    timedelta(hours=6, microseconds=1)
]
ARRIVAL_DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 5, 30, 59, 60, 60, -5, -4000, 4000)
] + [timedelta(hours=1, microseconds=1)]


def _to_decimals(*values: str | None) -> list[Decimal | None]:
    return [None if value is None else Decimal(value) for value in values]


def _personal_fields(choice, index: int) -> dict:
    email = f"user{index}@shop.example"
    return {
        "first_name": choice(NAMES),
        "last_name": choice(NAMES),
        "email": choice(
            [email] * 12
            + [
                None,
                "",
                "none",
                "@x",
                "a@",
                "a@b@c",
                " Shared@Shop.Example ",
                f"{index}@TEMP.example",
            ]
        ),
        "phone": choice(
            [
                None,
                "",
                "n/a",
                "123",
                "000-000-0000",
                "+999 555-0100",
                *[f"+999 (1) 555 {index:04}"] * 8,
            ]
        ),
        "birth_date": choice(BIRTH_DATES),
        "age": choice([None, -1, 17, 18, 40, 120, 999]),
        "gender": choice([None, " Female ", "x" * 20, "x" * 21]),
        "university": choice([None, " Polytechnic "]),
    }


def _raw_customers(choice) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            **_personal_fields(choice, index),
            "city": choice(NAMES),
            "state": choice(NAMES),
            "country": choice(COUNTRIES),
            "full_address": choice(
                [None, "", " \t", "Mill", "12 Mill Lane", " 12 Mill\nLane ", "*** Mill"]
            ),
            "card_type": choice([None, " Orbis "]),
            "iban_country": choice([None, "de", " d"]),
            "created_at": choice(
                [None, START, START + timedelta(days=1), START + timedelta(days=45)]
            ),
            "updated_at": choice([None, START]),
        }
        for index, customer_id in enumerate(CUSTOMER_IDS)
    ]


def _raw_orders(choice) -> list[dict]:
    order_lines = []
    for order_id in range(-5, 700):
        customer_id = choice(
            [
                GUEST_CUSTOMER_ID,
                choice(CUSTOMER_IDS[:70]),
                choice([*CUSTOMER_IDS[:12], None, 5000]),
            ]
        )
        day_offset = choice([None, 0, 1, 2, 45, 130])
        use_valid_values = day_offset in (1, 45)
        order_lines.append(
            {
                "order_id": order_id,
                "cart_id": (
                    choice([None, *range(16)])
                    if choice([True, False])
                    else 100 + order_id % 60
                ),
                "customer_id": customer_id,
                "product_id": choice([None, *range(11)]),
                "product_name": choice([None, " Lamp "]),
                "product_category": choice(
                    [None, "", " ", " Tea", "tea", "tea\t", *"abcdefg"]
                ),
                "quantity": choice(
                    [1, 2, 3] if use_valid_values else [None, -1, 0, 1, 1, 2, 2**31 - 1]
                ),
                "price": choice(
                    _to_decimals(
                        "0.05",
                        "9.99",
                        "10000",
                        "10000.01",
                        *([] if use_valid_values else [None, "0", "-1"]),
                    )
                ),
                "discount_percentage": choice(
                    _to_decimals(None, "0", "10", "50", "-5", "150")
                ),
                "line_total": choice(
                    _to_decimals(
                        None,
                        "0",
                        "-900",
                        "9.99",
                        "100",
                        "250",
                        "500",
                        "1000",
                        "2000",
                        "5000",
                    )
                ),
                "region": choice([None, "", "EUROPE"]),
                "created_at": (
                    None
                    if day_offset is None
                    else START + timedelta(days=day_offset, hours=2)
                ),
            }
        )
    reloaded_lines = [
        line
        for line in order_lines
        if line["cart_id"] in (3, 101) and line["created_at"]
    ]
    return order_lines + [
        {
            **line,
            "order_id": 1000 + index,
            "created_at": line["created_at"] + timedelta(hours=1),
        }
        for index, line in enumerate(reloaded_lines)
    ]


def _checkouts(choice) -> list[dict]:
    rows, last_event_times = [], {}
    for checkout_id in random.Random(3).sample(range(10_000), 1200):
        customer_id = choice(
            [
                GUEST_CUSTOMER_ID,
                GUEST_CUSTOMER_ID,
                choice(CUSTOMER_IDS),
                choice([*CUSTOMER_IDS[:12], None, 5000]),
            ]
        )
        # Customer 2 stays just under five checkouts per day, so only a window that spans days detects a burst.
        gap = (
            timedelta(hours=choice([6, 7, 7]))
            if customer_id == 2
            else choice(
                EVENT_GAPS[:4] if customer_id == GUEST_CUSTOMER_ID else EVENT_GAPS
            )
        )
        event_time = last_event_times[customer_id] = (
            last_event_times.get(customer_id, START) + gap
        )
        latitude, longitude = choice(COORDINATES)
        row = {
            "checkout_id": checkout_id,
            "cart_id": checkout_id % 900 or None,
            "customer_id": customer_id,
            "event_at": choice(
                [event_time] * 60 + [None, None, datetime(9999, 12, 30)]
            ),
            "received_at": event_time + choice(ARRIVAL_DELAYS),
            "amount": choice(
                _to_decimals(
                    None, "0", "-5", "100", "100", "100", "100", "300", "300.01", "1500"
                )
            ),
            "latitude": latitude,
            "longitude": longitude,
            "device_token": choice(
                [None, "", *[f"own-{customer_id}"] * 12, f"pair-{choice(range(150))}"]
            ),
        }
        rows += [row] * choice([1] * 10 + [2, 3])
    return rows + [rows[5]] * 400


def _users(choice) -> list[dict]:
    def make_address():
        return {
            "address": "3 Mill Lane",
            "city": choice(NAMES),
            "country": choice(COUNTRIES),
            "postal_code": " 0042",
        }

    users = [
        {
            "id": choice([None, GUEST_CUSTOMER_ID, *range(70, 110)]),
            **_personal_fields(choice, index),
            "address": choice([None, {}, make_address(), make_address()]),
            "company": choice(
                [
                    None,
                    {},
                    {"name": "N" * 256, "title": "Clerk", "department": "D" * 100},
                ]
            ),
            "bank": choice(
                [
                    None,
                    {"card_number": "12", "iban": "x"},
                    {"card_number": "00001234", "iban": "XX00"},
                ]
            ),
        }
        for index in range(70)
    ]
    return [
        {"doc_seq": position, **user}
        for position, user in enumerate(users + users[:10])
    ]


def _carts(choice) -> list[dict]:
    def make_product():
        return {
            "id": choice([None, 1, 2]),
            "title": choice([None, " Lamp "]),
            "category": choice([None, "Tea"]),
            "quantity": choice([None, -2, 0, 1, 3, 2**31 - 1]),
            "price": choice(
                [
                    None,
                    0.0,
                    0.145,
                    0.285,
                    -1.005,
                    19.99,
                    99999999.99,
                    99999999.995,
                    1e10,
                    NAN,
                    INFINITY,
                ]
            ),
            "discount_percentage": choice(
                [None, 0.0, 12.345, 50.0, 100.0, -999.99, 1000.0, NAN]
            ),
        }

    carts = [
        {
            "id": choice([None, *range(8), *range(1000, 1040)]),
            "user_id": choice(
                [None, GUEST_CUSTOMER_ID, GUEST_CUSTOMER_ID, 5000, 3, *range(70, 80)]
            ),
            "products": choice(
                [
                    None,
                    [],
                    [None],
                    *([make_product() for _ in range(size)] for size in (1, 2, 3, 9)),
                ]
            ),
        }
        for _ in range(150)
    ]
    return [
        {"doc_seq": position, **cart}
        for position, cart in enumerate(carts + carts[:20])
    ]


def page(endpoint: str, documents: list[dict]) -> str:
    """Serialize documents as a JSON response body with the API's camelCase keys."""
    body = json.dumps({"skip": 0, endpoint: documents})
    return re.sub(
        r'"[a-z_]+":',
        lambda key_match: re.sub(
            r"_([a-z])", lambda match: match[1].upper(), key_match[0]
        ),
        body,
    )


def _responses(choice) -> list[dict]:
    documents = {
        "users": _users(choice),
        "carts": [
            cart
            for cart in _carts(choice)
            if cart["products"] != [None] and not re.search("nan|inf", str(cart))
        ],
    }
    rows = []
    for response_id in range(120):
        endpoint = choice(["users", "carts"])
        body = page(
            endpoint, [choice(documents[endpoint]) for _ in range(choice([0, 1, 4]))]
        )
        malformed_bodies = [
            None,
            "",
            "<html>busy</html>",
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + body,
            f"[{body}]",
            body.replace('"', "'"),
            '{"message": "busy"}',
            page(endpoint.upper(), []),
            page(endpoint, [{"id": "12"}]),
        ]
        rows.append(
            {
                "response_id": response_id,
                "request_id": choice(range(30)),
                "endpoint": choice([endpoint] * 20 + ["Users"]),
                "fetched_at": START,
                "http_status": choice([200] * 8 + [None, 500]),
                "body": choice([body, choice(malformed_bodies)]),
            }
        )
    return rows


def _task_runs() -> list[dict]:
    metrics = itertools.product(
        [None, -0.25, 0.0, 0.5, 1.0, 2.675, 15.0, 15.01], [None, -3, 0, 200, 10_000]
    )
    runs = [
        {
            "log_id": index,
            "task_id": "load",
            "logged_at": START,
            "execution_time_minutes": minutes,
            "records_processed": record_count,
        }
        for index, (minutes, record_count) in enumerate(metrics)
    ]
    return runs + runs[:7]


def _job_costs() -> list[dict]:
    metrics = itertools.product(
        _to_decimals(None, "0", "0.0001", "-0.0001", "1", "999999.9999"),
        [None, 0, 3, 200, -7],
    )
    return [
        {
            "cost_id": index,
            "job_name": "load",
            "execution_date": START + timedelta(days=index * index),
            "cost_usd": cost,
            "records_processed": record_count,
        }
        for index, (cost, record_count) in enumerate(metrics)
    ]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice
    return {
        "api_responses": _responses(choice),
        "api_users": _users(choice),
        "api_carts": _carts(choice),
        "raw_customers": _raw_customers(choice),
        "raw_orders": _raw_orders(choice),
        "checkouts": _checkouts(choice),
        "fraud_cases": [
            {
                "case_id": case_id,
                "customer_id": choice([*CUSTOMER_IDS, 5000, 6000]),
                "is_fraud": choice([None, True, False, False, False]),
                "decided_at": choice([None, START, START, datetime(2025, 6, 1)]),
            }
            for case_id in range(80)
        ],
        "payment_outcomes": [
            {
                "notice_id": notice_id,
                "checkout_id": choice([None, *[notice_id % 10_000] * 9]),
                "outcome": choice(
                    [None, "pending", "declined", "accepted", "accepted", "accepted"]
                ),
            }
            for notice_id in range(14_000)
        ],
        "task_runs": _task_runs(),
        "job_costs": _job_costs(),
    }
