"""Adversarial test tables that still conform to their schemas; all corruption is intentional.

Timestamps fall on a coarse grid around midnight with one microsecond of jitter, so ties and
boundary values are common. The data is skewed towards one order, one customer and one timestamp,
and contains large bursts of rows.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import (
    timestamp_at,
    messages,
    order,
    payload,
    payment,
    metric_revision,
)

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
GATEWAYS = (
    ["stripe"] * 6 + ["paypal"] * 3 + ["mercadopago", "Stripe", "", "～", "\U0001f600"]
)
STATUSES = ["failure"] * 5 + ["success"] * 3 + ["timeout", "FAILURE", ""]
AMOUNTS = [
    *map(
        Decimal, ["10.00", "10.00", "12.34", "19.99", "20.01", "25", "31", "0", "-5.25"]
    )
]
DELAYS = [
    0,
    1,
    1,
    1,
    30,
    60,
    120,
    120.000001,
    600,
    90_000,
    -120,
    -120.000001,
    -30_000_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    1741435200000,
    "0001-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5+00:00",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[{}]",
    b"42",
    b"plain text",
    b'{"event_id": "e1',
    b"\xff\xfe{",
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    metric_log = _log(rng)
    reason_by_gateway = {
        "stripe": "late_arrival",
        "paypal": "invalid_schema",
        "Stripe": "other",
    }
    return {
        "payment_archive": _generate_payments(rng)
        + [payment("huge", amount=Decimal("9" * 16 + ".99"))],
        "order_archive": _generate_orders(rng),
        "payment_messages": _generate_messages(rng, _generate_payments(rng)),
        "order_messages": _generate_messages(rng, _generate_orders(rng)),
        "dead_letter_messages": _generate_dead_letters(rng),
        "gateway_metric_log": metric_log,
        "dead_letter_metric_log": [
            row | {"reason": reason_by_gateway[row["gateway"]]}
            for row in _log(rng)
            if row["gateway"] in reason_by_gateway
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return timestamp_at(
        30 * rng.randrange(-90, 90), hours=12, microseconds=rng.choice([-1, 0, 0, 0, 1])
    )


def _random_order_id(rng: Random, hot_key_fraction: float) -> str:
    return (
        "hot"
        if rng.random() < hot_key_fraction
        else rng.choice(["", *map("o{}".format, range(150))])
    )


def _random_payment(rng: Random, **overrides) -> dict:
    event = payment(
        rng.choice(["", *map("e{}".format, range(700))]),
        _random_timestamp(rng),
        event_type=rng.choice(["payment_attempted"] * 8 + [None, "refund"]),
        payment_id=rng.choice([None] * 200 + ["", *map("p{}".format, range(1500))]),
        order_id=_random_order_id(rng, 0.3),
        amount=rng.choice(AMOUNTS),
        currency=rng.choice(["USD", "USD", "USD", "EUR", "usd", "", None]),
        gateway=rng.choice(GATEWAYS),
        status=rng.choice(STATUSES),
        failure_reason=rng.choice([None, None, "", "funds", "é", "e\u0301", "x" * 500]),
    )
    return event | overrides


def _generate_payments(rng: Random) -> list[dict]:
    rows = [_random_payment(rng) for _ in range(400)]
    hot_key_fields = {
        "event_timestamp": timestamp_at(hours=12),
        "gateway": "stripe",
        "order_id": "hot",
    }
    statuses = ["failure"] * 9 + ["timeout"]
    rows += [
        _random_payment(rng, **hot_key_fields, status=rng.choice(statuses))
        for _ in range(200)
    ]
    outage_fields = {"gateway": "down", "status": "failure", "order_id": "doomed"}
    rows += [
        _random_payment(
            rng, **outage_fields, event_timestamp=timestamp_at(20 * n, hours=12)
        )
        for n in range(60)
    ]
    rows += [_random_payment(rng, gateway="rare") for _ in range(3)]
    rows += [
        _random_payment(rng, order_id="copied", event_timestamp=timestamp_at(150 * n))
        for n in range(-1, 5)
    ]
    return rows + rows[:1] * 80 + rng.choices(rows, k=60)


def _generate_orders(rng: Random) -> list[dict]:
    rows = [
        order(
            _random_order_id(rng, 0.05),
            _random_timestamp(rng),
            event_id=f"r{rng.randrange(300)}",
            customer_id=rng.choice(
                ["guest"] * 20 + ["", *map("c{}".format, range(30))]
            ),
            amount=rng.choice(AMOUNTS),
            currency=rng.choice(["USD", "USD", "EUR", ""]),
            items_count=rng.choice([1, 2, 5, 0, -1, 2**31 - 1]),
        )
        for _ in range(250)
    ]
    rows += [row | {rng.choice(list(row)): None} for row in rng.choices(rows, k=50)]
    rows += [
        order(f"bulk{n}", timestamp_at(hours=12), customer_id="guest")
        for n in range(120)
    ]
    rows += [
        order(order_id, customer_id=f"c{n}")
        for order_id in ("hot", "doomed")
        for n in range(10, 70)
    ]
    return (
        rows
        + [order("copied")] * 100
        + [dict.fromkeys(order())]
        + rng.choices(rows, k=20)
    )


def _maybe_corrupt(rng: Random, event: dict) -> dict | bytes | None:
    field = rng.choice(list(event))
    corrupted_events = [
        rng.choice(MALFORMED_PAYLOADS),
        event | {"event_timestamp": rng.choice(EDGE_CASE_TIMESTAMPS)},
        event | {"amount": rng.choice(["12.5", "n/a", 1e39, 0.125, -0.125, [1]])},
        event
        | {"items_count": rng.choice(["2", 2.0, 2**31]), "extra": {"nested": True}},
        event | {"gateway": rng.choice([7, {"b": 1, "a": [None]}]), "flag": False},
        {
            name.upper() if name == field else name: value
            for name, value in event.items()
        },
    ]
    return rng.choice(corrupted_events) if rng.random() < 0.15 else event


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    def random_ingest_ts(event: dict) -> datetime:
        return (event["event_timestamp"] or timestamp_at()) + timedelta(
            seconds=rng.choice(DELAYS[:7])
        )

    def simulate_delivery(event: dict) -> tuple:
        ingest_ts = random_ingest_ts(event)
        if rng.random() < 0.2:
            event = event | {
                "event_timestamp": ingest_ts - timedelta(seconds=rng.choice(DELAYS))
            }
        return _maybe_corrupt(rng, event), ingest_ts

    other_events = [event for event in events if event["order_id"] != "copied"]
    copied_order_events = [event for event in events if event["order_id"] == "copied"]
    shifted_events = [
        e | {"event_timestamp": e["event_timestamp"] + timedelta(hours=12)}
        for e in copied_order_events
    ]
    rows = messages(
        simulate_delivery(event)
        for event in other_events + shifted_events
        if event["event_timestamp"]
    )
    return [row | {"msg_key": b"other"} if rng.random() < 0.03 else row for row in rows]


def _generate_dead_letters(rng: Random) -> list[dict]:
    reasons = ["late_arrival"] * 4 + ["invalid_schema"] * 3 + ["Late_Arrival", None]
    dead_letters = [
        _random_payment(rng, reason=rng.choice(reasons)) for _ in range(120)
    ]
    payloads = [
        payload(_maybe_corrupt(rng, dead_letter)) or b"" for dead_letter in dead_letters
    ]
    payloads += payloads[:1] * 40 + [b'{"reason":"invalid_schema"}'] * 5
    return messages((msg_value, _random_timestamp(rng)) for msg_value in payloads)


def _log(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(700):
        gateway = rng.choice(GATEWAYS)
        start = timestamp_at(hours=12, minutes=5 * rng.randrange(-20, 20))
        loaded_at = start + timedelta(minutes=rng.choice([1, 2, 5, 6, 10, 45]))
        total = rng.choice([1, 10, 10, 10, 20, 50, 100])
        failed = total * rng.choice([0, 1, 3, 5, 5, 9, 10]) // 10
        rows[gateway, start, loaded_at] = metric_revision(
            start, loaded_at, total, failed, gateway=gateway
        )
    hot_window_revisions = [
        metric_revision(timestamp_at(), timestamp_at(n), rng.randint(1, 99))
        for n in range(200)
    ]
    constant_rate_rows = [
        metric_revision(
            timestamp_at(300 * n, hours=12), timestamp_at(), 10, 1, gateway="steady"
        )
        for n in range(8)
    ]
    future_row = metric_revision(
        timestamp_at(days=365), timestamp_at(), 1, 1, gateway="next year"
    )
    return [
        *rows.values(),
        *hot_window_revisions,
        *constant_rate_rows,
        *[future_row] * 100,
        *list(rows.values())[:50],
    ]
