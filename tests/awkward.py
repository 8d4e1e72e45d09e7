"""A small synthetic shop dataset of edge cases that the schema allows. The malformed strings are intentional.

Covers ties, duplicate names, negative and extreme amounts, negative and very large ids, months without sales, orphaned
foreign keys, key skew (one customer and one product with a third of the rows), and orders with most of the catalog.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests import builders as build
from tillwise import schema

TEXTS = (
    *(
        "",
        " ",
        "NULL",
        "null",
        "Ana",
        "ana",
        "Ana ",
        " Ana",
        "Caf\xe9",
        "Cafe\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "\U0001f600 smile",
        "\N{FULLWIDTH TILDE} wave",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash",
        "\\",
        '\\"',
        "\\N",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "\ttab",
        "# hash",
        "it's",
        "50% $off",
        "\N{BYTE ORDER MARK}mark",
    ),
    *("nul\x00byte", "\U0001f600" * 100),
)
STATES = ("SP", "SP", "RJ", "RS", "BA", "AM", "DF", "sp", " RJ", "XX", "")
REGIONS = ("Sudeste", "Sul", "Nordeste", "Norte", "sudeste", "Exterior", "", " ", None)
STATUSES = (
    *["Completed"] * 12,
    "Pending",
    "Cancelled",
    "Returned",
    "completed",
    "Completed ",
    "",
)
CHANNELS = ("Online", "Store", "Phone", "App", "online", "")
LIFECYCLES = ("Stable", "Viral", "Obsolete", "viral", "")
PRICES = (
    "0",
    "1.99",
    "2.00",
    "2.01",
    "10",
    "10",
    "10",
    "49.90",
    "250",
    "999.99",
    "-5.00",
    "30000",
)
QUANTITIES = (1, 1, 1, 1, 2, 2, 3, 19, 20, 600, 0, -1)
BAD_DATES = (
    *(
        "2025-02-30",
        "2023-02-29",
        "2024-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025-13-01",
        "20250101",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-01-01T00:00",
        "２025-01-01",
        "",
        None,
    ),
)
BAD_NUMBERS = (
    *(
        "0",
        "-0",
        "-0.00",
        "-1",
        "-0.01",
        "007",
        "1.5",
        "1.50",
        "1.505",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "12,90",
    ),
    *("NaN", "999", "1000", "99999999.99", "999999999", "9999999999", "٣", "", None),
)
HUGE_ID = 2**62


def _random_order_date(rng: random.Random) -> date:
    """Return a random order date, leaving a gap in summer 2024 and oversampling the last three days."""
    if rng.random() < 0.05:
        return date(2025, 6, rng.choice((17, 18, 19)))
    candidate = date(2023, 10, 1) + timedelta(days=rng.randrange(620))
    return (
        candidate
        if not date(2024, 6, 20) < candidate < date(2024, 9, 10)
        else _random_order_date(rng)
    )


def _random_foreign_key(rng: random.Random, ids: list[int]) -> int:
    """Return a skewed foreign key: the first id a third of the time, and occasionally a nonexistent id."""
    draw = rng.random()
    return (
        ids[0]
        if draw < 0.33
        else 777_777 if draw > 0.98 else ids[int(len(ids) * rng.random() ** 3)]
    )


def _random_order_fields(rng: random.Random, customer_ids: list[int]) -> build.Record:
    order_date = _random_order_date(rng)
    return {
        "customer_id": _random_foreign_key(rng, customer_ids),
        "order_date": order_date,
        "delivery_date": order_date
        + timedelta(days=rng.choice((-2, 0, 3, 3, 5, 20, 21))),
        "status": rng.choice(STATUSES),
        "channel": rng.choice(CHANNELS),
    }


def _generate_shop_tables(rng: random.Random) -> dict[str, list[build.Record]]:
    customer_ids = [1, -3, 0, HUGE_ID, *range(2, 120)]
    product_ids = [1, -7, 0, HUGE_ID, *range(2, 330)]
    customers = [
        build.customer(
            key,
            name=TEXTS[index % len(TEXTS)],
            email=f"user{index % 100}@example.com",
            segment=rng.choice(("Gold", "Silver", "Bronze", "gold", "")),
            city=rng.choice(TEXTS),
            state=rng.choice(STATES),
            region=rng.choice(REGIONS),
            created_at=date(2023, 1, 1) + timedelta(days=rng.randrange(500)),
        )
        for index, key in enumerate(customer_ids)
    ]
    products = [
        build.product(
            key,
            name=rng.choice(TEXTS) if index < 40 else f"Product {key}",
            category=rng.choice(TEXTS[:6]),
            brand=rng.choice(TEXTS),
            lifecycle=rng.choice(LIFECYCLES),
        )
        for index, key in enumerate(product_ids)
    ]
    orders = [
        build.order(key, **_random_order_fields(rng, customer_ids))
        for key in range(-5, 700)
    ]
    items = [
        (key, _random_foreign_key(rng, product_ids))
        for key in range(-5, 705)
        for _ in range(rng.randrange(7))
    ]
    for key, basket_size in ((800, 325), (801, 300)):
        orders.append(build.order(key, order_date="2024-03-03"))
        items += [
            (key, product_id)
            for product_id in rng.sample(product_ids[:-2], basket_size)
        ]
    for key in range(900, 1080):
        orders.append(
            build.order(
                key,
                order_date=_random_order_date(rng),
                customer_id=rng.choice(customer_ids),
            )
        )
        items += [(key, 200 + key % 15 * 3 + offset) for offset in range(4)]
    lines = [
        build.line(
            key,
            order_id=order_id,
            product_id=product_id,
            quantity=rng.choice(QUANTITIES),
            unit_price=rng.choice(PRICES),
            unit_cost=rng.choice(PRICES),
            discount_applied=rng.choice(("0", "10", "999.99")),
        )
        for key, (order_id, product_id) in enumerate(items, start=-10)
    ]
    lines.append(
        build.line(
            HUGE_ID,
            order_id=800,
            quantity=3,
            unit_price="99999999.99",
            unit_cost="-99999999.99",
        )
    )
    return dict(zip(schema.SHOP_TABLES, (customers, products, orders, lines)))


def _generate_intake_tables(rng: random.Random) -> dict[str, list[build.Record]]:
    def corrupt(record: build.Record, **choices: tuple) -> build.Record:
        return {
            **record,
            **{
                column: rng.choice(values)
                for column, values in choices.items()
                if rng.random() < 0.12
            },
        }

    def length_edge_cases(max_length: int) -> tuple:
        return ("\U0001f600" * max_length, "x" * (max_length + 1), "", "NULL", None)

    customers = [
        corrupt(
            build.raw_customer(
                row_id, id=100 + index, email=f"user{80 + index * 7 % 150}@example.com"
            ),
            id=(None, 150, 151),
            name=length_edge_cases(100),
            email=("USER1@example.com", "twice@example.com", *length_edge_cases(254)),
            segment=("gold", "Gold ", "", None),
            region=length_edge_cases(30),
            created_at=BAD_DATES,
        )
        for index, row_id in enumerate(rng.sample(range(-50, 10**6), 150))
    ]
    products = [
        corrupt(
            build.raw_product(
                row_id,
                id=270 + row_id,
                name=f"Product {270 + row_id}",
                category="",
                brand="Ana",
            ),
            id=(None, 400, 1),
            brand=length_edge_cases(50),
            cost=BAD_NUMBERS,
            suggested_price=BAD_NUMBERS,
            lifecycle=(None, None, None, *LIFECYCLES),
        )
        for row_id in range(150)
    ]
    orders = [
        corrupt(
            build.raw_order(
                row_id * 2**40,
                order_ref=f"ref-{row_id}",
                customer_id=rng.randrange(100, 260),
            ),
            order_ref=("ref-1", "REF-2", "ref-3 ", "", None),
            customer_id=(None, 1),
            order_date=BAD_DATES,
            status=(*STATUSES, None),
            channel=CHANNELS,
        )
        for row_id in range(300)
    ]
    lines = [
        corrupt(
            build.raw_line(
                row_id,
                order_ref=f"ref-{rng.randrange(310)}",
                product_id=rng.randrange(260, 430),
            ),
            order_ref=("ref-0", "REF-2", "", None),
            product_id=(None, 1),
            quantity=BAD_NUMBERS,
            unit_price=BAD_NUMBERS,
            unit_cost=BAD_NUMBERS,
            discount_applied=BAD_NUMBERS,
        )
        for row_id in range(1200)
    ]
    return dict(zip(schema.INTAKE_TABLES, (customers, products, orders, lines)))


def _generate_feed_tables(
    rng: random.Random, shop: dict[str, list[build.Record]]
) -> dict[str, list[build.Record]]:
    orders = {order["id"]: order for order in shop[schema.ORDERS]}
    customer_ids = [customer["id"] for customer in shop[schema.CUSTOMERS]]
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    feed = []
    for line in shop[schema.ORDER_ITEMS]:
        order = orders.get(line["order_id"])
        if (
            order
            and order["status"] == "Completed"
            and (str(order["order_date"]) > "2024-10-20" or order["id"] == 801)
        ):
            sold_at = build.instant(str(order["order_date"])) + rng.choice(
                (0 * day, day / 2, day - microsecond)
            )
            delay = rng.choice((-day, microsecond, day, day + microsecond, 30 * day))
            row = {
                **line,
                "item_id": line["id"],
                "customer_id": order["customer_id"],
                "sold_at": sold_at,
            }
            if rng.random() < 0.1:
                row[
                    rng.choice(
                        (
                            "customer_id",
                            "product_id",
                            "quantity",
                            "unit_price",
                            "sold_at",
                        )
                    )
                ] = None
            if rng.random() < 0.02:
                row["customer_id"] = rng.choice(customer_ids)
            feed += [{**row, "published_at": sold_at + delay}] * rng.choice(
                (0, *[1] * 20, 2, 3)
            )
    updated_ids = list(range(703, 0, -3))
    updates = [
        build.update(
            key,
            _random_foreign_key(rng, updated_ids),
            **_random_order_fields(rng, customer_ids),
        )
        for key in range(-3, 200)
    ]
    updates += [{**build.update(500, 2), **orders[2]}, *rng.sample(updates, 30)]
    id_columns = ("customer_id", "order_id", "product_id")
    delete_requests = [
        build.delete_request(
            key,
            **{
                column: rng.choice((777_777, 701, *range(2, 40)))
                for column in rng.sample(id_columns, key % 3)
            },
        )
        for key in range(60)
    ]
    events = [
        build.event(1, "viral", "2023-11-20", "2023-11-27"),
        build.event(2, "site_down", "2023-11-20", "2023-11-23"),
        build.event(3, "marketing", "2023-11-18", "2023-11-21"),
        build.event(4, "logistics_crisis", "2024-07-01", "2024-07-09"),
        build.event(5, "Marketing", "0001-01-01", "2023-10-05"),
        build.event(6, None, "2025-06-10", "9999-12-31"),
        build.event(7, "viral", None, "2024-02-01"),
        build.event(8, "viral", "2024-02-01", None),
        build.event(9, "viral", "2024-03-05", "2024-03-05"),
        build.event(10, "viral", "2024-04-09", "2024-04-02"),
        build.event(11, "marketing", "2030-01-01", "2030-02-01"),
    ]
    return {
        schema.LINE_FEED: feed,
        schema.ORDER_UPDATES: updates,
        schema.DELETE_REQUESTS: delete_requests,
        schema.MARKET_EVENTS: events,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[build.Record]]:
    rng = random.Random(seed)
    shop = _generate_shop_tables(rng)
    tables = {
        **shop,
        **_generate_intake_tables(rng),
        **_generate_feed_tables(rng, shop),
    }
    return {
        table: rng.sample(records, len(records)) for table, records in tables.items()
    }
