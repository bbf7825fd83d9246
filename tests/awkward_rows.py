"""A small dataset of edge cases likely to break a job. All data, including the malformed text, is synthetic."""

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# Two ids that are different as integers but equal as doubles.
LARGE_ID = 2**53
LARGE_IDS = (LARGE_ID, LARGE_ID + 1)

EDGE_CASE_TEXTS = (
    "plain",
    "Plain",
    "plain ",
    " plain",
    "",
    " ",
    "café",
    "café",
    "Ａ wide",
    "\U0001f34e apple",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    'both\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "tab\there",
    "null",
    None,
)

FEED_LINES = (
    None,
    "",
    " ",
    "row_id,sale_date,store_nbr,item_nbr,unit_sales,onpromotion",
    "row_id,",
    "1,2017-08-15,1,10,3.0,True",
    "2,2017-08-15,1,10,,",
    "3,2017-08-15,1,10,4,False",
    "3,2017-08-15,1,10,4,False",
    "4,2016-02-29,9,99,-0.5,False",
    "007,2017-07-01,01,010,00.50,",
    "999999999999999999,0001-01-01,1,10,999999999999999999.999999999999999999999,True",
    "1000000000000000000,2017-08-01,1,10,1,True",
    "5,2017-02-29,1,10,1,True",
    "5,0000-01-01,1,10,1,True",
    "5,2017-13-01,1,10,1,True",
    "5,2017-8-1,1,10,1,True",
    "5,2017-08-01,1,10,1.,True",
    "5,2017-08-01,1,10,.5,True",
    "5,2017-08-01,1,10,1e3,True",
    "5,2017-08-01,1,10,NaN,True",
    "5,2017-08-01,1,10,-,True",
    "5,2017-08-01,1,10,1,true",
    "5,2017-08-01,1,10,1,True\n",
    "5,2017-08-01, 1,10,1,True",
    "5,2017-08-01,١,10,1,True",
    "-5,2017-08-01,1,10,1,True",
    "5,2017-08-01,,10,1,True",
    ",,,,,",
    '5,2017-08-01,1,10,"1,250.5",True',
    "5;2017-08-01;1;10;1;True",
    "5,2017-08-01,1,10,1,True" * 200,
)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        **_build_grocery_tables(rng),
        **_build_context_tables(rng),
        **_build_lab_tables(rng),
    }


def _build_grocery_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = [date(2016, 12, 25) + timedelta(days=offset) for offset in range(240)]
    days = [day for day in days if day not in (date(2017, 6, 14), date(2017, 6, 15))]
    quantities = (
        None,
        0.0,
        -0.0,
        -2.0,
        -0.25,
        0.125,
        1.0,
        1.0,
        2.0,
        3.0,
        7.5,
        49.999,
        50.0,
        20000.0,
    )
    series = {
        (1, 10): {day: rng.choice(quantities) for day in days},
        (1, 11): dict.fromkeys(days, 5.0),
        (1, 12): {day: rng.choice(quantities) for day in rng.sample(days, 30)},
        (2, 10): dict.fromkeys(days[120:], 1e6),
        (2, 11): dict.fromkeys(days[::9], -1.0),
        (2, 12): dict.fromkeys(days[::11]),
        (2, 13): {date(2017, 1, 1): 4.0},
        (3, 10): {date(2017, 8, 15): 4.0},
        (3, 11): {date(2017, 1, 11): 4.0},
        (3, 12): {date(2016, 12, 31): 4.0},
        (3, 13): {date(2017, 8, 16): 4.0},
        (77, 404): {day: rng.choice(quantities) for day in rng.sample(days, 90)},
    }
    rows = [
        (day, *key, units)
        for key, values in series.items()
        for day, units in values.items()
    ]
    sales = [
        (rng.randrange(400), *row, rng.choice((True, False, False, None)))
        for row in rows
    ]
    sales += [*rng.sample(sales, 60), *[min(sales, key=lambda row: row[:4])] * 300]
    rng.shuffle(sales)
    requests = itertools.product(
        range(-2, 19), ((1, 10), (1, 11), (2, 10), (3, 12), (8, 10), (77, 404))
    )
    return {
        "daily_sales": sales,
        "forecast_requests": [
            (
                i,
                date(2017, 8, 16) + timedelta(days=days_ahead),
                *key,
                rng.choice((True, False, None)),
            )
            for i, (days_ahead, key) in enumerate(requests)
            if i % 13
        ],
        "sales_feed": [
            (i, "night.csv", datetime(2017, 8, 16, 1, rng.randrange(2)), line)
            for i, line in enumerate(FEED_LINES)
        ],
        "grocery_items": [
            (10, "DAIRY", 9, 1),
            (11, "dairy", 9, 0),
            (12, None, None, None),
            (13, "DAIRY ", 10, 2),
            *[
                (100 + i, text, 100 - i % 7, 0)
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ],
        ],
        "grocery_stores": [
            (1, "Alba", "North", "A", 1),
            (2, "alba", None, None, None),
            (3, None, "North", "", 10),
            *[(store_nbr, "Élan", "Alba", "B", 2) for store_nbr in LARGE_IDS],
        ],
    }


def _build_context_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = [date(2017, 3, 1) + timedelta(days=offset) for offset in range(25)]
    transactions = [
        (
            rng.choice(days),
            rng.choice((1, 2, 10, 77)),
            rng.choice((None, 0, 5, 5, 9, 900)),
        )
        for _ in range(120)
    ]
    locales = (
        ("National", None),
        ("Regional", "North"),
        ("Local", "Alba"),
        ("Local", "North"),
        ("Local", None),
    )
    return {
        "store_transactions": [
            *transactions,
            (date(2017, 4, 1), 1, None),
            *[(date(2017, 4, 2), 2, 2**31 - 1)] * 2,
        ],
        "oil_prices": [
            (day, rng.choice((None, 48.5, 50.25, 53.0))) for day in rng.sample(days, 20)
        ],
        "holiday_events": [
            (
                rng.choice(days),
                rng.choice(("Event", None)),
                *rng.choice(locales),
                text,
                transferred,
            )
            for text in EDGE_CASE_TEXTS
            for transferred in rng.sample((True, False, None), rng.randint(1, 3))
        ],
    }


def _build_lab_tables(rng: random.Random) -> dict[str, list[tuple]]:
    boundaries = [
        datetime.fromisoformat(day)
        for day in (
            "2010-01-01",
            "2015-04-30",
            "2016-02-29",
            "2016-03-31",
            "2017-02-28",
            "2017-03-31",
            "2018-03-31",
        )
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    doctors = ("a", "A", "a ", "b", "closed", "unsure", "stranger", None)
    orders = [
        (
            rng.choice(doctors),
            rng.choice([*timestamps, None]),
            rng.choice((10, 10, 20, None)),
            order_type,
            boundaries[0],
        )
        for order_type in ("New", "New", "NEW", "Remake", None) * 60
    ]
    orders += [
        ("last_minute", boundaries[5], 10, "New", None),
        ("last_minute", boundaries[1], 20, "Repair", None),
    ]
    orders += [("too_late", boundaries[5] + timedelta(microseconds=1), 10, "New", None)]
    categories = itertools.product(
        ("Fixed", None),
        ("Denture", "DENTURE", " Denture", "Implant Kit", "shipping", None),
        ("LAB", "Direct"),
    )
    products = [(group, line, department, 1) for group, line, department in categories]
    products += [
        ("Fixed", "Implant", *rest)
        for rest in (("DIRECT", 1), (None, 1), ("LAB", 0), ("LAB", None))
    ]
    product_ids = [f"p{i}" for i in range(len(products))]
    amounts = (
        None,
        Decimal("0.00"),
        Decimal("-20.01"),
        Decimal("99.99"),
        Decimal("999999999999.99"),
    )
    order_lines = [
        (
            line_id,
            rng.randrange(len(orders) + 5),
            rng.choice([*product_ids, "P0", None]),
            rng.choice(amounts),
            rng.choice((None, Decimal("0.33333"), Decimal("-1"))),
            rng.choice(("New", "NEW", "new", "New ", "Renew", None)),
            None,
            rng.choice(amounts),
            rng.choice(("D1", None)),
        )
        for line_id in range(1500)
    ]
    for order_id in range(len(orders) - 3, len(orders)):
        order_lines += [
            (0, order_id, "p0", Decimal("10.00"), Decimal("1"), "New", None, None, None)
        ] * 40
    return {
        "lab_accounts": [
            *[
                (name, 0, 0, 0, 0)
                for name in ("a", "A", "b", "idle", "last_minute", "too_late")
            ],
            ("closed", 1, 0, 0, 0),
            ("unsure", 0, 0, None, 0),
        ],
        "lab_orders": [(order_id, *order) for order_id, order in enumerate(orders)],
        "lab_order_lines": order_lines + rng.sample(order_lines, 50),
        "lab_products": [
            (product_id, *product)
            for product_id, product in zip(product_ids, products, strict=True)
        ],
    }
