"""Generate small tables with realistic edge cases: nulls, duplicates, ties, unmatched join keys and hot keys.

All values, including the malformed names and age marks, are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import make_order_line

HOUSE_CARD = 9_000_000_001
OVERSIZED_ORDER_ID = 77

_AGE_MARKS = [
    "18+",
    "6-12",
    " 13+ ",
    "12 3/2",
    "1 1/2+",
    "1 1/0",
    "12.5",
    "018+",
    "Ages 18+",
    "\t16+",
    "１８",
    "",
]
_PRICES = [
    Decimal(price)
    for price in ("-5", "0", "0.01", "299.99", "300", "799.99", "800", "2500")
]
_PRODUCT_LINES = ["CITY", "CITY", "CITY ", "city", "DUPLO", "ART", "a.b `c`", ""]
_CITIES = ["上海", "上海 ", "北京", "成都", ""]

# Year, month and campaign boundaries, plus a leap day.
_BOUNDARY_DATES = """
    2021-12-25 2021-12-26 2022-12-31 2023-01-01 2023-01-31 2023-06-07 2023-06-08 2024-02-29 2025-09-01
""".split()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def inject_nulls(rows: list[dict], *non_null_columns: str) -> list[dict]:
        return [
            {
                name: value
                for name, value in row.items()
                if name in non_null_columns or rng.random() > 0.06
            }
            for row in rows
        ]

    def inject_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 6)

    order_lines = inject_duplicates(
        inject_nulls(_random_order_lines(rng), "order_id", "ingest_ts")
    )
    order_lines += [make_order_line(5, HOUSE_CARD, 1, "2024-06-07")] * 60
    rng.shuffle(order_lines)
    return {
        "order_lines": order_lines,
        "products": inject_nulls(
            [_random_product(rng, sku_id) for sku_id in range(14)], "sku_id"
        ),
        "members": inject_nulls(
            [
                _random_member(rng, member_id)
                for member_id in [HOUSE_CARD, *range(-2, 50)]
            ],
            "member_id",
        ),
        "birthday_history": inject_duplicates(
            inject_nulls(
                [_random_birthday_record(rng) for _ in range(150)], "member_id"
            )
        ),
        "stores": inject_duplicates(
            inject_nulls([_random_store(rng) for _ in range(12)], "store_id")
        ),
        "city_maturity": inject_duplicates(
            _random_city_rows(rng, "maturity", ["mature", "new", None])
        ),
        "city_tiers": inject_duplicates(
            _random_city_rows(rng, "city_tier", ["T1", "T2", None])
        ),
        "assortment": [
            {"sku_id": sku_id, "product_status": rng.choice(["NOVELTY", "", None])}
            for sku_id in range(3, 20)
        ],
    }


def _random_date(rng: random.Random, first_year: int, last_year: int) -> date:
    return date(rng.randint(first_year, last_year), 1, 1) + timedelta(
        rng.randrange(365)
    )


def _random_order_lines(rng: random.Random) -> list[dict]:
    """Generate receipts of one to five lines. Order IDs can repeat, so an order may span dates and members."""
    rows = []
    for _ in range(350):
        order_id = OVERSIZED_ORDER_ID if rng.random() < 0.1 else rng.randrange(-20, 500)
        member_id = rng.choice(
            [None, HOUSE_CARD, HOUSE_CARD, *(rng.randrange(-2, 60) for _ in range(4))]
        )
        txn_date = (
            date.fromisoformat(rng.choice(_BOUNDARY_DATES))
            if rng.random() < 0.3
            else _random_date(rng, 2021, 2025)
        )
        base_paid_ts = datetime.combine(
            txn_date, rng.choice([time.min, time(6), time(6, 30), time.max])
        )
        receipt = {
            "paid_ts": base_paid_ts - timedelta(rng.choice([0, 0, 0, 3])),
            "store_id": rng.randrange(9),
            "store_name": 'Store "A",\nsecond floor',
            "distributor": rng.choice(["D1", "D1", "D2", "LBR", "lbr"]),
            "join_date": _random_date(rng, 2020, 2024),
            "reg_channel": rng.choice(["SHOP_1", "APP_SHOP", "shop", ""]),
            "ytd_member_label": rng.choice(["SHOP纯新会员", "SHOP存量会员", "其他"]),
        }
        rows += [
            _random_order_line(rng, order_id, member_id, txn_date, receipt)
            for _ in range(rng.choice([1, 1, 2, 3, 5]))
        ]
    return rows


def _random_order_line(
    rng: random.Random,
    order_id: int,
    member_id: int | None,
    txn_date: date,
    receipt: dict,
) -> dict:
    ingest_delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(1),
            timedelta(1, 0, 1),
            timedelta(0, -1),
        ]
    )
    return make_order_line(
        order_id,
        member_id,
        min(rng.randrange(16), rng.randrange(16)),
        txn_date,
        qty=rng.choice([1, 1, 1, 2, 5, 0, -1, -2]),
        list_amount=rng.choice(_PRICES),
        product_rrp=rng.choice(_PRICES),
        is_list_sale=rng.choice([1] * 10 + [0, 2]),
        is_effective=rng.random() < 0.85,
        product_line=rng.choice(_PRODUCT_LINES),
        ingest_ts=receipt["paid_ts"]
        + (timedelta(500) if rng.random() < 0.05 else ingest_delay),
        **receipt,
    )


def _random_product(rng: random.Random, sku_id: int) -> dict:
    return {
        "sku_id": sku_id,
        "sku_name": rng.choice(["城堡", "Train 🚂", ""]),
        "list_price": rng.choice(_PRICES),
        "catalog_line": rng.choice(_PRODUCT_LINES),
        "planned_launch_date": _random_date(rng, 2020, 2023),
        "on_street_date": rng.choice([None, _random_date(rng, 2020, 2023)]),
        "age_mark": _AGE_MARKS[sku_id % len(_AGE_MARKS)],
    }


def _random_member(rng: random.Random, member_id: int) -> dict:
    return {
        "member_id": member_id,
        "gender_code": rng.randrange(4),
        "birthday": rng.choice(
            [
                date(1900, 1, 1),
                date(2030, 1, 1),
                *(_random_date(rng, 1965, 2010) for _ in range(8)),
            ]
        ),
        "beneficiary_birthday": rng.choice([None, date(2015, 1, 1)]),
        "has_kid_flag": rng.choice([0, 0, 1, 1, 2]),
        "tier_code": rng.choice(["VIP1", "VIP2", "VIP4", "vip1"]),
    }


def _random_birthday_record(rng: random.Random) -> dict:
    return {
        "member_id": HOUSE_CARD if rng.random() < 0.2 else rng.randrange(-2, 60),
        "person_type": rng.choice([2, 2, 2, 1, 3]),
        "status": rng.choice([0, 1, 1, 2, 3]),
        "birthday": _random_date(rng, 2005, 2027),
        "created_ts": datetime.fromisoformat(rng.choice(_BOUNDARY_DATES))
        + timedelta(hours=rng.choice([0, 6])),
    }


def _random_store(rng: random.Random) -> dict:
    return {
        "store_id": rng.randrange(7),
        "city": rng.choice(_CITIES),
        "city_en": rng.choice(["Shanghai", "ShangHai"]),
        "province": rng.choice(["东", "西"]),
    }


def _random_city_rows(
    rng: random.Random, column: str, values: list[str | None]
) -> list[dict]:
    return [
        {"city": rng.choice([None, *_CITIES]), column: rng.choice(values)}
        for _ in range(7)
    ]
