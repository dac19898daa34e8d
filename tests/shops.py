"""Builders for small test datasets. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators.synthetic import DEFAULT_WORDS
from tillroll.schemas import TABLES

DAY_ONE = date(2025, 1, 1)
_WORDS = [(kind, word) for kind, words in DEFAULT_WORDS.items() for word in words]


def day(offset: int) -> date:
    return DAY_ONE + timedelta(offset)


def write_shop_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Missing values are null, and `row_no` defaults to list order."""
    tables.setdefault(
        "word_lists",
        [
            {"word_no": n, "kind": kind, "word": word}
            for n, (kind, word) in enumerate(_WORDS)
        ],
    )
    for name, schema in TABLES.items():
        rows = [
            {"row_no": 10 * index, **row}
            for index, row in enumerate(tables.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def customer(customer_id, name="ada byron", signup="2020-01-15", **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": name,
        "email": "ada@example.com",
        "signup_date": signup,
        **overrides,
    }


def order(order_id, customer_id=1, price="10.00", on=0, **overrides) -> dict:
    defaults = {
        "order_date": day(on).isoformat(),
        "item": "bolt",
        "quantity": "1",
        "delivered_on": day(on),
    }
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "unit_price": price,
        **defaults,
        **overrides,
    }


def loaded(order_id, customer_id=1, amount="10.00", **overrides) -> dict:
    defaults = {
        "customer_name": "Ada Byron",
        "order_date": date(2024, 6, 1),
        "item": "bolt",
        "quantity": 1,
    }
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "unit_price": decimal_amount,
        "order_amount": decimal_amount,
        **defaults,
        **overrides,
    }


_IDS = [None, 0, 7, 7, 7, 7, 7, 7, -5, 2**63 - 1, -(2**63), *range(1, 12)]
_NAMES = [
    None,
    "",
    "NA",
    "na",
    "NONE",
    " ",
    "mary o'neil",
    "MARY O'NEIL",
    "Mary O'Neil ",
    "anne-marie 3rd",
    'jo "jj" doe, md',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "élodie d’été",
    "иван ПЕТРОВ",
    "名前",
    "e\u0301a",
    "\U0001f600x",
    "\uffffx",
    "ab " * 700,
]
_EMAILS = [
    None,
    "",
    "null",
    "no-at",
    "a@x.test",
    " A@X.test ",
    "É@x.test",
    "é@x.test",
    *(f"p{n}@x.test" for n in range(60)),
]
_BAD_DATES = [
    " ",
    "soon",
    "2025-02-30",
    "2025-1-5",
    "2025-01-05 pending",
    "2025-01-05\n",
    "2025-01-05T24:00:00",
    "2025-01-05T10:00",
    "13/1/2025",
    "1/5/25",
    "1677-12-31",
    "9999-12-31",
    "0000-00-00",
    "20251301",
    "２０２５-01-05",
    "05.01.2025",
]
_ITEMS = [
    None,
    "",
    "N/A",
    "bolt",
    "bolt",
    "bolt",
    "Bolt",
    "bolt ",
    "gear",
    "gear",
    "ring",
    'rod, 3"',
    "note\n" * 300,
]
_QUANTITIES = [
    None,
    "nan",
    "1",
    "1",
    "2",
    "3",
    "0",
    "-2",
    " 4 ",
    "+5",
    "3.0",
    "3.",
    "2e1",
    "50e-1",
    "2147483647",
]
_BAD_QUANTITIES = [
    "2.5",
    "two",
    "1,000",
    "2147483648",
    "2147483648.5",
    "1e-1",
    "\t3",
    "0x10",
    "-",
]
_PRICES = [
    None,
    "",
    "19.99",
    "19.99",
    "5",
    "0",
    "-4.50",
    "0.125",
    "1.005",
    "1.015",
    "0.545",
    ".5",
    "125e-3",
    " 7.10",
    "99999999.99",
]
_BAD_PRICES = ["free", "inf", "12.5d", "1,50", "99999999.995", "1e30", "1.2.3"]
_HEADERS = {
    "customer_csv": [
        "customer_id,customer_name,email,signup_date",
        "\ufeffsignup_date,customer_name,customer_id",
        "customer_id,email,zz,aa,zz",
        '"customer_id","customer_name","a,b","signup_date",customer_name',
        'customer_id,customer"name,signup_date',
        "",
    ],
    "order_csv": [
        "order_id,customer_id,order_date,item,quantity,unit_price",
        '\ufeff"unit_price",quantity,item,order_date,customer_id,order_id,',
        "order_id,customer_id,order_date,item,quantity",
        "order_id, customer_id,order_date,item,quantity,unit_price",
    ],
}


def make_edge_case_shop(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, boundary IDs, a skewed customer key and malformed strings."""
    rng = random.Random(seed)

    def choose_mostly_valid(valid_values, invalid_values):
        return rng.choice(invalid_values if rng.random() < 0.06 else valid_values)

    def random_date_string(day_offset: int) -> str | None:
        event_date = day(day_offset - rng.choice([0, 0, 0, 1, 2, 7, 8, 40, -3]))
        iso_date = event_date.isoformat()
        variants = [
            iso_date,
            iso_date,
            f"{iso_date} 23:59:59",
            f"{iso_date}T00:30:00+14:00",
            f"{event_date:%Y%m%d}",
            f"{event_date.month}/{event_date.day}/{event_date.year}",
            None,
            "NaN",
        ]
        return choose_mostly_valid(variants, _BAD_DATES)

    def random_customer() -> dict:
        name = rng.choice(_NAMES)
        return {
            "customer_id": rng.choice([*_IDS, *range(12, 30)]),
            "customer_name": name,
            "email": rng.choice(_EMAILS),
            "signup_date": random_date_string(10),
        }

    def random_order(on: int) -> dict:
        return {
            "delivered_on": day(on),
            "order_id": rng.choice([None, 2**63 - 1, *range(100, 260)]),
            "customer_id": rng.choice([*_IDS, 99, 31]),
            "order_date": random_date_string(on),
            "item": rng.choice(_ITEMS),
            "quantity": choose_mostly_valid(_QUANTITIES, _BAD_QUANTITIES),
            "unit_price": choose_mostly_valid(_PRICES, _BAD_PRICES),
        }

    def random_loaded_order() -> dict:
        price = rng.choice(
            [None, "19.99", "19.99", "20.00", "1999.00", "0.10", "0", "-4.50"]
        )
        return {
            "customer_id": rng.choice(_IDS),
            "customer_name": rng.choice(
                [None, None, "Ada", "Ada", "ada", "Ada ", rng.choice(_NAMES)]
            ),
            "signup_date": rng.choice(
                [None, None, date(2024, 3, 9), date(2024, 9, 30), day(40)]
            ),
            "order_id": rng.choice(
                [None, -(2**63), -1, 0, 63, 64, 2**22, 2**43 + 1, *range(1, 150)]
            ),
            "order_date": rng.choice(
                [
                    None,
                    date(2023, 11, 30),
                    *(date(2024, 5, 1) + timedelta(6 * n) for n in range(35)),
                ]
            ),
            "item": rng.choice(_ITEMS),
            "quantity": rng.choice([None, 0, -1, 1, 2, 2**31 - 1]),
            "unit_price": price and Decimal(price),
            "order_amount": rng.choice(
                [
                    None,
                    Decimal("0"),
                    Decimal("-30"),
                    Decimal("9999999999.99"),
                    price and Decimal(price),
                ]
            ),
        }

    def generate_csv_records(table_name: str, row_factory) -> list[dict]:
        rows = []
        for _ in range(150):
            header, values = rng.choice(_HEADERS[table_name]), row_factory()
            if rng.random() < 0.1:
                values["customer_id"] = rng.choice(
                    ["7.0", " 7 ", "+7", "x", "NA", "9223372036854775808"]
                )
            raw_values = [
                values.get(name.strip('\ufeff"')) for name in header.split(",")
            ]
            fields = ["" if value is None else str(value) for value in raw_values]
            fields = [
                (
                    '"' + f.replace('"', '""') + '"'
                    if set(f) & set('",\r\n') or rng.random() < 0.1
                    else f
                )
                for f in fields
            ]
            line = ",".join(fields)
            malformed_lines = [
                "",
                ",".join(fields[:-2]),
                f"{line},more",
                f'{line}"',
                f"{line}\n",
                f'"a"b,{line}',
                header,
            ]
            rows.append(
                {
                    "file_name": f"branch{rng.randrange(3)}.csv",
                    "header": header,
                    "record": rng.choice(malformed_lines + [line] * 18),
                }
            )
        return rows

    orders = [
        random_order(on)
        for on in rng.choices(
            [0, 1, 2, 5, 9, 10, 17, 25, 33, 41, 56, 57, 64, 99, 140], k=260
        )
    ]
    orders += [random_order(on) for on in range(70, 90)]
    orders += [
        {**row, "delivered_on": row["delivered_on"] + timedelta(delay_days)}
        for row in orders[:25]
        for delay_days in rng.sample([0, 3, 7, 8, 14, 22], 3)
    ]
    unchanged_customers = [random_customer() for _ in range(25)]
    snapshots = [
        {**row, "delivered_on": day(on)}
        for on in (2, 20, 21, 56, 100)
        for row in rng.sample(unchanged_customers, 20)
        + [random_customer() for _ in range(8)]
    ]
    order_history = [random_loaded_order() for _ in range(500)]
    return {
        "customer_feed": unchanged_customers[:15]
        + [random_customer() for _ in range(25)],
        "customer_snapshots": [
            *snapshots,
            customer(1, signup="never", delivered_on=day(40)),
        ],
        "order_feed": sorted(orders, key=lambda row: row["delivered_on"]),
        "customer_orders": order_history
        + order_history[:60]
        + order_history[:20]
        + [{}],
        "customer_csv": generate_csv_records("customer_csv", random_customer),
        "order_csv": generate_csv_records("order_csv", lambda: random_order(3)),
        "partner_csv": generate_csv_records("order_csv", lambda: random_order(5)),
        "erasure_requests": [*order_history[:4] * 2, {}, {"customer_id": -9}],
    }
