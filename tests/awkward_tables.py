"""Small raw tables sampled from pools of edge-case values.

All text here, including the deliberately corrupted values, is synthetic. The pools are small to
produce duplicate keys and ties, and include values on both sides of every job threshold.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from metricworks.sources import schemas
from metricworks.sources.inputs import InputTable
from tests.frames import write_parquet

_NULL_FRACTION = 0.08
_DUPLICATE_FRACTION = 0.15


def _make_dates(base_date: str, *offsets: int) -> list[date]:
    return [date.fromisoformat(base_date) + timedelta(offset) for offset in offsets]


def _make_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts]


def _make_skewed_user_ids(count: int) -> list[str]:
    """Return a pool of user IDs in which one hot key makes up a third of the entries."""
    return ["shared"] * (count // 2) + [f"{i:03d}" for i in range(count)]


def _make_person(name: str | None, institutions: list | None) -> dict:
    return {"person_id": 1, "network_username": name, "institutions": institutions}


_CSV_EDGE_CASES = ['a, "b"\nc', "a\r\nb\\", "a\rb", '""', " ", "007", "#1"]
_TEXT = ["plain", "Plain", " plain\t", "\xa0Ёж\N{EM SPACE}", "", *_CSV_EDGE_CASES]
_INVALID_NUMBER_TEXT = ["tbd", "NaN", "1e999", ""]
_NUMBER_TEXT = [
    "0",
    "0.25",
    " 3 ",
    "8",
    "10",
    "10.5",
    "-1",
    "5e-1",
    ".5",
    *_INVALID_NUMBER_TEXT,
]
_DATE_TEXT = [
    "2011-02-28",
    "2011-12-31",
    "2011-05-05",
    "2012-02-29",
    "2011-02-30",
    "2011-2-3",
    "?",
]
_FLAG_VALUES = [0, 1]
_BASE_TIMESTAMP = datetime(2020, 3, 1, 2, 30)
_TIMESTAMPS = [
    _BASE_TIMESTAMP + timedelta(days=days, microseconds=micros)
    for days in (0, 3, 7, 14)
    for micros in (0, 1)
]
_PEOPLE = [
    _make_person("Plain", ["school"]),
    _make_person(None, [None]),
    _make_person("", []),
    _make_person("x", None),
]

# Per table: whether the first column is a unique ID, other non-null columns, and value pools.
# Columns without a pool fall back to the pool for their data type.
_TABLE_SPECS = {
    schemas.TICKET_ORDERS: (
        True,
        {"user_id", "created_dt_msk", "created_ts_msk", "event_id"},
        {
            "user_id": _make_skewed_user_ids(120),
            "created_dt_msk": _make_dates(
                "2024-09-01", -93, -92, -1, 0, 0, 1, 6, 90, 91
            ),
            "created_ts_msk": [*_TIMESTAMPS, datetime(2024, 9, 1, 0, 0, 13, 500)],
            "event_id": [0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, -1],
            "currency_code": ["rub", "rub", "RUB", "kzt", "KZT", "usd"],
            "device_type_canonical": [
                "mobile",
                "mobile",
                "desktop",
                "desktop",
                "Mobile",
            ],
            "revenue": [-5.0, 0.0, -0.0, *[0.1 * step for step in range(1, 40)], 1e9],
            "service_name": [*_TEXT, "z", "Z", "я"],
        },
    ),
    schemas.TICKET_EVENTS: (
        True,
        set(),
        {"region_name": [*_TEXT, *"abcdefghijklmnop"]},
    ),
    schemas.AB_PARTICIPANTS: (
        False,
        {"user_id", "test_group", "ab_test"},
        {
            "user_id": _make_skewed_user_ids(300),
            "test_group": ["A", "A", "A", "B", "B", "B", "C", "a"],
            "ab_test": [*["checkout_test"] * 8, "banner_test", "Z", "я"],
            "device": ["phone", "phone", "Phone", "tv"],
        },
    ),
    schemas.AB_EVENTS: (
        False,
        {"user_id", "event_dt", "event_name"},
        {
            "user_id": _make_skewed_user_ids(110),
            "event_name": [
                *["registration", "purchase"] * 3,
                "login",
                "Purchase",
                "promo_end",
            ],
        },
    ),
    schemas.APP_SESSIONS: (
        False,
        {"user_id", "session_id", "session_date", "session_start_ts"},
        {
            "user_id": _make_skewed_user_ids(30),
            "session_id": _make_skewed_user_ids(40),
            "page_counter": [0, 3, 4, 4, 5, 500],
            "region": ["north", "North", ""],
            "device": ["phone", "tv"],
            "test_group": [None, None, "A", "A", "B", "B", "b"],
        },
    ),
    schemas.DELIVERY_EVENTS: (
        False,
        {"log_date", "event_name"},
        {
            "user_id": _make_skewed_user_ids(150),
            "log_date": _make_dates(
                "2021-05-01", -1, 0, 1, 7, 8, 30, 31, 37, 54, 55, 60, 61
            ),
            "first_date": _make_dates("2021-05-01", -1, 0, 1, 30, 31, 53, 54, 55),
            "event_name": ["order", "order", "Order", "main_page"],
            "city_name": ["Velmorsk", "Velmorsk", "Ostrivan", "Ostrivan", "velmorsk"],
            "rest_id": ["r1", "r2", "R3"],
            "chain_name": ["Ёж", "grill"],
            "cuisine": ["any", None],
            "revenue": _make_decimals("0.00", "1.00", "1.00", "10.10", "-10.10"),
            "commission": _make_decimals("0.000", "0.005", "0.050"),
            "spicy": _FLAG_VALUES,
            "fish": [0],
            "meat": [1],
        },
    ),
    schemas.COMPANY_ROUNDS: (
        True,
        set(),
        {
            "company_id": [*[None] * 30, *[1] * 100, *range(200)],
            "company_id_incomplete": [None, 1, 500, 501],
            "status": ["acquired", " Acquired\xa0", "closed", "ipo", ""],
            "founded_at": _DATE_TEXT,
            "closed_at": _DATE_TEXT,
            "funded_at": _DATE_TEXT,
            "investment_rounds": [0, 0, 0, 1],
            "funding_rounds": [0, 0, 1, 4],
            "funding_total": [0.0, *map(float, range(1, 12)), 16.0, 1e6],
            "deals": [
                [
                    {"deal_id": i, "price_amount": price}
                    for i, price in enumerate(prices)
                ]
                for prices in ([], [0], [1, 0], [None], [2, 700], [50])
            ],
            "staff": [
                (_PEOPLE * 4)[i : i + n] for i in range(4) for n in (0, 1, 2, 3, 10, 11)
            ],
        },
    ),
    schemas.GAME_CATALOG: (
        False,
        set(),
        {
            "year_of_release": [1999.9, 2000.0, 2000.5, 2013.9, 2014.0],
            "eu_sales": _NUMBER_TEXT,
            "jp_sales": _NUMBER_TEXT,
            "user_score": _NUMBER_TEXT,
            "critic_score": [-1.0, -0.5, 29.9, 30.0, 80.0, 100.9, 101.0],
            "rating": ["K-A", " K-A", "E", "Unknown"],
        },
    ),
    schemas.FLAT_LISTINGS: (
        True,
        {"first_day_exposition"},
        {
            "city": [
                *["Ostrivan"] * 12,
                "Velmorsk",
                "Velmorsk",
                "velmorsk",
                "a",
                "b",
                "c",
                "я",
            ],
            "settlement_type": ["town", "town", "town", "Town"],
            "first_day_exposition": _make_dates(
                "2015-01-01", -1, 0, 45, 400, 1430, 1460, 1461
            ),
            "days_exposition": [
                0.0,
                0.5,
                1.0,
                30.0,
                30.5,
                31.0,
                90.0,
                90.5,
                91.0,
                180.0,
                180.5,
            ],
            "total_area": [step / 2 for step in range(80)],
            "rooms": [0, 0, 0, *range(20)],
            "balcony": list(range(20)),
            "ceiling_height": [2 + step / 20 for step in range(40)],
        },
    ),
    schemas.SUBSCRIBERS: (
        False,
        {"user_id"},
        {
            "user_id": list(range(300)),
            "churn_date": [None, None, date(2018, 10, 1)],
            "tariff": ["smart", "smart", "ultra", "ultra", "Smart", "legacy"],
        },
    ),
    schemas.USAGE_RECORDS: (
        True,
        {"user_id", "meter"},
        {
            "user_id": [*[1] * 30, *range(-3, 60)],
            "meter": [
                "call",
                "call",
                "internet",
                "internet",
                "message",
                "message",
                "Call",
            ],
            "usage_date": _make_dates("2018-09-30", 0, 1, 31, 93),
            "duration": _make_decimals("0.00", "0.40", "499.60", "500.00", "1441.00"),
            "mb_used": _make_decimals("0.00", "0.01", "15360.00", "18429.34"),
        },
    ),
    schemas.TARIFFS: (
        True,
        set(schemas.TARIFFS.ddl.split()[::2]),
        {
            "tariff_name": ["smart", "ultra", "unused"],
            "valid_from": _make_dates("2018-10-01", 0, 1, 15, 92, 93),
        },
    ),
}
_POOLS_BY_TYPE = {
    "string": _TEXT,
    "int": [0, 1, 2, 18],
    "bigint": list(range(40)),
    "double": [0.0, 0.25, 2.5, 7.0, 1e7],
    "decimal(10,2)": _make_decimals("0.00", "0.25", "3.00", "549.99"),
    "date": _make_dates("2025-10-14", 0, 1, 2, 20),
    "timestamp_ntz": _TIMESTAMPS,
}
_RATES = [
    {"rate_date": day, "nominal": nominal, "curs": 19.5, "cdx": "kzt"}
    for day, nominal in zip(_make_dates("2024-09-01", -92, 0, 1, 6), (100, 100, 10, 0))
]


def generate_edge_case_rows(table: InputTable, rows: int, seed: int) -> list[dict]:
    """Generate random rows for the table, including duplicates skewed towards the first row."""
    has_id, non_null_columns, pools = _TABLE_SPECS[table]
    rng = random.Random(f"{table.name} {seed}")
    records: list[dict] = []
    for row_id in range(rows):
        if records and rng.random() < _DUPLICATE_FRACTION:
            row = dict(rng.choice([records[0], rng.choice(records)]))
        else:
            row = dict.fromkeys(table.schema.names)
            for field in table.schema:
                if field.name in non_null_columns or rng.random() > _NULL_FRACTION:
                    pool = (
                        pools.get(field.name)
                        or _POOLS_BY_TYPE[field.dataType.simpleString()]
                    )
                    row[field.name] = rng.choice(pool)
        if has_id:
            row[table.schema.names[0]] = row_id
        records.append(row)
    rng.shuffle(records)
    return records


def write_edge_case_tables(data_dir: Path, rows: int, seed: int) -> str:
    """Write every raw table to ``data_dir`` and return its path."""
    for table in _TABLE_SPECS:
        write_parquet(
            data_dir / f"{table.name}.parquet",
            table,
            generate_edge_case_rows(table, rows, seed),
        )
    write_parquet(data_dir / "fx_rates.parquet", schemas.FX_RATES, _RATES[:rows])
    return str(data_dir)
