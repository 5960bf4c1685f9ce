"""Small edge-case input tables with many nulls, ties, duplicates, inconsistent formats and skewed keys.

All data is synthetic, including the email addresses and the malformed CSV and JSON.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table, at
from tillhouse.feeds import FEEDS, Feed
from tillhouse.sources.inputs import SCHEMAS

DATES = [
    *[
        "2022-12-31",
        "2023-01-31",
        "2024-02-29",
        "2024-3-1",
        " 2024-03-01 10:00",
        "2024-12-31T23:59Z",
        "2025",
        "2025-1",
    ],
    *[
        "2025-06-30",
        "2025-07-01",
        "2025-10-02",
        "2025-10-03",
        "2025-12-01",
        "2025-12-02",
        "2026-01-01",
        "2026-02-01",
    ],
    *["2023-02-29", "0000-01-01", "01/02/2024", " "],
]
COUNTS = [
    "0",
    "1",
    "2",
    "3",
    "5",
    "5",
    "8",
    " 13 ",
    "+21",
    "-1",
    "2.0",
    "2147483648",
    "n/a",
]
VALUES = {
    "customer_id": [*(f"C{n}" for n in range(14)), *["C0"] * 7, "c1", "C1 "],
    "customer_name": [
        *["Ada"] * 3,
        'Bo "B", Jr',
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        "\U0001f600",
        "ﬁ",
        " ",
    ],
    "email": [*["a@example.com"] * 4, " A@Example.com", "none", "NULL"],
    "city": ["Reno", "Reno", "reno", "NV", "a\\b"],
    "state": ["NV", "NV", "TX"],
    "gender": ["F", "M"],
    "product_id": [*(f"P{n}" for n in range(12)), *["P0"] * 6, "p1"],
    "product_name": ["Red Lamp", "Lamp, Tall", 'Desk 12"', "x" * 5000 + ", long"],
    "category": ["Home", "home", "Toys, Games"],
    "price": [
        "10",
        "10.00",
        " 1.005 ",
        ".75",
        "1.2e2",
        "9.9925",
        "0",
        "-1",
        "1e999",
        "NaN",
        "1d",
        "1,299.00",
    ],
    "brand": ["Acme", "Bolt"],
    "order_id": [*(f"O{n}" for n in range(200)), *["O0"] * 100],
    "quantity": COUNTS,
    "order_date": DATES,
    "payment_id": [f"Y{n}" for n in range(250)],
    "payment_status": [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "FAILED",
        "REFUNDED",
        "PENDING",
        "success",
    ],
    "payment_mode": ["CARD", "CASH", " "],
    "inventory_id": [f"I{n}" for n in range(90)],
    "warehouse_id": [f"W{n}" for n in range(7)],
    "stock_quantity": COUNTS,
    "reorder_level": COUNTS,
    "last_updated": DATES,
}
ARRIVAL_TIMES = [
    at(day) + timedelta(seconds=seconds)
    for day in ("2024-03-01", "2025-01-01", "2025-07-01", "2025-11-24", "2025-12-01")
    for seconds in (-0.000001, 0, 0.5, 3600, 7200)
]
NUM_ROWS_BY_FEED = {
    "customers": 150,
    "products": 70,
    "orders": 700,
    "payments": 500,
    "inventory": 400,
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    files = [_landing_file_row(rng, i) for i in range(80)]
    tables = {
        **{
            f"raw_{feed.name}": [
                _raw_row(rng, feed) for _ in range(NUM_ROWS_BY_FEED[feed.name])
            ]
            for feed in FEEDS
        },
        "customer_history": [_customer_version_row(rng) for _ in range(60)],
        "audit_history": [_audit_row(rng) for _ in range(60)],
        "reconciliation_history": [_reconciliation_row(rng) for _ in range(400)],
        "arrival_notices": [
            _notification_row(rng, i, rng.choice(files)[0]) for i in range(150)
        ],
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    return with_duplicates | {"landing_files": files}


def _values(rng: Random, columns) -> list:
    return [
        None if rng.random() < 0.07 else rng.choice(VALUES.get(name, ["other"]))
        for name in columns
    ]


def _raw_row(rng: Random, feed: Feed) -> tuple:
    return (
        *_values(rng, feed.columns),
        f"{feed.name}/{rng.randrange(5)}.csv",
        rng.choice(ARRIVAL_TIMES),
    )


def _customer_version_row(rng: Random) -> tuple:
    start, end = (date(2021, 1, rng.randint(1, 4)) for _ in range(2))
    attributes = ["Ada", "a@example.com", *_values(rng, ["city", "state", "gender"])]
    current_flag = rng.choice("YYNNy")
    return (
        f"C{rng.randrange(5, 30)}",
        *attributes,
        start,
        rng.choice([end, None]),
        current_flag,
        at("2021-01-01"),
    )


def _audit_row(rng: Random) -> tuple:
    table = rng.choice(["fact_orders", None])
    status = rng.choice(["SUCCESS", "FAILED", "failed"])
    return (
        rng.randrange(80),
        rng.choice("ab"),
        table,
        None,
        None,
        status,
        rng.choice(ARRIVAL_TIMES),
    )


def _reconciliation_row(rng: Random) -> tuple:
    series_key = rng.choice("aab"), rng.choice(["orders", "payments"])
    counts = rng.choice([0, 49, 50, 100, 100, 100, 100, 150, 151]), 1, 1, 1
    return (
        rng.randrange(80),
        *series_key,
        *counts,
        rng.choice(["PASS", "FAIL"]),
        rng.choice(ARRIVAL_TIMES),
    )


def _landing_file_row(rng: Random, file_index: int) -> tuple:
    feed = rng.choice(FEEDS)
    cols = list(feed.columns)
    header = rng.choice(
        [
            cols,
            cols,
            cols,
            cols[::-1],
            cols[:-1],
            cols[1:],
            [*cols, "arrived_at", cols[0]],
        ]
    )

    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    def generate_line() -> str:
        values = _values(rng, header)
        return ",".join(
            map(
                format_field,
                rng.choice(
                    [values] * 6 + [values[:2], values + ["more"], header, [], ["  "]]
                ),
            )
        )

    lines = [
        *[" "] * (file_index % 7 == 0),
        ",".join(header),
        *(generate_line() for _ in range(rng.randrange(8))),
    ]
    newline = rng.choice(["\n", "\r\n"])
    content = (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )
    folder = rng.choice([feed.name] * 9 + ["returns"])
    extension = rng.choice([".csv"] * 9 + [".csv.tmp", ".CSV"])
    arrived_at = at("2026-01-02") + timedelta(hours=rng.randrange(40))
    return (
        f"{folder}/day 1/a+b%20{file_index}{extension}",
        arrived_at,
        rng.choice([content] * 12 + ["", " \n"]),
    )


def _notification_row(rng: Random, notification_id: int, path: str) -> tuple:
    def build_payload(action="created", object_path=path) -> str:
        return json.dumps({"action": action, "object": {"path": object_path}})

    edge_cases = [
        build_payload("removed"),
        build_payload(object_path=7),
        build_payload(object_path="orders/gone.csv"),
    ]
    malformed = [build_payload()[:-1], build_payload() + "x", "[]"]
    notified_at = at("2026-01-02") + timedelta(
        minutes=5 * rng.randrange(60), microseconds=rng.randrange(2)
    )
    return (
        notification_id,
        notified_at,
        rng.choice([build_payload()] * 18 + edge_cases + malformed),
    )
