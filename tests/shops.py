"""Builders for raw test tables. All names, emails and malformed lines are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.config import COMPLETED, DEFAULT_AS_OF, STATUSES
from tillwise.sources.schemas import RAW_SCHEMAS, get_raw_schema

EXPORT_HEADER = "order_id,customer_id,status,total,created_at"
GUEST_CUSTOMER_ID = 1

_BOUNDARY_TIMES = [
    datetime(*day) + timedelta(microseconds=offset)
    for day in [
        (2025, 7, 1),
        (2025, 10, 1),
        (2025, 10, 3),
        (2025, 12, 1),
        (2025, 12, 2),
        (2025, 12, 31),
        (2026, 1, 1),
    ]
    for offset in (-1, 0, 1)
]
# In addition to the boundaries: nulls, the distant past, a leap day, a time in a DST gap, and future dates.
_EDGE_CASE_TIMES = [None] * 8 + [
    datetime(2021, 5, 5),
    datetime(2024, 2, 29),
    datetime(2025, 3, 9, 2, 30),
]
_EDGE_CASE_TIMES += [datetime(2026, 1, 3, 12), datetime(2026, 6, 1), *_BOUNDARY_TIMES]
_EDGE_CASE_IDS = [None, None, None, 0, -5, 2**63 - 1, -(2**63), 987_654_321]
_EDGE_CASE_AMOUNTS = [
    None,
    None,
    "0.00",
    "0.00",
    "-12.34",
    "9999999999999999.98",
    "9999999999999999.99",
]
_EDGE_CASE_STATUSES = [None, "", "ENTREGUE", " entregue", "perdido"]
_EDGE_CASE_EMAILS = [
    None,
    None,
    "",
    "  ",
    "none",
    " Ana@Example.com ",
    "ana@example.com",
    "É@example.com",
    "é@example.com",
]
_EDGE_CASE_STATES = [None, "", "  ", " sp ", "rj", "ße", "unknown", "\tSP"]
_CATEGORIES = ["Casa", "casa", "Moda", "Éden", "Zoo", "all", "unknown", "", None]


def days_ago(days: float) -> datetime:
    """Return the timestamp ``days`` days before the default as-of time."""
    return DEFAULT_AS_OF - timedelta(days=days)


def money(amount: str | int | None) -> Decimal | None:
    """Convert an amount to the nullable decimal used in the raw tables."""
    return None if amount is None else Decimal(amount)


def customer(
    customer_id, email="someone@example.com", state="SP", signup=datetime(2025, 1, 1)
) -> tuple:
    """Build a ``raw_customers`` row."""
    return customer_id, "Someone", email, "Somewhere", state, signup, True


def order(
    order_id, customer_id, at=datetime(2025, 12, 20), status=COMPLETED, total=10
) -> tuple:
    """Build a ``raw_orders`` row."""
    return order_id, customer_id, status, money(total), at


def item(item_id, order_id, product_id=1, quantity=1, subtotal=10) -> tuple:
    """Build a ``raw_order_items`` row."""
    return item_id, order_id, product_id, quantity, money(subtotal), money(subtotal)


def change(change_id: int, at: datetime, row: tuple) -> tuple:
    """Build a CDC event that upserts the order or customer in ``row``."""
    return change_id, at, False, *row


def deletion(change_id: int, at: datetime, row: tuple) -> tuple:
    """Build a CDC event that deletes the order or customer in ``row``."""
    return change_id, at, True, row[0], *[None] * (len(row) - 1)


def append_raw_file(data_dir: str | Path, table: str, rows: Iterable[tuple]) -> None:
    """Atomically append a file to a raw table, so that a running stream never reads a partial file."""
    schema = get_raw_schema(table)
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = table_dir / ".landing"
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(final_path)


def write_shop(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in RAW_SCHEMAS.keys() | tables.keys():
        append_raw_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def generate_edge_case_tables(
    customers: int, hot_rows: int = 0
) -> dict[str, list[tuple]]:
    """Generate all raw tables, with about 10% edge-case values and ``hot_rows`` rows per hot key."""
    return _EdgeCaseShopGenerator(customers, hot_rows).tables()


class _EdgeCaseShopGenerator:
    def __init__(self, customers: int, hot_rows: int):
        self.random = Random(7)
        self.customers = customers
        self.orders = 2 * customers
        self.products = 40
        self.hot_rows = hot_rows

    def tables(self) -> dict[str, list[tuple]]:
        customer_rows = [
            self.profile(customer_id)
            for customer_id in [*range(1, self.customers + 1), None, -5, 2**63 - 1]
        ]
        product_rows = [
            (
                product_id,
                self.odd(f"Product {product_id % 30}", [None]),
                self.random.choice(_CATEGORIES),
                self.amount(),
            )
            for product_id in range(1, self.products + 3)
        ]
        return {
            "raw_customers": customer_rows,
            "raw_products": product_rows,
            "raw_orders": self.with_copies(self.order_rows()),
            "raw_order_items": self.with_copies(self.item_rows()),
            "raw_order_changes": self.with_copies(
                self.changes(self.order, self.orders)
            ),
            "raw_customer_changes": self.with_copies(
                self.changes(self.profile, self.customers)
            ),
            "raw_order_export": [
                (i, f"store{i % 3}.csv", self.line()) for i in range(300)
            ],
        }

    def order_rows(self) -> list[tuple]:
        regular_orders = [
            self.order(self.odd(i, [None, 3, i - 1], 0.03))
            for i in range(1, self.orders + 1)
        ]
        guest_orders = [
            (self.orders + 1 + i, GUEST_CUSTOMER_ID, *self.order(0)[2:])
            for i in range(self.hot_rows)
        ]
        return [
            *regular_orders,
            *guest_orders,
            order(-1, 2),
            *[order(-2, 3)] * self.hot_rows,
        ]

    def item_rows(self) -> list[tuple]:
        order_ids = [
            self.id_up_to(self.orders + self.hot_rows) for _ in range(2 * self.orders)
        ]
        return [
            (
                self.odd(item_id, [None, 1]),
                order_id,
                self.random.choice(
                    [1, self.id_up_to(self.products), self.id_up_to(self.products)]
                ),
                self.odd(self.random.randint(1, 3), [None, 0, -1]),
                self.amount(),
                self.amount(),
            )
            for item_id, order_id in enumerate(
                [*order_ids, -2, -2, *[-1] * self.hot_rows]
            )
        ]

    def changes(self, make_row, num_keys: int) -> list[tuple]:
        changed_keys = [
            self.random.randint(num_keys // 2, num_keys + 20)
            for _ in range(num_keys // 2)
        ] + [GUEST_CUSTOMER_ID] * self.hot_rows
        return [
            self.odd(change, [deletion])(
                change_id, self.time() or DEFAULT_AS_OF, make_row(key)
            )
            for change_id, key in enumerate(changed_keys)
        ]

    def profile(self, customer_id: int | None) -> tuple:
        email = self.odd(
            self.random.choice(
                ["shared@example.com", f"buyer{customer_id}@example.com"]
            ),
            _EDGE_CASE_EMAILS,
        )
        state = self.odd(
            self.random.choice(["SP", "SP", "SP", "RJ"]), _EDGE_CASE_STATES
        )
        signup = self.odd(
            days_ago((customer_id or 0) % 700),
            [*_EDGE_CASE_TIMES, datetime(1970, 1, 1)],
        )
        name = self.odd("Buyer", [None, 'A "B"\nC'])
        return (
            customer_id,
            name,
            email,
            "City",
            state,
            signup,
            self.odd(True, [False, None]),
        )

    def order(self, order_id: int | None) -> tuple:
        status = self.odd(
            self.random.choice([*STATUSES, *[COMPLETED] * 6]), _EDGE_CASE_STATUSES
        )
        return (
            order_id,
            self.id_up_to(self.customers),
            status,
            self.amount(),
            self.time(),
        )

    def line(self) -> str:
        fields = [
            self.odd("17", ["", "1x", "-1", "1" * 19, " 1", "١"]),
            self.odd("0042", ["", "+1", "9" * 18]),
            self.odd(COMPLETED, ["", " ", "a,b", "x" * 3000]),
            self.odd(
                "-12.5",
                ["", "1.234", "1.", ".5", "1e3", "$1", "9" * 17, "9" * 16 + ".99"],
            ),
            self.odd(
                "2025-03-09 02:30:00",
                [
                    "",
                    "2025-02-29 00:00:00",
                    "2025-01-01",
                    "2025-01-01 24:00:00",
                    "0000-01-01 00:00:00",
                ]
                + [
                    "0001-01-01 00:00:00",
                    "2025-01-01T00:00:00",
                    "2025-01-01 00:00:60",
                    "2025-01-01 00:00:00\n",
                ],
                share=0.3,
            ),
        ]
        return self.odd(
            ",".join(fields),
            [EXPORT_HEADER, EXPORT_HEADER + " ", "", ",,,,", ";".join(fields)],
        )

    def id_up_to(self, max_id: int) -> int | None:
        return self.odd(self.random.randint(1, max_id), _EDGE_CASE_IDS, 0.04)

    def amount(self) -> Decimal | None:
        return money(
            self.odd(
                self.random.choice([10, 20, f"{self.random.random() * 500:.2f}"]),
                _EDGE_CASE_AMOUNTS,
            )
        )

    def time(self) -> datetime | None:
        return self.odd(days_ago(500 * self.random.random() ** 2), _EDGE_CASE_TIMES)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 20)
        return self.random.sample(rows, len(rows))

    def odd(self, default, edge_cases: list, share: float = 0.1):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )
