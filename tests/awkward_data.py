"""Generate small input tables covering the edge cases that the input formats allow.

All names, contact details and corrupted payloads are synthetic. Timestamps fall on coarse intervals
with up to a microsecond of jitter, so that they produce ties and hit the jobs' exact boundaries.
Every ID column is skewed, with one hot key accounting for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from mealmart.functions.payloads import PAYLOAD_FIELDS
from tests.builders import to_json_document, lines

HOT_KEY_ID = 1
IDS = [*range(2, 22), 0, -7, 2**40, 2**62]
STATUSES = ["Delivered"] * 5 + ["Cancelled", "On the way", "Processing"] * 2
EDGE_CASE_STATUSES = ["delivered", "Delivered ", "", "🛵" * 50, "x" * 51]
NAMES = [
    "Ana",
    "ana",
    " Ana",
    'The "Nook", Ltd',
    "back\\slash",
    "Ünal",
    "食堂",
    "～",
    "🛵",
]
CUISINES = ["Pizza", "Pizza", "pizza", "Pizza ", "Curry", "Sushi"]
VEHICLES = ["Moped", "Van", "van"]
EMAILS = [
    "none",
    " A@example.org",
    "a@EXAMPLE.org ",
    *(f"{n}@example.org" for n in range(40)),
]
PHONES = [
    "0",
    "(000) 555-0100 x12",
    "+1 000 555 0100",
    *(f"00055502{n:02}" for n in range(40)),
]
ADDRESSES = [
    "1 Elm St, Oakby, NT 12345",
    "2, Flat 3,  oakby ,nt 12345 ",
    "9 Ash Rd, , SW 00001",
    "Oakby, NT 12345",
    "1 Elm St, Oakby, NT 1234",
]
# This local time does not exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
EDGE_CASE_DATES = [
    DST_GAP_TIMESTAMP,
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
]
BURST_STARTS = [
    datetime(2024, 8, 31, 22),
    datetime(2024, 9, 10, 17, 30),
    datetime(2024, 9, 13, 23, 9),
    datetime(2024, 9, 20, 13),
]
MALFORMED_PAYLOADS = [
    b"",
    b"ping",
    b'{"OrderID": 5, "Cust',
    b"[1]",
    b"{}",
    b"\xff\xfe",
    b"{} {}",
]
INVALID_FIELDS = [
    {"OrderID": "3"},
    {"OrderID": None},
    {"CustomerID": 10.0},
    {"DeliveryTime": 2**31},
    {"OrderValue": 999999.995},
    {"TipAmount": "-12345678.9"},
    {"DeliveryFee": True},
    {"OrderDate": "yesterday"},
    {"OrderDate": "2024-02-30T10:00:00"},
]
TOLERATED_FIELDS = [
    {"OrderValue": "12.5"},
    {"TipAmount": 10.005},
    {"OrderStatus": 7},
    {"Device": {"OrderID": 1}, "Tags": ["a", {"b": ":"}], "Note": 'say "hi": \\'},
    {"orderid": 4, "Promo": None},
]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _Generator(seed)
    return {
        "fact_orders": generator.orders(2500),
        "order_records": generator.records(900),
        "dim_customers": generator.dimension(generator.customer),
        "dim_restaurants": generator.dimension(generator.restaurant),
        "dim_riders": generator.dimension(generator.rider),
        "customer_csv": generator.export(
            generator.customer, ["2023-02-29", "1/2/2024"]
        ),
        "restaurant_csv": generator.export(
            generator.restaurant, ["99.95", "-99.94", "good"]
        ),
        "rider_csv": generator.export(
            generator.rider, ["4.25", "-4.25", "1234.5", "4/5"]
        ),
        "relay_records": generator.records(200),
        "restaurant_exports": generator.dated_exports(),
    }


class _Generator(random.Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def some_id(self) -> int | None:
        return self.maybe(HOT_KEY_ID if self.random() < 1 / 3 else self.choice(IDS))

    def jitter(self) -> timedelta:
        return timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1]))

    def order(self, order_id: int | None, order_date: datetime) -> dict:
        amounts = [
            Decimal(text) for text in ("100.00", "100.00", "10.01", "0.00", "-5.50")
        ]
        return {
            "order_id": order_id,
            "customer_id": self.some_id(),
            "restaurant_id": self.some_id(),
            "rider_id": self.some_id(),
            "order_date": self.maybe(
                self.choice(EDGE_CASE_DATES) if self.random() < 0.02 else order_date
            ),
            "delivery_time": self.maybe(
                self.choice([20, 20, 30, 30, 30, 40, 60, 80, 1, 0, -5])
            ),
            "order_value": self.maybe(self.choice([*amounts, Decimal("999999.99")])),
            "delivery_fee": self.maybe(self.choice(amounts)),
            "tip_amount": self.maybe(self.choice(amounts)),
            "order_status": self.maybe(self.choice(STATUSES * 4 + EDGE_CASE_STATUSES)),
        }

    def orders(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            base_time = datetime(2024, 6, 15, 22) + timedelta(
                weeks=self.choice([*range(11), 8, 8, 8])
            )
            order_date = (
                base_time + timedelta(minutes=10 * self.randrange(24)) + self.jitter()
            )
            order_ids = [
                self.some_id(),
                self.randrange(900),
                65_000 + self.randrange(900),
            ]
            rows.append(self.order(self.choice(order_ids), order_date))
        for row, minutes in zip(
            rows, [720, 3000, 100_000, 2**31 - 1] * 3, strict=False
        ):
            row["delivery_time"] = minutes
        return [*rows, *self.sample(rows, count // 10), {}, {}]

    def payload(self, order_id: int, arrival: datetime) -> bytes:
        if self.random() < 0.04:
            return self.choice(MALFORMED_PAYLOADS)
        arrival_delay = timedelta(
            minutes=self.choice([0] * 8 + [10, 10, 20, 70, 50_000, -10])
        )
        order_date = (
            arrival.replace(second=0, microsecond=0) - arrival_delay + self.jitter()
        )
        fields = to_json_document(self.order(order_id, order_date))
        document = {name: fields[name] for name in PAYLOAD_FIELDS}
        local_time = f"{(order_date + timedelta(minutes=330)).isoformat()}+05:30"
        epoch_seconds = (order_date - datetime(1970, 1, 1)) // timedelta(seconds=1)
        date_variants = [{"OrderDate": local_time}, {"OrderDate": epoch_seconds}]
        if self.random() < 0.25:
            document |= self.choice(
                INVALID_FIELDS + TOLERATED_FIELDS + date_variants * 2
            )
        indent = self.choice([None, None, None, 2])
        return json.dumps(
            document, indent=indent, ensure_ascii=self.random() < 0.5
        ).encode()

    def records(self, count: int) -> list[dict]:
        rows = []
        for record_index in self.sample(range(3 * count), count):
            burst = self.randrange(len(BURST_STARTS))
            offset = timedelta(
                minutes=10 * self.randrange(25), seconds=self.choice([0, 0, 0, 4, 5])
            )
            arrival = BURST_STARTS[burst] + offset + self.jitter()
            order_id = self.choice(
                [HOT_KEY_ID, *self.sample(range(50 * burst, 50 * burst + 70), 2)]
            )
            rows.append(
                {
                    "shard_id": f"shard-{record_index % 3}",
                    "sequence_number": record_index // 3,
                    "partition_key": self.choice(
                        [str(order_id)] * 8 + ["+12345", "-12345"]
                    ),
                    "arrival_ts": arrival,
                    "payload": self.payload(order_id, arrival),
                }
            )
        return rows

    def row_of(self, *choices: list) -> tuple:
        return self.some_id(), *(
            self.maybe(self.choice(values), 0.2) for values in choices
        )

    def customer(self) -> tuple:
        dates = [date(2023, 1, 31), date(2024, 6, 1), date(2024, 8, 15)]
        return self.row_of([*NAMES, "é" * 255], EMAILS, PHONES, ADDRESSES, dates)

    def restaurant(self) -> tuple:
        return self.row_of(
            NAMES[:2], CUISINES, ADDRESSES[:1], [Decimal("4.5"), Decimal("-0.5")]
        )

    def rider(self) -> tuple:
        return self.row_of(
            NAMES, PHONES, VEHICLES, ["AB-1"], [Decimal("3.0"), Decimal("99.9")]
        )

    def dimension(self, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(45)]
        return rows + rows[:5]

    def dated_exports(self) -> list[dict]:
        """Generate a series of exports: changed, unchanged, fully malformed and reverted."""
        export_a, export_b = (
            self.export(self.restaurant, ["4.54", "good"]) for _ in range(2)
        )
        export_dates = [
            date(2024, 6, 16) + timedelta(days=offset)
            for offset in (0, 7, 8, 30, 41, 55, 56)
        ]
        exports = [
            export_a,
            export_a[:30],
            export_a[:30],
            export_b,
            lines("broken"),
            export_b,
            export_a,
        ]
        return [
            line | {"export_date": export_date}
            for export_date, export in zip(export_dates, exports, strict=True)
            for line in export
        ]

    def export(self, make_row, last_field_edge_cases: list[str]) -> list[dict]:
        def to_csv_line(fields) -> str:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
            return buffer.getvalue()

        regular_lines = [to_csv_line(make_row()) for _ in range(40)]
        _, *attributes = make_row()
        edge_case_lines = [
            *(
                to_csv_line([bad_id, *attributes])
                for bad_id in ("ID-4", "1.0", " 1", 2**63)
            ),
            *(
                to_csv_line([30, *attributes[:-1], value])
                for value in last_field_edge_cases
            ),
            to_csv_line([31, "🛵" * 256, *attributes[1:]]),
            to_csv_line([32, *attributes, "extra"]),
            to_csv_line([33, *attributes[1:]]),
            '34,"never closed,,,,',
            "",
        ]
        return lines(*regular_lines[:25], *edge_case_lines, file_name="b.csv") + lines(
            *regular_lines[20:], file_name="a.csv"
        )
