"""Generator for a small test dataset with a high rate of edge cases.

All names, personal ID numbers, phone numbers and addresses are synthetic, and the invalid values
are intentional. Values are sampled from short lists so that ties, boundary values and duplicates
occur often. Foreign keys are skewed: a third of them reference row 1.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from hearthbook.schema import MONEY, TABLES

ROWS = {
    "address": 90,
    "house": 80,
    "customer": 70,
    "case": 300,
    "claim": 260,
    "payment": 700,
}
ZIPCODES = ["00100", "00200", "00300", "00400", "00500", "00600", "ab1"]
TEXTS = [
    "",
    " ",
    "oak",
    "Oak",
    "oak ",
    " oak",
    "Ødegård",
    "é",
    "é",
    "tab\t",
    "nbsp ",
    "x" * 40 + "  ",
]
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "back\\slash\\",
    "\\N",
    "\\n",
    "two\nlines",
    "cr\r\n",
    '"',
    "𝄞" * 40,
    "y" * 41,
]
STATUSES = [
    "Completed",
    "Completed",
    " COMPLETED ",
    "Pending",
    "pending ",
    "In review",
    "completed\t",
]
AMOUNTS = [
    "0",
    "0.0001",
    "-75.5",
    "500",
    "500",
    "1000",
    "1234.5678",
    "99999.995",
    "100500",
    "650000",
]

VALID_VALUES = {
    "string": [
        "oak",
        "oak ",
        "Oak",
        " oak",
        "",
        "elm",
        "fir",
        "x" * 40 + " ",
        "𝄞" * 40,
    ],
    "int": ["0", "007", "-3", "64", "65", "700", "700 ", "2147483647", "0" * 25 + "1"],
    "date": [
        "2024-02-29",
        "2024-06-01 ",
        "2023-01-15",
        "2020-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
    MONEY: [
        "12.5",
        "0.0001",
        "-4",
        "0100 ",
        "250",
        "99999999999999.9999",
        "7",
        "8",
        "9",
        "-0.00",
    ],
    "double": ["1.9999", "2", "010", "-0"],
}
INVALID_VALUES = {
    "string": ["y" * 41, " " + "x" * 40],
    "int": ["", " 7", "+7", "7.0", "7\n", "2147483648", "٣"],
    "date": ["2023-02-29", "0000-01-01", "2024-1-5", "2024-01-05T00", "2024-01-05\n"],
    MONEY: ["1e3", "1.", ".5", "1.23456", "1" * 15, "1,000"],
    "double": ["NaN", "1e3", "1d"],
}
CHANGES = {
    "insert": "address house_info customer_info case_portal case_coverage claim_history payment "
    "internal_possession security_system",
    "update": "address customer_info customer_info payment",
    "upsert": "community_environment",
    "delete": "customer_info house_info case_portal claim_history",
}
FOLLOWUP_CHANGES = {
    "insert": "code_list payment",
    "update": "house_info house_info case_portal case_portal",
}


class EdgeCaseDataGenerator:
    """Generates rows for all tables from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list]:
        """Generate rows for every table, keyed by table name."""
        coverages = [
            "Blaze and soot",
            "Rising water",
            "Ground movement",
            None,
            "Rising water",
            "a|b ",
            "Unused",
        ]
        sources = ["Flyer", "Flyer ", "flyer", None, None, "z" * 41, "Unused"]
        return {
            "code_list": [
                *(
                    (code, "coverage", name)
                    for code, name in zip((1, 2, 3, 4, 5, 10, 11), coverages)
                ),
                *((code, "source", name) for code, name in enumerate(sources, 101)),
            ],
            "community_environment": [
                (zipcode, crime_rate, *(self.maybe(range(4)) for _ in range(4)))
                for zipcode, crime_rate in zip(ZIPCODES, (3, 64, 65, None, 90, 55, 0))
            ],
            "address": self.numbered("address", self.address),
            "house_info": self.numbered("house", self.house),
            "customer_info": self.numbered("customer", self.customer),
            "case_portal": self.numbered("case", self.case),
            "claim_history": self.with_copies(self.numbered("claim", self.claim)),
            "payment": self.with_copies(self.numbered("payment", self.payment)),
            "internal_possession": self.with_copies(
                [(self.link("house"), self.text(), self.amount()) for _ in range(90)]
            ),
            "email_directory": self.with_copies(
                [
                    (
                        self.link("customer"),
                        self.maybe(["a@example.test", "𝄞" * 45, ""]),
                    )
                    for _ in range(60)
                ]
            ),
            "case_coverage": self.with_copies(
                [(self.link("case"), self.coverage()) for _ in range(700)]
            ),
            "entry_feed": self.with_copies(self.feed(900, CHANGES)),
            "followup_feed": self.with_copies(self.feed(250, FOLLOWUP_CHANGES)),
            "case_premium": self.with_copies(self.numbered("case", self.prices)[5:]),
        }

    def maybe(self, values, null_probability: float = 0.06):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(values)
        )

    def numbered(self, kind: str, make_row: Callable[[], tuple]) -> list[tuple]:
        return [
            (row_id, *make_row()) for row_id in range(1, ROWS[kind] + 1) if row_id % 29
        ]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.random.shuffle(rows)
        return rows

    def link(self, kind: str, id_range_factor: float = 0.8) -> int | None:
        return (
            1
            if self.random.random() < 1 / 3
            else self.maybe(range(1, int(ROWS[kind] * id_range_factor)))
        )

    def coverage(self) -> int | None:
        return self.maybe([1, 2, 3, 4, 5, 10] * 4 + [101, 77])

    def text(self) -> str | None:
        return self.maybe(EDGE_CASE_TEXTS if self.random.random() < 0.12 else TEXTS)

    def amount(self) -> Decimal | None:
        return self.maybe([Decimal(amount) for amount in AMOUNTS])

    def day(self) -> date:
        base_date = self.random.choice(
            [date(2014, 12, 31), date(2019, 12, 31), date(2024, 1, 2), date(2025, 1, 1)]
        )
        offset = self.random.choice(
            [0, 0, 1, -1, 7, 8, 28, 30, -30, -31, 59, 60, -90, -91, -366]
        )
        return base_date + timedelta(
            offset if self.random.random() < 0.8 else self.random.randint(-400, 400)
        )

    def moment(self) -> datetime:
        microseconds = self.random.choice([0, 0, 0, 1, -1, 45_000_000_000])
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            microseconds=microseconds
        )

    def zipcode(self) -> str | None:
        return self.maybe(
            ZIPCODES + ["00100"] * 12 + ["00200 ", " 00200", "100", "AB1"]
        )

    def address(self) -> tuple:
        streets = [
            "7 Elm Row",
            " 7  elm ROW",
            "7 Elm Raw",
            "7 Ølm Rw",
            "7 Elm Rowan",
            "07 Elm Row",
            "Elm Row",
            "7",
        ]
        unit = self.maybe(["", "", " ", "Flat 1", "flat  1"], 0.4)
        return (
            self.maybe(streets),
            unit,
            self.text(),
            self.maybe(["North", " north ", "Øst"]),
            self.zipcode(),
        )

    def house(self) -> tuple:
        years = [1950, 1990, 1991, 2010]
        distances = [
            0.0,
            1.9999,
            2.0,
            10.0,
            10.0001,
            0.1 + 0.2,
            1e300,
            float("nan"),
            float("inf"),
        ]
        costs = [
            Decimal(cost)
            for cost in ("1.005", "1.0049", "0", "-1.005", "0.004", "99500", "400000.5")
        ]
        security_systems = [
            self.text() for _ in range(self.random.choice([0, 0, 0, 1, 2, 5]))
        ]
        return (
            self.maybe(years),
            self.maybe(years),
            self.maybe([1, 2]),
            self.maybe([900, 900, 901, 1400, 20_000]),
            self.maybe(costs),
            self.maybe(TEXTS + EDGE_CASE_TEXTS),
            self.link("address"),
            self.maybe([1, 1, 2, 3, 4, 5, 0, 9, -30]),
            *(self.maybe(distances) for _ in range(3)),
            self.maybe([security_systems]),
        )

    def customer(self) -> tuple:
        numbers = [
            f"{prefix}0{n}" for n in range(1, 30) for prefix in ("", "ZZ-", "0")
        ] + ["00-00", "n/a"] * 6
        birth_dates = [
            date(1985, 1, 1),
            date(1985, 1, 2),
            date(1995, 1, 1),
            date(2025, 6, 1),
            date(2031, 1, 1),
        ]
        return (
            self.maybe(numbers),
            *(self.text() for _ in range(3)),
            self.maybe(["f", "F ", "m"]),
            self.maybe(birth_dates),
            self.link("address"),
            self.maybe(numbers[:12] + ["0"]),
            self.maybe(["y", "n"]),
            self.maybe(["secondary", " Secondary", "doctorate", ""]),
            self.maybe([700, 700, 700, 649, 650, 0, -1]),
            self.maybe([date(2020, 1, 1), date(2024, 2, 29), date(2024, 12, 1)], 0.2),
            self.maybe([101, 102, 103, 104, 105] * 3 + [106, 1, 999]),
        )

    def case(self) -> tuple:
        start = self.day()
        end = self.random.choice(
            [
                start + timedelta(self.random.choice([0, 6, 20, 364])),
                self.day() - timedelta(1),
            ]
        )
        return (
            self.link("customer"),
            self.link("house"),
            self.maybe([start], 0.03),
            self.maybe([end], 0.03),
            self.maybe([0, 500]),
            self.maybe([0, 1000, 99_500, 500_000, 2_147_483_647]),
        )

    def prices(self) -> tuple:
        prices = [
            Decimal(price)
            for price in (
                "0",
                "-0.01",
                "100",
                "110",
                "200",
                "220",
                "333.3333",
                "95",
                "1250.005",
            )
        ]
        return tuple(self.maybe(prices) for _ in range(3))

    def claim(self) -> tuple:
        return (
            self.link("house", 0.5),
            self.link("customer"),
            self.maybe([self.day()]),
            self.moment(),
        )

    def payment(self) -> tuple:
        return (
            self.link("claim"),
            self.coverage(),
            self.amount(),
            self.maybe(STATUSES),
            self.moment(),
        )

    def feed(self, num_statements: int, targets_by_kind: dict[str, str]) -> list[dict]:
        """Generate feed entries, some of which reference rows that only the feed itself inserts."""
        changes = [
            (target, kind)
            for kind, targets in targets_by_kind.items()
            for target in targets.split()
        ]
        entries = []
        for batch_id in self.random.sample(
            range(1, 10 * num_statements), num_statements
        ):
            change = self.random.choice(changes)
            minute = self.random.randrange(300)
            for _ in range(self.random.choice([1, 1, 1, 2, 2, 4])):
                if self.random.random() < 0.05:
                    change = self.random.choice(changes)
                    minute = minute + 1
                entered_at = datetime(2025, 1, 1) + timedelta(minutes=minute)
                entries.append(
                    {
                        "batch_id": batch_id,
                        "entered_at": entered_at,
                        **self.change(*change),
                    }
                )
        entry_ids = self.random.sample(range(-50, 10**12), len(entries))
        return [
            {"entry_id": entry_id, **entry}
            for entry_id, entry in zip(entry_ids, entries)
        ]

    def change(self, target_table: str, kind: str) -> dict:
        fields = TABLES[target_table].fields
        is_positional = self.random.random() < 0.4
        names = [
            name for name in fields if is_positional or self.random.random() < 0.85
        ]
        if not is_positional:
            self.random.shuffle(names)
        values = [self.typed_in(name, fields[name]) for name in names]
        if self.random.random() < 0.05:
            names, values = names + self.random.choice(
                [[], names[:1], [None], ["City"]]
            ), values + ["1"]
        return {
            "target_table": target_table,
            "change_kind": kind,
            **{f"{parent}_id": self.link(parent, 1.25) for parent in ROWS},
            "coverage_id": self.coverage(),
            "customer_source_id": self.maybe([101, 102, 103, 104, 105, 1]),
            "field_names": None if is_positional else names,
            "field_values": values or None,
        }

    def typed_in(self, field_name: str, kind: str) -> str | None:
        if self.random.random() < 0.03:
            return self.random.choice(INVALID_VALUES[kind])
        return (
            self.zipcode()
            if field_name == "zipcode"
            else self.maybe(VALID_VALUES[kind])
        )
