"""Test the control totals used to reconcile two copies of a table, on edge-case values and wide tables."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

from hearthbook.maintenance.text_files import control_totals
from hearthbook.schema import CUSTOMER, ID, TIMESTAMP, MONEY, TEXT, Table
from hearthbook.sources.book import SourceCatalog
from tests.support import create_df, collect_sorted_rows

ALL_TYPES_TABLE = Table(
    "sample",
    {
        "amount": MONEY,
        "day": "date",
        "distance": "double",
        "id": ID,
        "moment": TIMESTAMP,
        "size": "int",
        "text": TEXT,
    },
    key=("id",),
)


def collect_control_totals(spark, rows):
    return collect_sorted_rows(
        control_totals(
            create_df(spark, rows, **ALL_TYPES_TABLE.columns), ALL_TYPES_TABLE
        ).drop("table_name")
    )


def test_totals_are_exact_for_nulls_duplicates_and_extreme_values(spark):
    max_amount = Decimal("999999999999999.9999")
    step = Decimal("0.0001")
    rows = [
        *[
            (
                max_amount,
                date(1970, 1, 3),
                math.nan,
                2**63 - 1,
                datetime(1970, 1, 1, 0, 0, 0, 1),
                7,
                "1.0",
            )
        ]
        * 2,
        (
            max_amount - step,
            date(1969, 12, 31),
            -math.nan,
            2**63 - 2,
            datetime(1970, 1, 1, 0, 0, 0, 2),
            7,
            "1.0 ",
        ),
        (-step, None, 0.0, 7, datetime(1969, 12, 31, 23, 59, 59), -1, ""),
        (Decimal(0), None, -0.0, None, None, None, "\N{HOUSE BUILDING}"),
        (None, None, math.inf, None, None, None, None),
        (None,) * 7,
    ]
    assert collect_control_totals(spark, rows) == [
        ("amount", 7, 2, 4, 3 * max_amount - 2 * step),
        ("day", 7, 4, 2, 3),
        ("distance", 7, 1, 3, None),
        ("id", 7, 3, 3, 3 * 2**63 + 3),
        ("moment", 7, 3, 3, 4 - 10**6),
        ("size", 7, 3, 2, 20),
        ("text", 7, 2, 4, 11),
    ]


def test_empty_table_has_totals_for_every_column(spark):
    assert collect_control_totals(spark, []) == [
        (name, 0, 0, 0, None if name == "distance" else 0)
        for name in ALL_TYPES_TABLE.columns
    ]


def test_wide_table_is_scanned_once_with_one_aggregate_per_distinct_value(
    spark, small_book, capsys
):
    control_totals(SourceCatalog(spark, small_book)[CUSTOMER.name], CUSTOMER).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    key_count, function_count = re.search(
        r"Keys \[(\d+)\].*\nFunctions \[(\d+)\]", plan
    ).groups()
    assert (int(key_count), int(function_count), plan.count("ReadSchema")) == (3, 1, 1)
