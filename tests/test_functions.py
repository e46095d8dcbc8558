"""Test column expressions against hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook.functions.dates import age, band
from hearthbook.functions.fields import is_malformed, try_parse_as
from hearthbook.functions.money import equal_share, mean_money, format_money
from hearthbook.functions.text import extract_identifier_digits, is_too_long
from hearthbook.schema import MONEY, PAYMENT
from tests.support import create_df


def evaluate(spark, expression, values, kind):
    return [
        row[0]
        for row in create_df(spark, [(value,) for value in values], x=kind)
        .select(expression)
        .collect()
    ]


def test_age_increments_after_365_and_a_quarter_days(spark):
    birth_dates = [date(2001, 3, 1)]
    assert evaluate(
        spark, age("x", datetime(2002, 3, 1, 5, 59)), birth_dates, "date"
    ) == [0]
    assert evaluate(
        spark, age("x", datetime(2002, 3, 1, 6, 0)), birth_dates, "date"
    ) == [1]


def test_age_truncates_toward_zero_and_is_null_without_birth_date(spark):
    birth_dates = [date(2025, 6, 1), date(2026, 6, 1), None]
    assert evaluate(spark, age("x", date(2025, 1, 1)), birth_dates, "date") == [
        0,
        -1,
        None,
    ]


def test_age_defaults_to_current_time(spark):
    assert evaluate(
        spark, age("x", None), [date.today() - timedelta(days=800)], "date"
    ) == [2]


def test_band_floors_positive_and_negative_values(spark):
    assert evaluate(spark, band(F.col("x"), 10), [-1, 0, 9, 10, None], "int") == [
        -10,
        0,
        0,
        10,
        None,
    ]


@pytest.mark.parametrize(
    ("amounts", "text"),
    [
        (["1.00", "1.01"], "1.01"),
        (["1.0049"] * 2 + ["1.005"] * 3, "1.00"),
        (["-1.005"], "-1.01"),
        (["-0.004"], "0.00"),
        (["999999999999999.9999"] * 3, "1000000000000000.00"),
        ([], None),
    ],
)
def test_mean_is_rounded_only_once(spark, amounts, text):
    df = create_df(
        spark, [(None,), *((Decimal(amount),) for amount in amounts)], x=MONEY
    )
    assert df.agg(format_money(mean_money("x"))).first()[0] == text


def test_equal_share_truncates_toward_zero(spark):
    shares = evaluate(
        spark, equal_share(F.col("x"), F.lit(3), 2), [Decimal(2), Decimal(-2)], MONEY
    )
    assert shares == [Decimal("0.66"), Decimal("-0.66")]


def test_length_counts_code_points_without_trailing_spaces(spark):
    texts = ["𝄞" * 40, "x" * 40 + "  ", " " + "x" * 40, "x" * 40 + "\t"]
    assert evaluate(spark, is_too_long("x"), texts, "string") == [
        False,
        False,
        True,
        True,
    ]


def test_placeholder_identifiers_become_null(spark):
    # These identifiers are fictitious.
    identifiers = ["ZZ-01 2", "000-00", "not given", None]
    assert evaluate(spark, extract_identifier_digits("x"), identifiers, "string") == [
        "012",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "int",
            {"007 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1.0", "1\n", ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2021-02-30", "2024-2-9", "2024", "0000-01-01"],
        ),
        (
            MONEY,
            {"0694": Decimal(694), "-0.0001": Decimal("-0.0001")},
            ["1.00001", "1e2", ".5", "1" * 15],
        ),
        ("string", {" a ": " a", "x" * 40 + " ": "x" * 40}, ["x" * 41]),
    ],
)
def test_strings_are_parsed_strictly(spark, kind, fitting, unfit):
    values = evaluate(
        spark, try_parse_as(F.col("x"), kind), [*fitting, *unfit], "string"
    )
    assert values == [*fitting.values(), *[None] * len(unfit)]


def test_entries_with_invalid_or_mismatched_fields_are_malformed(spark):
    valid_rows = [(None, ["1", "x"]), (["payment_status"], [None]), ([], None)]
    malformed_rows = [
        (None, None),
        (["amount_paid"], ["1", "2"]),
        (["amount_paid", "amount_paid"], ["1", "2"]),
        (["Amount_paid"], ["1"]),
        ([None], ["1"]),
    ]
    entries_df = create_df(
        spark,
        valid_rows + malformed_rows,
        field_names="array<string>",
        field_values="array<string>",
    )
    malformed_flags = [
        row[0] for row in entries_df.select(is_malformed(PAYMENT)).collect()
    ]
    assert malformed_flags == [False] * len(valid_rows) + [True] * len(malformed_rows)
