"""Test individual DML statements: boundary values for each rule, and no changes on rejection."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hearthbook.maintenance.statements import (
    ConstraintViolationError,
    delete,
    insert,
    insert_batches,
    validate_insert_rows,
    update,
    update_batches,
)
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CLAIM,
    COMMUNITY,
    CUSTOMER_SOURCE,
    HOUSE,
    PAYMENT,
    POSSESSION,
)
from hearthbook.sources.book import SourceCatalog
from tests.support import create_df, collect_sorted_rows, write_source_tables

BOOKED_AT = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    source = write_source_tables(
        tmp_path_factory.mktemp("statements"),
        community_environment=[("00064", 64), ("00065", 65), ("00000", None)],
        address=[{"address_id": 7, "city": "Oakton", "zipcode": "00064 "}],
        house_info=[{"house_id": 5}, {"house_id": 6}, {"house_id": 9}],
        internal_possession=[(5, "lamp ", Decimal(10))],
        claim_history=[
            (house_id * 10 + n, house_id, None, None, BOOKED_AT)
            for house_id in (5, 5, 6)
            for n in range(house_id)
        ],
        payment=[
            (1, 50, None, Decimal(20), "Pending", BOOKED_AT),
            (2, 50, None, Decimal(0), "Pending", BOOKED_AT),
        ],
    )
    return SourceCatalog(spark, source)


def typed_in(spark, **values):
    return create_df(spark, zip(*values.values()), **dict.fromkeys(values, "string"))


@pytest.mark.parametrize(
    ("table", "values"),
    [
        (ADDRESS, {"zipcode": ["00064", "00000", None], "city": ["x" * 40] * 3}),
        (
            CASE,
            {
                "house_id": ["5", None],
                "start_date": ["2024-01-02"] * 2,
                "end_date": ["2014-01-01"] * 2,
            },
        ),
        (
            CLAIM,
            {
                "house_id": ["6", "6"],
                "recorded_at": ["2024-01-01", "2024-01-01 10:30:00"],
            },
        ),
        (PAYMENT, {"amount_paid": ["0.0001", "-5", None]}),
        (POSSESSION, {"house_id": ["6", "5"], "item_name": ["lamp", "Lamp"]}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_insert_accepts_boundary_values(spark, book, table, values):
    input_df = typed_in(spark, **values)
    assert (
        insert(book, table, input_df).count()
        == book[table.name].count() + input_df.count()
    )


@pytest.mark.parametrize(
    ("table", "values", "faults"),
    [
        (
            ADDRESS,
            {"zipcode": ["00064", "00065", "65", "x" * 41]},
            {"high_crime": 1, "reference": 1, "domain": 1},
        ),
        (CASE, {"house_id": ["5", "6"]}, {"claim_history": 1}),
        (CLAIM, {"claim_date": ["2021-02-30"]}, {"domain": 1}),
        (PAYMENT, {"amount_paid": ["1", "0", "-0.00"]}, {"zero_amount": 2}),
        (
            POSSESSION,
            {
                "house_id": ["5", "6", "6", "6"],
                "item_name": ["lamp", "vase", "vase ", None],
            },
            {"stored_key": 1, "repeated_key": 2, "null_key": 1},
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_insert_is_rejected_if_any_row_is_invalid(spark, book, table, values, faults):
    with pytest.raises(ConstraintViolationError) as exc_info:
        insert(book, table, typed_in(spark, **values))
    assert exc_info.value.counts == faults
    assert exc_info.value.violations.count() == sum(faults.values())


def test_validation_keeps_all_rows_and_flags_violations(spark, book):
    input_df = typed_in(spark, line=["1", "2", "3"], amount_paid=["5", "0", "five"])
    validated_df = validate_insert_rows(book, PAYMENT, input_df, keep=["line"]).select(
        "line", "amount_paid", "fault"
    )
    assert collect_sorted_rows(validated_df) == [
        ("1", 5, None),
        ("2", 0, "zero_amount"),
        ("3", None, "domain"),
    ]


def test_generated_ids_continue_from_max_in_specified_order(spark, book):
    input_df = typed_in(spark, city=["A", "B", "C"], line=["3", "1", "2"])
    addresses_df = insert(book, ADDRESS, input_df, order=["line"]).select(
        "address_id", "city"
    )
    assert collect_sorted_rows(addresses_df) == [
        (7, "Oakton"),
        (8, "B"),
        (9, "C"),
        (10, "A"),
    ]


def test_positional_insert_skips_identity_column_and_generates_ids_from_one(
    spark, book
):
    channels_df = insert(
        book,
        CUSTOMER_SOURCE,
        typed_in(spark, anything=["Flyer", "Radio"]),
        by_position=True,
    )
    assert collect_sorted_rows(channels_df) == [(1, "Flyer"), (2, "Radio")]


def test_insert_casts_non_string_values(spark, book):
    input_df = create_df(
        spark,
        [(9, date(2024, 1, 1), 500)],
        house_id="int",
        start_date="date",
        coverage_limit="bigint",
    )
    assert collect_sorted_rows(insert(book, CASE, input_df)) == [
        (1, None, 9, date(2024, 1, 1), None, None, 500)
    ]


@pytest.mark.parametrize(
    ("values", "by_position", "message"),
    [
        ({"town": ["A"]}, False, "no column"),
        ({"address_id": ["1"]}, False, "itself"),
        ({"a": ["A"]}, True, "5 values"),
    ],
)
def test_insert_rejects_invalid_columns(spark, book, values, by_position, message):
    with pytest.raises(ValueError, match=message):
        insert(book, ADDRESS, typed_in(spark, **values), by_position=by_position)


def test_update_sets_and_validates_only_specified_columns(spark, book):
    updates_df = typed_in(
        spark,
        payment_id=["1", "2", "3"],
        payment_status=[None, "Completed", "Completed"],
    )
    payments_df = update(book, PAYMENT, updates_df).select(
        "payment_id", "amount_paid", "payment_status"
    )
    assert collect_sorted_rows(payments_df) == [(1, 20, None), (2, 0, "Completed")]


def test_update_matches_composite_key_ignoring_trailing_spaces(spark, book):
    updates_df = typed_in(spark, house_id=["5"], item_name=["lamp"], item_value=["12"])
    assert collect_sorted_rows(update(book, POSSESSION, updates_df)) == [
        (5, "lamp ", 12)
    ]


def test_update_enforces_business_rules(spark, book):
    with pytest.raises(ConstraintViolationError, match="zero_amount"):
        update(book, PAYMENT, typed_in(spark, payment_id=["1"], amount_paid=["0"]))
    with pytest.raises(ConstraintViolationError, match="high_crime"):
        update(book, ADDRESS, typed_in(spark, address_id=["7"], zipcode=["00065"]))


def test_update_rejects_malformed_key_or_missing_key_column(spark, book):
    with pytest.raises(ConstraintViolationError, match="domain"):
        update(book, PAYMENT, typed_in(spark, payment_id=["one"], amount_paid=["5"]))
    with pytest.raises(ValueError, match="payment_id"):
        update(book, PAYMENT, typed_in(spark, amount_paid=["5"]))


def test_only_unreferenced_rows_can_be_deleted(spark, book):
    assert collect_sorted_rows(
        delete(book, HOUSE, typed_in(spark, house_id=["9", "77"])).select("house_id")
    ) == [(5,), (6,)]
    for table, keys in (
        (HOUSE, {"house_id": ["9", "6"]}),
        (COMMUNITY, {"zipcode": ["00064"]}),
    ):
        with pytest.raises(ConstraintViolationError) as exc_info:
            delete(book, table, typed_in(spark, **keys))
        assert exc_info.value.counts == {"in_use": 1}


def test_valid_row_in_failed_batch_is_rolled_back_and_reported(spark, book):
    input_df = typed_in(
        spark,
        line=list("12345"),
        batch_id=list("aabcc"),
        amount_paid=["5", "0", "7", "8", "9"],
        fault=[None, None, None, None, "shape"],
    )
    payments_df, rejected_df = insert_batches(book, PAYMENT, input_df, order=["line"])
    assert collect_sorted_rows(payments_df.select("payment_id", "amount_paid")) == [
        (1, 20),
        (2, 0),
        (3, 7),
    ]
    reasons = dict(rejected_df.select("line", "reason").collect())
    assert reasons == {
        "1": "rolled_back",
        "2": "zero_amount",
        "4": "rolled_back",
        "5": "shape",
    }


def test_invalid_update_rolls_back_batch_but_missing_row_does_not(spark, book):
    rows = [(1, 1, 1, "30"), (2, 1, 2, "lots"), (3, 2, 2, "40"), (4, 2, 99, "50")]
    updates_df = create_df(
        spark,
        rows,
        line="int",
        batch_id="int",
        payment_id="bigint",
        amount_paid="string",
    )
    updates_df = updates_df.selectExpr("*", "array('amount_paid') AS field_names")
    payments_df, rejected_df = update_batches(book, PAYMENT, updates_df, order=["line"])
    assert collect_sorted_rows(payments_df.select("amount_paid", "payment_status")) == [
        (20, "Pending"),
        (40, "Pending"),
    ]
    assert dict(rejected_df.select("line", "reason").collect()) == {
        1: "rolled_back",
        2: "domain",
        4: "missing_row",
    }
