"""Tests comparing term (date interval) operators with brute-force, day-by-day results."""

import itertools
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hearthbook.operators.terms import (
    count_before,
    count_in_terms,
    covering_terms,
    find_term_gaps,
    overlaps,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

FIRST_DAY = date(1969, 6, 1)


@pytest.fixture(scope="module")
def terms():
    rng = random.Random(2)
    terms = [(0, 1, None, FIRST_DAY), (1, None, FIRST_DAY, date(1971, 1, 1))]
    for term_id in range(2, 90):
        start = FIRST_DAY + timedelta(rng.randrange(700))
        length = rng.choice([-1, 0, 0, 1, 9, 40, 63, 64, 200])
        terms.append(
            (
                term_id,
                rng.choice([1, 1, 2, 3, 4, 5, 6]),
                start,
                start + timedelta(length),
            )
        )
    return [*terms, (90, *terms[-1][1:])]


@pytest.fixture(scope="module")
def events():
    daily_events = [(1, FIRST_DAY + timedelta(offset)) for offset in range(-5, 950)]
    return [
        *daily_events,
        *daily_events[::3],
        *((2, day) for _, day in daily_events[::17]),
        (1, None),
        (None, date(1970, 1, 1)),
    ]


@pytest.fixture(scope="module")
def days(terms):
    """Map each term ID to the set of (key, day) pairs it covers."""
    non_null_terms = [term for term in terms if None not in term]
    days_by_term = {term_id: set() for term_id, *_ in terms}
    for term_id, key, start, end in non_null_terms:
        days_by_term[term_id] = {
            (key, start + timedelta(offset)) for offset in range((end - start).days + 1)
        }
    return days_by_term


@pytest.fixture(scope="module")
def term_table(spark, terms):
    return create_df(
        spark, terms, id="int", key="int", start_date="date", end_date="date"
    )


@pytest.fixture(scope="module")
def event_table(spark, events):
    return create_df(spark, events, key="int", on="date")


def test_counts_events_in_each_term(term_table, event_table, days, events):
    counts_df = count_in_terms(term_table, event_table, ["key"], "on", "events").select(
        "id", "events"
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        term_id: sum(event in term_days for event in events)
        for term_id, term_days in days.items()
    }


def test_counts_events_before_date(term_table, event_table, terms, events):
    counts_df = count_before(
        term_table, "start_date", event_table, "on", ["key"], "events"
    )
    assert dict(collect_sorted_rows(counts_df.select("id", "events"))) == {
        term_id: (
            sum(event_key == key and day < start for event_key, day in events if day)
            if key and start
            else None
        )
        for term_id, key, start, _ in terms
    }


def test_covering_terms_returns_count_and_top_ranked_match(
    term_table, event_table, days, events
):
    term_ids_by_event = {
        event: [term_id for term_id, term_days in days.items() if event in term_days]
        for event in events
    }
    expected = [
        (*event, len(term_ids), max(term_ids))
        for event, term_ids in term_ids_by_event.items()
        if term_ids
    ]
    assert_same_rows(
        collect_sorted_rows(
            covering_terms(event_table, "on", term_table, ["key"], F.col("id"))
        ),
        expected,
    )


def test_open_ended_term_covers_any_later_date(spark):
    terms = create_df(
        spark,
        [(1, date(2020, 1, 1), date.max)],
        key="int",
        start_date="date",
        end_date="date",
    )
    events = create_df(
        spark, [(1, date(2019, 12, 31)), (1, date(5000, 1, 1))], key="int", on="date"
    )
    assert collect_sorted_rows(
        covering_terms(events, "on", terms, ["key"]).select("on")
    ) == [(date(5000, 1, 1),)]


def test_counts_overlapping_terms_and_shared_days(term_table, days):
    intersections_by_term = {
        term_id: [
            term_days & other_days
            for other_id, other_days in days.items()
            if other_id != term_id and term_days & other_days
        ]
        for term_id, term_days in days.items()
    }
    expected = [
        (term_id, len(intersections), len(set().union(*intersections)))
        for term_id, intersections in intersections_by_term.items()
        if intersections
    ]
    assert (
        collect_sorted_rows(
            overlaps(term_table, ["key"]).select("id", "overlap_count", "shared_days")
        )
        == expected
    )


def test_gaps_are_maximal_uncovered_intervals(term_table, days):
    covered_days = sorted(set().union(*days.values()))
    expected = [
        (key, day + timedelta(1), next_day - timedelta(1))
        for (key, day), (next_key, next_day) in itertools.pairwise(covered_days)
        if key == next_key and (next_day - day).days > 1
    ]
    assert collect_sorted_rows(find_term_gaps(term_table, ["key"])) == expected
