"""Test the operators against brute-force results on data with key skew, ties and nulls."""

import itertools
import math
import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthbook.operators.graphs import find_roots, connected_components
from hearthbook.operators.joins import lookup, lookup_value
from hearthbook.operators.neighbours import nearest_neighbours
from hearthbook.operators.ordered import (
    with_ntile,
    number_rows,
    with_previous_row,
    running_total,
)
from hearthbook.operators.similarity import find_near_duplicates
from tests.support import assert_same_rows, create_df, collect_sorted_rows

keyed_values = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.none() | st.integers(-9, 9)),
    max_size=40,
)
SKEWED_ROWS = [(None, 1)] * 15 + [(1, 2), (1, None)] * 20 + [(2, 5)]


@given(keyed_values)
@example(SKEWED_ROWS)
def test_running_total_and_previous_row_carry_across_slices(spark, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    df = create_df(spark, rows[::-1], key="int", position="int", value="int")
    window_rows = {
        row: [other for other in rows if other[0] == row[0] and other[1] <= row[1]]
        for row in rows
    }

    totals_df = running_total(df, ["key"], ["position"], F.col("value"), "total")
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(*row, sum(other[2] or 0 for other in window_rows[row])) for row in rows],
    )
    lagged_df = with_previous_row(df, ["key"], ["position"], "previous").select(
        "position", "previous.position"
    )
    assert_same_rows(
        collect_sorted_rows(lagged_df),
        [
            (row[1], [None, *(other[1] for other in window_rows[row])][-2])
            for row in rows
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    ids = sorted(random.Random(1).sample(range(-(10**15), 10**15), 200))
    df = create_df(spark, [(row_id,) for row_id in ids], id="bigint").repartition(
        partitions
    )
    assert collect_sorted_rows(number_rows(df, [], ["id"], "number")) == list(
        zip(ids, itertools.count(1))
    )


@pytest.mark.parametrize("row_count", [3, 20, 27])
def test_with_ntile_matches_builtin_ntile(spark, row_count):
    df = spark.range(row_count)
    expected_df = df.withColumn("group", F.ntile(10).over(Window.orderBy("id")))
    assert collect_sorted_rows(
        with_ntile(df, ["id"], 10, "group")
    ) == collect_sorted_rows(expected_df)


def test_connected_components_handles_long_path_star_and_cycle(spark):
    path = [(node, node + 1) for node in range(3000)]
    star = [(9999, node) for node in range(5000, 5100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = create_df(
        spark, [*path, *star, *cycle, (7000, 7000)], a="bigint", b="bigint"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *((node, -3, 3) for node in (-3, -2, -1)),
        *((node, 0, 3001) for node in range(3001)),
        *((node, 5000, 101) for node in (*range(5000, 5100), 9999)),
    ]


def test_find_roots_handles_long_and_branching_chains(spark):
    edges = [
        *((node, node - 1) for node in range(1, 200)),
        (500, 10),
        (501, 500),
        (600, None),
    ]
    assert collect_sorted_rows(
        find_roots(create_df(spark, edges, node="bigint", parent="bigint"))
    ) == [
        *((node, 0, node) for node in range(1, 200)),
        (500, 0, 11),
        (501, 0, 12),
    ]


def test_nearest_neighbours_are_exact_in_dense_sparse_and_tiny_groups(spark):
    rng = random.Random(3)
    points = [
        *(
            (
                "large",
                round(rng.gauss(0, 300)),
                round(rng.gauss(0, 20)),
                rng.choice([1, 1, 2]),
            )
            for _ in range(900)
        ),
        *(
            ("large", rng.randint(-40_000, 40_000), rng.randint(-500, 500), 9)
            for _ in range(70)
        ),
        *[("large", 5, 5, 1)] * 30,
        *[("pair", 2**31 - 1, 0, 0), ("pair", -(2**31), 0, 0), ("single", 0, 0, 0)],
    ]
    rows = [(row_id, *point) for row_id, point in enumerate(points)]
    expected = []
    for row_id, group, *coords in rows:
        neighbours = sorted(
            (
                math.sqrt(
                    sum(
                        ((a - b) / scale) ** 2
                        for a, b, scale in zip(coords, other_coords, (500, 20, 1))
                    )
                ),
                other_id,
            )
            for other_id, other_group, *other_coords in rows
            if other_group == group and other_id != row_id
        )
        expected += [
            (row_id, rank, distance)
            for rank, (distance, _) in enumerate(neighbours[:3], 1)
        ]

    rows_with_nulls = [(-1, None, 0, 0, 0), (-2, "large", None, 0, 0)]
    df = create_df(
        spark,
        rows + rows_with_nulls,
        id="int",
        zone="string",
        x="int",
        y="int",
        z="int",
    )
    result_df = nearest_neighbours(df, "id", "zone", {"x": 500, "y": 20, "z": 1}, 3)
    assert_same_rows(collect_sorted_rows(result_df.drop("neighbour_id")), expected)


def test_nearest_neighbours_returns_all_when_k_exceeds_group_size(spark):
    df = create_df(
        spark,
        [(row_id, 1, row_id) for row_id in range(60)],
        id="int",
        zone="int",
        x="int",
    )
    assert nearest_neighbours(df, "id", "zone", {"x": 1}, 100).count() == 60 * 59


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[column] + (left_char != right_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("small_block", [0, 256], ids=["by signature", "directly"])
def test_finds_all_near_duplicates_in_short_and_long_texts(spark, small_block):
    rng = random.Random(4)
    rows = []
    for length in (0, 2, 12, 47, 49, 51, 90):
        original = "".join(rng.choices("abø𝄞", k=length))
        for _ in range(18):
            text = original
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                position = rng.randint(0, len(text))
                text = (
                    text[:position]
                    + rng.choice(["", "x"])
                    + text[position + rng.randint(0, 1) :]
                )
            rows.append((len(rows), length, text))
    pairs = (
        (left[0], right[0], edit_distance(left[2], right[2]))
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1]
    )
    df = create_df(spark, rows, row="int", zone="int", line="string")
    assert collect_sorted_rows(
        find_near_duplicates(df, "row", ["zone"], "line", small_block)
    ) == [pair for pair in pairs if pair[2] <= 2]


def test_lookup_value_raises_only_when_ambiguous_key_is_matched(spark):
    lookup_df = create_df(
        spark, [(1, "one"), (2, "two"), (2, "deux")], key="int", word="string"
    )
    keys_df = create_df(spark, [(1,), (3,), (None,)], key="int")
    assert collect_sorted_rows(lookup_value(keys_df, lookup_df, "key", "word")) == [
        (None, None),
        (1, "one"),
        (3, None),
    ]
    with pytest.raises(SparkRuntimeException, match="several rows have key 2"):
        lookup_value(
            create_df(spark, [(2,)], key="int"), lookup_df, "key", "word"
        ).collect()


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(
            create_df(spark, [(1,)], key="int"),
            create_df(spark, [(1,)], key="bigint"),
            "key",
        )
