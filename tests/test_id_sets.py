"""Test that IdSet membership is exact across the full bigint range."""

from hearthbook.operators.id_sets import IdSet
from tests.support import create_df, collect_sorted_rows


def test_membership_is_exact_at_bitmap_word_boundaries_and_bigint_limits(spark):
    def create_id_df(*values):
        return create_df(spark, [(value,) for value in values], id="bigint")

    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_members = [None, -64, -2, 1, 31, 32, 127, 2**32, 2**63 - 2]
    id_set = IdSet.of(create_id_df(*members, *members, None), "id")
    probe_df = create_id_df(*members, *non_members)
    assert collect_sorted_rows(id_set.inside(probe_df, "id")) == collect_sorted_rows(
        create_id_df(*members)
    )
    assert collect_sorted_rows(id_set.outside(probe_df, "id")) == collect_sorted_rows(
        create_id_df(*non_members)
    )
    assert collect_sorted_rows(
        (id_set ^ IdSet.of(create_id_df(*members[1:], 1), "id")).inside(probe_df, "id")
    ) == [(-(2**63),), (1,)]
