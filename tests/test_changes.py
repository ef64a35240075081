"""Compare net changes and merges with Python multiset operations."""

import random
from collections import Counter

import pytest

from cupel.models.silver import clean_orders
from cupel.operators.changes import apply_changes, compute_net_changes
from cupel.plans.merge import StartStateMismatchError, merge_orders, merge_snapshots
from tests import shop


def make_random_orders(spark, seed):
    rng = random.Random(seed)
    rows = [
        {
            "order_id": rng.choice([None, *range(25)]),
            "status": rng.choice([None, "shipped", "SHIPPED "]),
            "total_amount": rng.choice([None, "-1", "5", "5", "5"]),
        }
        for _ in range(80)
    ]
    return shop.table(spark, "orders", *rows, {"order_id": 99})


def multiset(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def states(spark):
    return [make_random_orders(spark, seed) for seed in range(3)]


def test_net_changes_match_multiset_difference(states):
    before, after = map(multiset, states[:2])
    rows_by_action = {"INSERT": after - before, "DELETE": before - after}
    updated_keys = set.intersection(
        *({row[0] for row in rows} for rows in rows_by_action.values())
    ) - {None}
    assert multiset(compute_net_changes(*states[:2], "order_id")) == {
        (*row, action, row[0] in updated_keys): count
        for action, rows in rows_by_action.items()
        for row, count in rows.items()
    }


def test_applying_changes_reproduces_later_snapshot(states):
    before, after = states[:2]
    changes = compute_net_changes(before, after, "order_id")
    assert multiset(apply_changes(before, changes)) == multiset(after)


def test_identical_snapshots_have_no_changes(states):
    assert compute_net_changes(
        states[0], states[0].repartition(3), "order_id"
    ).isEmpty()


def test_merge_matches_full_rebuild_and_is_idempotent(states, warehouse):
    table = warehouse.merged_orders
    table.replace(clean_orders(states[0]), "start")
    for week, (before, after) in enumerate(zip(states, states[1:])):
        changes = compute_net_changes(before, after, "order_id")
        for _ in range(2):
            merge_orders(table, changes, f"week {week}")
            assert multiset(table.read()) == multiset(clean_orders(after))


def test_reverted_change_can_be_reapplied(states, warehouse):
    table, (first, second, third) = warehouse.merged_orders, states
    for before, after in (
        (first, second),
        (second, first),
        (first, second),
        (first, second),
    ):
        merge_snapshots(table, before, after)
        assert multiset(table.read()) == multiset(clean_orders(after))
    assert len(table.labels()) == 4
    with pytest.raises(StartStateMismatchError):
        merge_snapshots(table, first, third)
