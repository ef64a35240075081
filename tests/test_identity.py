"""Tests for connected components (against a union-find reference) and identity resolution."""

import random
from collections import defaultdict

import pytest

from cupel.analytics.identity import duplicate_customer_groups
from cupel.operators.components import connected_components
from cupel.operators.frames import create_small_dataframe
from tests import shop

rng = random.Random(3)

GRAPHS = {
    "long chain": [(n, n + 1) for n in range(1500)],
    "star with repeats and loops": [(-5, n) for n in range(300)] * 2
    + [(7, 7), (900, 900)],
    "sparse": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
    "no edges": [],
}


def union_find(edges):
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_union_find(spark, name):
    nodes_by_component = defaultdict(set)
    edges_df = create_small_dataframe(spark, GRAPHS[name], "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == union_find(GRAPHS[name])


def test_accounts_are_linked_by_normalized_email_or_phone(spark):
    # The email addresses and phone numbers are synthetic.
    accounts = [
        (1, "A@example.com ", None),
        (2, "a@example.com", "555-0101"),
        (3, "c@example.com", "(555) 0101"),
        (3, "d@example.com", None),
        (4, "d@example.com", None),
        (5, "", "none"),
        (6, " ", "unknown"),
        (7, "5550101", None),
        (8, None, "555-0101"),
    ]
    customers = [
        dict(zip(("customer_id", "email", "phone"), account)) for account in accounts
    ]
    groups_df = duplicate_customer_groups(
        shop.build_layers(spark, customers=customers)["stg_customers"]
    )
    linked = [(n, 1, 4) for n in (1, 2, 3, 4)]
    singletons = [(n, n, 1) for n in (5, 6, 7)]
    assert sorted(groups_df.collect()) == linked + singletons
