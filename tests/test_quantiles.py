"""Tests for exact order statistics, using sorted Python lists as the reference."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from cupel.operators.frames import create_small_dataframe
from cupel.operators.quantiles import Distribution

rng = random.Random(7)

SAMPLES = {
    "spread out": [rng.randrange(-(10**7), 10**9) for _ in range(3000)],
    "one hot value": [1999] * 2000 + [rng.randrange(4000) for _ in range(1000)],
    "too close for doubles": [10**22 + rng.randrange(10**6) for _ in range(500)]
    + [0, 10**24],
    "two values": [5, -5],
}


@pytest.fixture(params=SAMPLES)
def amounts(request):
    return sorted(Decimal(n).scaleb(-2) for n in SAMPLES[request.param])


def make_distribution(spark, amounts):
    rows = [(value,) for value in (*reversed(amounts), None)]
    return Distribution(
        create_small_dataframe(spark, rows, "amount decimal(38,2)"), "amount"
    )


def test_values_at_any_rank(spark, amounts):
    ranks = [0, len(amounts) - 1, *rng.choices(range(len(amounts)), k=6)]
    assert make_distribution(spark, amounts).values_at(ranks) == [
        amounts[rank] for rank in ranks
    ]


def test_interpolated_quartiles(spark, amounts):
    actual = make_distribution(spark, amounts).quantiles(
        [Decimal(n) / 4 for n in (1, 2, 3)]
    )
    assert actual == statistics.quantiles(amounts, method="inclusive")


def test_ranks_between_uses_inclusive_bounds(spark, amounts):
    distribution = make_distribution(spark, amounts)
    low = amounts[len(amounts) // 3]
    high = amounts[len(amounts) // 2]
    for offset in (Decimal(0), Decimal("0.005")):
        expected = range(
            bisect_left(amounts, low - offset), bisect_right(amounts, high - offset)
        )
        assert distribution.ranks_between(low - offset, high - offset) == expected


def test_weights_are_equivalent_to_repeated_rows(spark):
    values = sorted(SAMPLES["one hot value"])
    counts_df = create_small_dataframe(
        spark, Counter(values).items(), "value int, copies bigint"
    )
    weighted = Distribution(counts_df, "value", weight="copies")
    assert weighted.count == len(values)
    assert weighted.values_at([100, 1500, 2900]) == [
        values[100],
        values[1500],
        values[2900],
    ]


def test_all_null_column_has_no_ranks(spark):
    distribution = make_distribution(spark, [])
    assert distribution.count == 0
    with pytest.raises(IndexError):
        distribution.values_at([0])
