"""Tests for monetary arithmetic, using Python's exact fractions as the reference."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from cupel.functions.numbers import amount_sum, to_cents, rounded_ratio
from cupel.operators.frames import create_small_dataframe


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize("kind, convert", [("bigint", int), ("decimal(38,2)", Decimal)])
@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratios_round_half_away_from_zero_without_double_rounding(
    spark, kind, convert, places
):
    pairs = [(n, d) for n in range(-25, 26) for d in (-8, 2, 3, 4, 8, 40, 200)]
    pairs += [(1_249_999_999_999, 10**13), (1005, 1000)]
    df = create_small_dataframe(
        spark, [tuple(map(convert, pair)) for pair in pairs], f"n {kind}, d {kind}"
    )
    ratio = rounded_ratio(col("n"), col("d"), places)
    for n, d, actual in df.select("n", "d", ratio).collect():
        assert actual == round_half_away_from_zero(Fraction(n) / Fraction(d), places)


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = create_small_dataframe(
        spark, [(1, 0), (1, None), (None, 2)], "n bigint, d bigint"
    )
    assert df.select(rounded_ratio(col("n"), col("d"))).collect() == [(None,)] * 3


def test_to_cents_and_amount_sum_are_exact_up_to_fifteen_digits(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**digits), 10**digits) for digits in range(1, 16)] * 3
    cents += [10**15 - offset for offset in range(1, 200)] + list(range(-300, 300))
    df = create_small_dataframe(
        spark, [(n, Decimal(n).scaleb(-2)) for n in cents], "n long, a dec(15,2)"
    )
    assert df.filter(to_cents("a") != col("n")).isEmpty()
    assert df.agg(amount_sum("a")).first()[0] == Decimal(sum(cents)).scaleb(-2)
