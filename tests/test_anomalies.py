"""Test anomaly rule boundaries and the approximate and iterative IQR fences."""

import random
import statistics
from decimal import Decimal

from cupel.analytics import anomalies, fences
from cupel.operators.frames import create_small_dataframe
from tests import shop


def make_amounts_df(spark, amounts):
    return create_small_dataframe(
        spark, zip([*amounts, None]), "amount decimal(12,2)"
    ).repartition(5)


def sample_heavy_tailed_amounts(size):
    rng = random.Random(size)
    return sorted(
        Decimal(int(rng.lognormvariate(9, 1.2))).scaleb(-2) for _ in range(size)
    )


def test_outlier_details_include_amount_and_bounds(spark):
    orders = shop.make_column_overrides(
        "total_amount", ["10", "20", "30", "40", "1000"], "order_id"
    )
    flagged_df = anomalies.amount_outliers(
        shop.build_layers(spark, orders=orders)["stg_orders"]
    )
    details = "Amount $1000.00 outside IQR bounds [$-10.00, $70.00]"
    assert flagged_df.collect() == [("STG_ORDERS", "4", "AMOUNT_OUTLIER", details)]


def test_amount_equal_to_iqr_bound_is_not_an_outlier(spark):
    orders = shop.make_column_overrides(
        "total_amount", ["10", "20", "30", "40", "70"], "order_id"
    )
    assert anomalies.amount_outliers(
        shop.build_layers(spark, orders=orders)["stg_orders"]
    ).isEmpty()


def test_only_discounts_above_50_percent_are_flagged(spark):
    items = shop.make_column_overrides(
        "discount", ["100.00", "100.02"], "order_item_id"
    )
    flagged_df = anomalies.detect_high_discounts(
        shop.build_layers(spark, order_items=items)["stg_order_items"]
    )
    details = "Discount 50.01% exceeds 50% threshold (order_item_id=1)"
    assert shop.column(flagged_df, "details") == [details]


def test_dormancy_requires_year_old_account_and_90_inactive_days(spark):
    customers = shop.make_column_overrides(
        "created_at", ["2023-06-30"] * 4 + ["2023-07-01"], "customer_id"
    )
    orders = shop.make_column_overrides(
        "order_date", ["2024-04-01", "2024-03-31", None], "customer_id"
    )
    layers = shop.build_layers(spark, customers=customers, orders=orders)
    flagged_df = anomalies.detect_dormant_customers(
        layers["stg_customers"], layers["stg_orders"], shop.AS_OF
    )
    assert shop.column(flagged_df, "record_id", "record_id") == ["1", "2", "3"]


def test_iterative_fences_match_python_reference(spark):
    remaining = sample_heavy_tailed_amounts(400) + [Decimal("80.00")] * 150
    actual = fences.compute_iterative_fences(
        make_amounts_df(spark, remaining), "amount"
    ).collect()
    assert len(actual) > 2
    for iteration, row in enumerate(sorted(actual), start=1):
        q1, _, q3 = statistics.quantiles(remaining, method="inclusive")
        low, high = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2
        inliers = [amount for amount in remaining if low <= amount <= high]
        assert row == (
            iteration,
            len(remaining),
            float(low),
            float(high),
            len(remaining) - len(inliers),
        )
        assert (inliers == remaining) == (iteration == len(actual))
        remaining = inliers


def test_approx_quartiles_are_within_tolerance_and_outlier_count_is_exact(spark):
    amounts = sample_heavy_tailed_amounts(60_000)
    (row,) = fences.compute_approx_fences(
        make_amounts_df(spark, amounts), "amount"
    ).collect()
    assert row.value_count == len(amounts)
    for estimate, rank in ((row.q1, 15_000), (row.q3, 45_000)):
        assert estimate in amounts[rank - 60 : rank + 60]
    low = row.q1 - (row.q3 - row.q1) * 3 / 2
    high = row.q3 + (row.q3 - row.q1) * 3 / 2
    assert (row.low_fence, row.high_fence) == (float(low), float(high))
    assert row.outlier_count == sum(not low <= amount <= high for amount in amounts)
