"""Test the gold models against hand-computed expected values."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cupel.models.layers import Layers
from cupel.sources.extract import read_bronze
from tests import shop


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == expected


@pytest.fixture(scope="module")
def worked_order(spark):
    return shop.build_layers(
        spark,
        orders=[
            {"status": " completed", "sales_channel": "WEB", "total_amount": "5000.00"}
        ],
        order_items=[
            {},
            {"product_id": 6, "quantity": 1, "unit_price": "50", "discount": None},
        ],
        payments=[
            {"amount": "230"},
            {"amount": "230", "payment_method": "credit_card", "status": "failed"},
        ],
        shipments=[
            {},
            {"ship_date": "2024-06-03 09:00", "delivery_date": "2024-06-11 09:00"},
        ],
    )


def test_sales_fact_for_example_order(worked_order):
    (row,) = worked_order["fact_sales"].collect()
    assert_row_contains(
        row, line_item_count=2, total_units=3, items_total=230, total_item_margin=110
    )
    assert_row_contains(
        row, avg_discount_pct=5, unique_products=2, amount_paid=230, net_revenue=230
    )
    assert_row_contains(
        row,
        payment_methods="credit_card, paypal",
        payment_method_groups="CARD, DIGITAL",
    )
    assert_row_contains(row, avg_delivery_days=6.5, has_delayed_shipment=True)
    assert_row_contains(
        row, slowest_shipping_speed="STANDARD", days_to_ship=1, days_to_deliver=10
    )
    assert_row_contains(row, is_repeat_customer=False, order_quarter=date(2024, 4, 1))


def test_daily_revenue_and_payment_facts_for_example_order(worked_order):
    (day,) = worked_order["fact_daily_revenue"].collect()
    assert_row_contains(
        day, gross_revenue=5000, net_revenue=5000, web_orders=1, total_units_sold=3
    )
    (payment,) = worked_order["fact_payment_summary"].collect()
    assert_row_contains(payment, total_payment_attempts=2, payment_success_rate=50)


def test_order_without_matching_customer_or_child_rows(spark):
    (row,) = shop.build_layers(spark, orders=[{"order_id": 11, "customer_id": 2}])[
        "fact_sales"
    ].collect()
    assert_row_contains(
        row, customer_name=None, is_active_customer=None, payment_methods=None
    )
    assert_row_contains(
        row, line_item_count=0, items_total=0, net_revenue=0, avg_delivery_days=None
    )
    assert_row_contains(row, is_profitable=False, has_delayed_shipment=False)


def test_null_order_dates_aggregate_to_one_row_with_zero_units(spark):
    (day,) = shop.build_layers(spark, orders=[{"order_date": None}] * 2)[
        "fact_daily_revenue"
    ].collect()
    assert_row_contains(
        day, revenue_date=None, total_orders=1, gross_revenue=360, total_units_sold=0
    )


def test_payment_outcomes(spark):
    cases = {
        ("failed", "completed", "refunded"): "RECOVERED",
        ("failed", "refunded"): "ALL_FAILED",
        ("completed", "refunded"): "REFUNDED",
        ("completed", None): "CLEAN",
        ("pending",): "NO_PAYMENT",
        (): "NO_PAYMENT",
    }
    payments = [
        {"order_id": n, "status": status}
        for n, case in enumerate(cases)
        for status in case
    ]
    layers = shop.build_layers(
        spark,
        orders=shop.make_column_overrides("order_id", range(len(cases))),
        payments=payments,
    )
    assert shop.column(layers["fact_payment_summary"], "payment_outcome") == list(
        cases.values()
    )


def test_loyalty_tier_requires_both_order_count_and_spend(spark):
    cases = {
        (10, "50000"): "PLATINUM",
        (9, "50000"): "GOLD",
        (5, "19999.99"): "SILVER",
        (1, "90000"): "BRONZE",
        (0, "0"): "BRONZE",
    }
    orders = [
        {"customer_id": n, "order_id": 100 * n + k, "total_amount": "0" if k else spend}
        for n, (count, spend) in enumerate(cases)
        for k in range(count)
    ]
    layers = shop.build_layers(
        spark,
        customers=shop.make_column_overrides("customer_id", range(5)),
        orders=orders,
    )
    assert shop.column(layers["dim_customers"], "loyalty_tier") == list(cases.values())


def test_preferred_channel_breaks_ties_alphabetically_with_null_last(spark):
    cases = {("web", "phone"): "phone", (None, "web"): "web", (None, None, "web"): None}
    orders = [
        {"customer_id": n, "sales_channel": c}
        for n, case in enumerate(cases)
        for c in case
    ]
    layers = shop.build_layers(
        spark,
        customers=shop.make_column_overrides("customer_id", range(3)),
        orders=orders,
    )
    assert shop.column(layers["dim_customers"], "preferred_channel") == list(
        cases.values()
    )


def test_sales_tiers(spark):
    cases = {
        "50000.01": "TOP_SELLER",
        "50000": "STRONG",
        "10000": "ACTIVE",
        None: "NO_SALES",
    }
    price_overrides = shop.make_column_overrides("unit_price", cases, "product_id")
    items = [
        overrides | {"quantity": 1, "discount": None} for overrides in price_overrides
    ]
    layers = shop.build_layers(
        spark,
        products=shop.make_column_overrides("product_id", range(4)),
        order_items=items,
    )
    assert shop.column(layers["dim_products"], "sales_tier") == list(cases.values())


def test_duplicate_order_ids_fan_out_line_items(spark):
    orders = [{}, {}, {"order_date": "2024-06-11", "status": "returned"}]
    (row,) = shop.build_layers(spark, orders=orders)["dim_products"].collect()
    assert_row_contains(
        row, total_units_sold=6, total_revenue=540, returned_revenue=180
    )
    assert_row_contains(
        row, orders_with_product=1, avg_selling_price=100, selling_span_days=10
    )
    assert_row_contains(
        row, inventory_turnover=Decimal("0.01"), days_of_stock_remaining=833
    )


def test_date_dimension_covers_full_range_without_gaps(spark):
    orders = shop.make_column_overrides(
        "order_date", ["2015-01-01", None, "2024-04-01"]
    )
    days = {
        row.date_key: row
        for row in shop.build_layers(spark, orders=orders)["dim_dates"].collect()
    }
    assert len(days) == (date(2024, 4, 1) - date(2015, 1, 1)).days + 1
    assert_row_contains(
        days[date(2021, 1, 3)], day_of_week=0, week_of_year=53, is_weekend=True
    )
    assert_row_contains(
        days[date(2024, 3, 31)], fiscal_quarter="FQ4", quarter_name="Q1"
    )
    assert_row_contains(
        days[date(2024, 4, 1)], fiscal_quarter="FQ1", month_name="Apr", day_name="Mon"
    )


def test_date_dimension_has_no_row_limit(spark):
    layers = shop.build_layers(
        spark,
        orders=shop.make_column_overrides("order_date", ["1700-01-01", "2099-12-31"]),
    )
    assert layers["dim_dates"].count() == 146_097


@pytest.mark.parametrize(
    "name", ["dim_customers", "dim_products", "fact_daily_revenue"]
)
def test_results_are_independent_of_row_order_and_partitioning(spark, extracts, name):
    bronze = read_bronze(spark, str(extracts / "sf0.001"))
    repartitioned = {feed: table.repartition(5) for feed, table in bronze.items()}
    expected, actual = (
        Layers.over(tables, shop.AS_OF)[name].collect()
        for tables in (bronze, repartitioned)
    )
    assert Counter(expected) == Counter(actual)
