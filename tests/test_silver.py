"""Test silver-layer transformation rules at their boundary values."""

from decimal import Decimal

import pytest

from cupel.sources.feeds import FEEDS
from tests import shop

DROPPED = "row is dropped"

# Each entry is (feed, input column, output column, {input value: expected output}).
RULE_CASES = [
    (
        "customers",
        "created_at",
        "is_active",
        {"2023-07-01 00:00:00": True, "2023-06-30 23:59:59": False, None: False},
    ),
    ("customers", "last_name", "full_name", {" Lee ": "Ada Lee", None: None}),
    (
        "customers",
        "email",
        "email_domain",
        {
            " A@Example.COM": "example.com",
            "a@b@c": "b",
            "none": "",
            "": "",
            None: DROPPED,
        },
    ),
    (
        "customers",
        "segment",
        "segment",
        {" é ": "É", "vip\t": "VIP\t", "new\xa0": "NEW\xa0"},
    ),
    (
        "orders",
        "total_amount",
        "is_high_value",
        {
            "-0.01": DROPPED,
            None: DROPPED,
            "0": False,
            "5000.00": False,
            "5000.01": True,
        },
    ),
    (
        "orders",
        "order_date",
        "is_weekend_order",
        {"2024-05-31": False, "2024-06-01": True, "2024-06-02": True, None: False},
    ),
    (
        "orders",
        "order_date",
        "days_since_order",
        {"2024-06-01": 29, "2024-07-02": -2, None: None},
    ),
    (
        "order_items",
        "quantity",
        "line_total",
        {0: DROPPED, 1: 80, 2**62: 100 * 2**62 - 20},
    ),
    ("order_items", "quantity", "discount_pct", {3: Decimal("6.67"), 2**62: 0}),
    (
        "order_items",
        "unit_price",
        "discount_pct",
        {"-0.01": DROPPED, "0": 0, "0.01": 100_000},
    ),
    (
        "order_items",
        "discount",
        "discount_pct",
        {None: 0, "0.25": Decimal("0.13"), "-0.25": Decimal("-0.13")},
    ),
    ("order_items", "product_id", "item_margin", {5: 60, 6: 180, None: 180}),
    (
        "products",
        "list_price",
        "price_tier",
        {
            "0": DROPPED,
            "199.99": "BUDGET",
            "200": "MID_RANGE",
            "500": "PREMIUM",
            "800": "LUXURY",
        },
    ),
    (
        "products",
        "cost_price",
        "margin_pct",
        {None: DROPPED, "-1": DROPPED, "0": 100, "150": -50},
    ),
    ("products", "stock_quantity", "is_low_stock", {99: True, 100: False, None: False}),
    (
        "payments",
        "payment_method",
        "payment_method_group",
        {
            " Debit_Card": "CARD",
            "google_pay": "DIGITAL",
            "gift_card": "GIFT_CARD",
            None: "OTHER",
        },
    ),
    ("payments", "order_id", "days_to_payment", {10: 0, 11: None, None: DROPPED}),
    (
        "shipments",
        "delivery_date",
        "shipping_speed",
        {
            None: "PENDING",
            "2024-06-01 00:00:00": "SAME_DAY",
            "2024-06-03 23:59:00": "SAME_DAY",
            "2024-06-04 00:01:00": "FAST",
            "2024-06-06 00:01:00": "STANDARD",
            "2024-06-09 23:59:00": "STANDARD",
            "2024-06-10 00:01:00": "SLOW",
        },
    ),
    (
        "shipments",
        "delivery_date",
        "is_delayed",
        {None: False, "2024-06-09 23:59:00": False, "2024-06-10 00:01:00": True},
    ),
]


@pytest.mark.parametrize("feed, given, derived, cases", RULE_CASES)
def test_transformation_rule(spark, feed, given, derived, cases):
    key_col = FEEDS[feed].key
    staging_df = shop.build_layers(
        spark, **{feed: shop.make_column_overrides(given, cases, key_col)}
    )[f"stg_{feed}"]
    actual_by_key = dict(staging_df.select(key_col, derived).collect())
    assert {
        value: actual_by_key.get(i, DROPPED) for i, value in enumerate(cases)
    } == cases


def test_duplicate_bronze_parent_keys_fan_out_child_rows(spark):
    layers = shop.build_layers(
        spark, products=[{}, {"cost_price": None}], orders=[{}, {"total_amount": "-1"}]
    )
    assert shop.column(layers["stg_order_items"], "item_margin", "item_margin") == [
        60,
        180,
    ]
    assert layers["stg_payments"].count() == 2
