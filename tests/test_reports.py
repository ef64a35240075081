"""Test each report on small inputs against hand-calculated expected values."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel.governance import coverage, inventory
from cupel.operators.frames import create_small_dataframe
from cupel.reports import customers, logs, monitoring, operations, products, revenue
from cupel.sources import schemas

MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
JUNE_1 = date(2024, 6, 1)
MONDAY = datetime(2024, 6, 24)
TUESDAY = datetime(2024, 6, 25)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory. `money` columns accept floats and are cast to decimal(12,2)."""

    def make_df(schema, *rows):
        raw_df = create_small_dataframe(
            spark, rows, schema.replace(" money", " double")
        )
        dtypes = create_small_dataframe(
            spark, [], schema.replace(" money", " decimal(12,2)")
        ).dtypes
        return raw_df.select(*(raw_df[name].cast(dtype) for name, dtype in dtypes))

    return make_df


def collect_rows(report_df):
    def decimal_to_float(value):
        return float(value) if isinstance(value, Decimal) else value

    return [tuple(map(decimal_to_float, row)) for row in report_df.collect()]


def assert_rows(report_df, *expected):
    assert Counter(collect_rows(report_df)) == Counter(expected)


@pytest.fixture
def sales(table):
    return table(
        "order_date date, customer_id long, order_status string, channel string, "
        "order_total money, net_revenue money, total_units long, total_discount money",
        (MAY_2, 1, "COMPLETED", "web", 10, 10, 1, 0.5),
        (MAY_2, 1, "RETURNED", "in-store", 5, -1, 2, 0),
        (JUNE_1, 2, "PENDING", "fax", 7, 0, 3, 1),
        (None, 2, "CANCELLED", None, 3, 0, 0, 0),
    )


@pytest.fixture
def buyers(table):
    return table(
        "segment string, loyalty_tier string, total_orders long, lifetime_spend money, "
        "avg_order_value double, cancellation_rate money",
        ("VIP", "BRONZE", 0, 0, 0.0, 0),
        ("VIP", "BRONZE", 1, 20.25, 20.25, 100),
        ("VIP", "SILVER", 4, 6000, 1500.0, 25),
        (None, "BRONZE", 1, 30.25, 30.25, 0),
    )


@pytest.fixture
def goods(table):
    return table(
        "product_id long, product_name string, category string, total_revenue money, "
        "unit_price money, stock_quantity long, is_low_stock boolean",
        (2, None, "TOYS", 50, 1, 99, True),
        (2, "Kite", "TOYS", 50, 1, -1, True),
        (1, "Yoyo", None, 50, 1.02, 100, False),
        (3, "Desk", "HOME", 70, 1, None, False),
    ).selectExpr(
        "*",
        *(f"'x' AS {name}" for name in ("brand", "price_tier", "sales_tier")),
        *(
            f"0 AS {name}"
            for name in ("total_units_sold", "orders_with_product", "margin_pct")
        ),
        "5 AS days_of_stock_remaining",
    )


def test_kpi_totals_include_all_order_statuses(sales, buyers, goods):
    assert_rows(
        revenue.kpi_totals(sales, buyers, goods.limit(3)), (4, 25, 4, 6.25, 3, 6)
    )


def test_daily_sales_uses_net_revenue_and_keeps_null_dates(sales):
    assert_rows(
        revenue.daily_sales(sales),
        (MAY_2, 2, 1, 15, 9, 7.5, 10, 0, 5, 1, 0, 1, 0, 3, 0.5),
        (JUNE_1, 1, 1, 7, 0, 7, 0, 0, 0, 0, 0, 0, 0, 3, 1),
        (None, 1, 1, 3, 0, 3, 0, 3, 0, 0, 0, 0, 0, 0, 0),
    )


def test_monthly_revenue_zero_fills_outcomes_but_not_statuses(sales):
    assert_rows(
        revenue.monthly_revenue_by_outcome(sales),
        *((MAY_1, "Completed", 10), (MAY_1, "Cancelled", 0), (MAY_1, "Returned", 5)),
        *((JUNE_1, "Completed", 0), (JUNE_1, "Cancelled", 0), (JUNE_1, "Returned", 0)),
    )
    orders_df = sales.withColumnsRenamed(
        {"order_status": "status", "order_total": "total_amount"}
    )
    assert_rows(
        revenue.monthly_revenue_by_status(orders_df),
        *((MAY_1, "COMPLETED", 10), (MAY_1, "RETURNED", 5)),
        *((JUNE_1, "PENDING", 7), (None, "CANCELLED", 3)),
    )


def test_channel_reports_always_include_known_channels(sales):
    assert_rows(
        revenue.orders_by_channel(sales, sales.union(sales.filter("channel = 'web'"))),
        *(("web", 1, 2), ("in-store", 1, 1), ("mobile", 0, 0), ("phone", 0, 0)),
        *(("fax", 1, 1), (None, 1, 1)),
    )
    expected_totals = ("Web", 1), ("Mobile", 0), ("Instore", 1), ("Phone", 0)
    assert_rows(revenue.channel_totals(sales), *expected_totals)


def test_daily_rollup_counts_customers_once_per_day(table):
    daily_df = table(
        "revenue_date date, gross_revenue money, total_orders long, unique_customers long",
        (None, 0.5, 1, 1),
        (MAY_1, 10, 3, 2),
    )
    assert_rows(revenue.revenue_kpis(daily_df), (10.5, 4, 3, 2.63))
    assert collect_rows(revenue.daily_gross_revenue(daily_df)) == [
        (MAY_1, 10),
        (None, 0.5),
    ]
    dated_df = daily_df.dropna()
    series = ("GROSS_REVENUE", 10), ("TOTAL_ORDERS", 3), ("UNIQUE_CUSTOMERS", 2)
    assert_rows(
        revenue.daily_trend_series(dated_df), *((MAY_1, *entry) for entry in series)
    )
    assert_rows(
        revenue.orders_vs_customers(dated_df),
        (MAY_1, "Orders", 3),
        (MAY_1, "Customers", 2),
    )


def test_customer_reports_include_customers_with_zero_orders(buyers):
    assert_rows(customers.customer_kpis(buyers), (4, 1512.63, 387.63))
    assert collect_rows(customers.segment_loyalty(buyers)) == [
        ("VIP", "SILVER", 1, 4, 6000, 1500, 25, 6000, 4),
        (None, "BRONZE", 1, 1, 30.25, 30.25, 0, 30.25, 1),
        ("VIP", "BRONZE", 2, 1, 20.25, 10.125, 50, 10.13, 0.5),
    ]
    assert ("VIP", "BRONZE", 2, 10.13, 0.5) in collect_rows(
        customers.segment_breakdown(buyers)
    )
    assert_rows(customers.segment_spend(buyers), ("VIP", 6020.25, 3), (None, 30.25, 1))
    assert_rows(customers.loyalty_distribution(buyers), ("BRONZE", 3), ("SILVER", 1))


def test_segment_detail_weights_loyalty_tiers_equally(buyers):
    expected_means = (10.125 + 1500) / 2, (50 + 25) / 2
    assert_rows(
        customers.segment_detail(buyers), ("VIP", 3, 5, 6020.25, *expected_means)
    )


def test_rfm_segments_have_mean_scores(table):
    scores_df = table(
        "rfm_segment string, recency_score int, frequency_score int, monetary_score int",
        *(("LOYAL", 4, 2, 3), ("LOYAL", 1, 4, 4), ("AT_RISK", 1, 2, 3)),
    )
    assert_rows(
        customers.rfm_segments(scores_df),
        ("LOYAL", 2, 2.5, 3, 3.5),
        ("AT_RISK", 1, 1, 2, 3),
    )


def test_products_are_ranked_with_ties_broken_by_id_and_nulls_last(goods):
    top_df = products.top_products(goods, limit=3)
    assert [row[:3] for row in collect_rows(top_df)] == [
        (1, 3, "Desk"),
        (2, 1, "Yoyo"),
        (3, 2, "Kite"),
    ]
    assert collect_rows(products.category_revenue(goods)) == [
        ("TOYS", 100),
        ("HOME", 70),
        (None, 50),
    ]
    assert collect_rows(products.low_stock_products(goods)) == [
        (2, "Kite", "TOYS", "x", -1, 0, 5, True),
        (2, None, "TOYS", "x", 99, 0, 5, False),
    ]
    assert_rows(products.product_kpis(goods), (4, 1.01, 2))


@pytest.fixture
def parcels(table):
    return table(
        "carrier string, shipment_status string, shipping_speed string, delivery_days int, "
        "days_order_to_ship int, is_delayed boolean, is_delivered boolean, delivery_date date",
        ("AIR", "DELIVERED", "FAST", 2, 1, False, True, MAY_1),
        ("AIR", "RETURNED", "SLOW", 9, -1, True, False, MAY_1),
        ("AIR", "RETURNED", "SLOW", 10, 4, True, False, MAY_1),
        ("SEA", "RETURNED", "SLOW", 8, 0, True, False, MAY_1),
        (None, None, "PENDING", None, None, False, False, None),
    )


def test_on_time_rate_can_be_negative_and_avoids_division_by_zero(parcels):
    assert_rows(
        operations.shipment_breakdown(parcels),
        ("AIR", "DELIVERED", "FAST", 1, 2, 1, 0, 1),
        ("AIR", "RETURNED", "SLOW", 2, 9.5, 1.5, 2, 0),
        ("SEA", "RETURNED", "SLOW", 1, 8, 0, 1, 0),
        (None, None, "PENDING", 1, None, None, 0, 0),
    )
    expected_scores = ("AIR", 3, 1, 2, (2 + 9.5) / 2, -100), ("SEA", 1, 0, 1, 8, -100)
    assert_rows(operations.carrier_scorecard(parcels), *expected_scores)
    assert_rows(operations.delivery_kpis(parcels), (4, 25, 7.3))


def test_shipment_counts_by_carrier_and_shipping_speed(parcels):
    assert_rows(
        operations.shipments_by(parcels, "carrier"), ("AIR", 3), ("SEA", 1), (None, 1)
    )
    assert_rows(
        operations.shipment_mix(parcels, parcels.filter("carrier = 'AIR'")),
        *(("carrier", "AIR", 3, 3), ("carrier", "SEA", 1, 0), ("carrier", None, 1, 0)),
        *(("shipping_speed", "FAST", 1, 1), ("shipping_speed", "SLOW", 3, 2)),
        ("shipping_speed", "PENDING", 1, 0),
    )


def test_payment_success_rate_is_averaged_over_orders_and_outcomes(table):
    summary_df = table(
        "payment_outcome string, payment_success_rate money, total_amount_completed money, "
        "total_amount_refunded money, total_amount_failed money",
        ("CLEAN", 100, 10, 0, 0),
        ("CLEAN", 100, 0.05, 0, 0),
        ("RECOVERED", 25, 8, 2, 16),
        ("NO_PAYMENT", 0, 0, 0, 0),
    )
    assert_rows(
        operations.payment_outcomes(summary_df),
        ("CLEAN", 2, 10.05, 0, 0, 100, 5.03),
        ("RECOVERED", 1, 8, 2, 16, 25, 8),
        ("NO_PAYMENT", 1, 0, 0, 0, 0, 0),
    )
    assert_rows(
        operations.payment_health(summary_df), (18.05, 2, 16, 56.3, (100 + 25 + 0) / 3)
    )
    assert_rows(operations.payment_success_rate(summary_df), (56.3,))


def test_anomaly_reports_count_all_runs_and_break_ties_by_string_id(table):
    discount = "HIGH_DISCOUNT"
    outlier = "AMOUNT_OUTLIER"
    anomalies_df = table(
        "table_name string, record_id string, anomaly_type string, details string, "
        "detected_at timestamp_ntz",
        ("LINES", "1", discount, "old", MONDAY),
        ("LINES", "9", discount, "new", TUESDAY),
        ("LINES", "10", discount, "new", TUESDAY),
        ("ORDERS", "9", outlier, "new", TUESDAY),
    )
    assert_rows(
        logs.anomaly_summary(anomalies_df),
        (discount, "LINES", 3, 4),
        (outlier, "ORDERS", 1, 4),
    )
    assert_rows(
        logs.anomaly_timeline(anomalies_df),
        (MONDAY.date(), discount, 1),
        (TUESDAY.date(), discount, 2),
        (TUESDAY.date(), outlier, 1),
    )
    latest_rows = collect_rows(logs.latest_anomalies(anomalies_df, limit=2))
    assert [row[:2] for row in latest_rows] == [("10", discount), ("9", outlier)]
    assert_rows(
        logs.latest_anomalies(anomalies_df, [outlier]), ("9", outlier, "new", TUESDAY)
    )


def test_profile_reports_show_latest_run_and_rank_null_pct_numerically(table):
    latest_rows = [
        ("T", "*", "ROW_COUNT", "200"),
        *(("T", "A", "NULL_COUNT", "19"), ("T", "A", "NULL_PCT", "9.5")),
        *(("T", "B", "NULL_COUNT", "0"), ("T", "B", "NULL_PCT", "0.0")),
        *(("T", "A", "DISTINCT_COUNT", "7"), ("T", "B", "DISTINCT_COUNT", "200")),
    ]
    older_row = ("old", "T", "B", "NULL_PCT", "10.0", MONDAY)
    log_df = table(
        schemas.PROFILE_LOG_SCHEMA,
        older_row,
        *(("new", *row, TUESDAY) for row in latest_rows),
    )
    run_date = TUESDAY.date()
    assert_rows(logs.latest_profile(log_df), *((*row, run_date) for row in latest_rows))
    expected_wide = ("T", "A", 200, 19, 9.5, 7, run_date), (
        "T",
        "B",
        200,
        0,
        0,
        200,
        run_date,
    )
    assert_rows(logs.latest_profile_wide(log_df), *expected_wide)
    assert_rows(
        logs.null_hotspots(log_df),
        ("latest", 1, "T", "A", 9.5, run_date),
        ("all_runs", 1, "T", "B", 10, MONDAY.date()),
        ("all_runs", 2, "T", "A", 9.5, run_date),
    )


def test_metric_trend_selects_one_metric_and_keeps_duplicates_and_nulls(table):
    measurements = [
        ("NULL_COUNT", 3),
        ("NULL_COUNT", 3),
        ("NULL_COUNT", None),
        ("null_count", 1),
    ]
    rows = (
        (MONDAY, "T", "GOLD", metric, "S", "D", "A", value)
        for metric, value in measurements
    )
    trend_df = monitoring.metric_trend(table(schemas.METRIC_RESULTS_SCHEMA, *rows))
    assert_rows(trend_df, *(("GOLD.T", "A", MONDAY, value) for value in (3, 3, None)))


@pytest.fixture
def catalog(table):
    return table(
        schemas.TABLE_CATALOG_SCHEMA,
        ("GOLD", "T", "BASE TABLE", None, 3 * 2**17, MONDAY),
        ("GOLD", "V", "VIEW", 1, 1, MONDAY),
        ("SANDBOX", "T", "BASE TABLE", 1, 1, MONDAY),
    )


@pytest.fixture
def assigned(table):
    return table(
        schemas.TAG_REFERENCES_SCHEMA,
        ("DATA_DOMAIN", "a", "RETAIL", "GOLD", "T", "TABLE", None),
        ("DATA_DOMAIN", "Z", "RETAIL", "GOLD", "T", "TABLE", None),
        ("QUALITY_TIER", "RAW", "RETAIL_DEV", "GOLD", "T", "TABLE", None),
        ("PIPELINE_LAYER", "GOLD", "RETAIL", "GOLD", "DROPPED", "TABLE", None),
        ("PII", "TRUE", "RETAIL", "GOLD", "T", "COLUMN", "EMAIL"),
        ("PII", "TRUE", "RETAIL", "GOLD", "T", "COLUMN", "EMAIL"),
        ("PII", "true", "RETAIL", "SILVER", "T", "COLUMN", "EMAIL"),
        ("PII", "TRUE", "RETAIL", "SANDBOX", "T", "COLUMN", "PHONE"),
    )


def test_inventories_include_only_base_tables_in_pipeline_layers(
    table, catalog, assigned
):
    table_refs = [("T", "GOLD"), ("V", "GOLD"), ("T", "SANDBOX"), ("t", "GOLD")]
    rows = (
        ("ROW_COUNT", name, "", None, "SUSPENDED", schema)
        for name, schema in table_refs
    )
    bindings_df = table(schemas.METRIC_BINDINGS_SCHEMA, *rows)
    assert_rows(inventory.table_inventory(catalog), ("GOLD", "T", 0, 0.38, MONDAY))
    metric_inventory_df = inventory.build_metric_inventory(bindings_df, catalog)
    assert_rows(metric_inventory_df, ("GOLD", "T", "ROW_COUNT", "", None, "SUSPENDED"))
    overview_df = coverage.governance_overview(
        assigned, catalog, bindings_df, table("id int", (1,))
    )
    assert_rows(overview_df, (2, 1, 3, 1, 0, 1))


def test_tag_coverage_uses_lexicographically_smallest_value(catalog, assigned):
    missing_tags = ("PIPELINE_LAYER", "DATA_CLASSIFICATION", "QUALITY_TIER")
    assert_rows(
        coverage.compute_tag_coverage(catalog, assigned),
        ("GOLD", "T", "DATA_DOMAIN", "Z", 1),
        *(("GOLD", "T", tag, "MISSING", 0) for tag in missing_tags),
    )
    assert_rows(
        coverage.compute_tag_distribution(assigned),
        *(("tag", None, "DATA_DOMAIN", 2), ("tag", None, "PIPELINE_LAYER", 1)),
        *(("tag", None, "PII", 4), ("layer", None, "GOLD", 1)),
        *(("domain", "GOLD", "a", 1), ("domain", "GOLD", "Z", 1)),
    )


def test_pii_tag_value_is_case_sensitive(assigned):
    expected = *[("GOLD", "T", "EMAIL", 2)] * 2, ("SANDBOX", "T", "PHONE", 1)
    assert_rows(coverage.build_pii_inventory(assigned), *expected)
    assert_rows(coverage.trace_pii_propagation(assigned), ("EMAIL", "-", "-", "Tagged"))
