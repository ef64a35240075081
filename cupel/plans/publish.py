"""Publish reports as small tables so that dashboards never query the models directly."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cupel.analytics import delivery_risk, fences, identity, rfm
from cupel.governance import coverage, dictionary, inventory, tags
from cupel.operators.frames import union_all
from cupel.plans.rebuild import rebuild_selection
from cupel.quality import column_tests
from cupel.quality.measures import Tables
from cupel.quality.suites import SILVER_TESTS
from cupel.reports import customers, logs, monitoring, operations, products, revenue
from cupel.run import Run
from cupel.scratch import checkpoint_to_parquet
from cupel.session import map_concurrently
from cupel.sources import schemas
from cupel.sources.warehouse import RFM_SCORES, SILVER_MODELS, Warehouse


class CatalogViews(NamedTuple):
    """Metadata views of the warehouse's tables, tags and monitored metrics."""

    table_catalog: DataFrame
    tag_references: DataFrame
    metric_bindings: DataFrame
    metric_results: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "CatalogViews":
        """Build the views from the warehouse's files, tag table and metric log."""
        return cls(
            checkpoint_to_parquet(
                inventory.build_table_catalog(warehouse.read_stored()), "catalog"
            ),
            warehouse.tags.read_or_empty(schemas.TAG_REFERENCES_SCHEMA),
            warehouse.metric_bindings.read_or_empty(schemas.METRIC_BINDINGS_SCHEMA),
            warehouse.metric_log.read(),
        )


def publish_business_reports(warehouse: Warehouse, run: Run) -> DataFrame:
    """Publish business reports from the latest complete silver and gold; return the manifest."""
    return publish_reports(
        warehouse, "business", build_business_reports(warehouse.read_consistent()), run
    )


def publish_governance_reports(
    warehouse: Warehouse, run: Run, views: CatalogViews | None = None
) -> DataFrame:
    """Publish reports on the logs and catalog views; return the manifest.

    `views` defaults to the warehouse's own catalog views.
    """
    reports = build_governance_reports(warehouse, views or CatalogViews.of(warehouse))
    return publish_reports(warehouse, "governance", reports, run)


def publish_analyses(warehouse: Warehouse, run: Run) -> DataFrame:
    """Publish expensive analytics from the latest complete silver and gold; return the manifest."""
    return publish_reports(
        warehouse,
        "analyses",
        build_analytics_reports(warehouse.read_consistent(), run.as_of),
        run,
    )


def publish_violations(warehouse: Warehouse, run: Run) -> DataFrame:
    """Publish column test violations for the current silver tables; return the manifest."""
    return publish_reports(
        warehouse,
        "violations",
        build_violation_reports(warehouse.read_all(SILVER_MODELS)),
        run,
    )


def publish_data_dictionary(
    warehouse: Warehouse,
    run: Run,
    descriptions: Iterable[dictionary.DescriptionOverride] = (),
    bronze: Tables | None = None,
) -> DataFrame:
    """Rebuild the models with their descriptions, skipping gates, then call `publish_dictionary`.

    `descriptions` override the built-in descriptions in this build and all later builds.
    """
    dictionary.save_description_overrides(warehouse, descriptions, run.label)
    rebuild_selection(warehouse, run, bronze=bronze)
    return publish_dictionary(warehouse, run)


def publish_dictionary(warehouse: Warehouse, run: Run) -> DataFrame:
    """Publish and return the data dictionary for the currently stored models."""
    table = warehouse.report("data_dictionary")
    table.replace(dictionary.data_dictionary(warehouse), run.label)
    return table.read(run.label)


def publish_reports(
    warehouse: Warehouse, report_group: str, reports: Mapping[str, DataFrame], run: Run
) -> DataFrame:
    """Write the reports, then write and return a manifest of their `version` and `row_count`.

    A dashboard that reads the versions listed in the manifest always gets a consistent snapshot.
    """

    def write_report(name):
        table = warehouse.report(name)
        table.replace(reports[name], run.label)
        return table.read(run.label).agg(
            lit(name).alias("report"),
            lit(run.label).alias("version"),
            count("*").alias("row_count"),
        )

    manifest = warehouse.report(f"{report_group}_manifest")
    manifest.replace(
        union_all(map_concurrently(warehouse.spark, reports, write_report).values()),
        run.label,
    )
    return manifest.read(run.label)


def build_business_reports(tables: Tables) -> dict[str, DataFrame]:
    """Build revenue, customer, product and operations reports from silver, gold and RFM scores."""
    sales = tables["fact_sales"]
    daily_revenue = tables["fact_daily_revenue"]
    dim_customers = tables["dim_customers"]
    dim_products = tables["dim_products"]
    shipments = tables["fact_shipment_performance"]
    payments = tables["fact_payment_summary"]
    return {
        "kpi_totals": revenue.kpi_totals(sales, dim_customers, dim_products),
        "revenue_kpis": revenue.revenue_kpis(daily_revenue),
        "daily_sales": revenue.daily_sales(sales),
        "daily_trend_series": revenue.daily_trend_series(daily_revenue),
        "monthly_revenue_by_outcome": revenue.monthly_revenue_by_outcome(sales),
        "monthly_revenue_by_status": revenue.monthly_revenue_by_status(
            tables["stg_orders"]
        ),
        "orders_by_channel": revenue.orders_by_channel(tables["stg_orders"], sales),
        "customer_kpis": customers.customer_kpis(dim_customers),
        "segment_loyalty": customers.segment_loyalty(dim_customers),
        "segment_detail": customers.segment_detail(dim_customers),
        "loyalty_distribution": customers.loyalty_distribution(dim_customers),
        "rfm_segments": customers.rfm_segments(tables[RFM_SCORES]),
        "product_kpis": products.product_kpis(dim_products),
        "top_products": products.top_products(dim_products),
        "category_revenue": products.category_revenue(dim_products),
        "low_stock_products": products.low_stock_products(dim_products),
        "delivery_kpis": operations.delivery_kpis(tables["stg_shipments"]),
        "shipment_breakdown": operations.shipment_breakdown(shipments),
        "carrier_scorecard": operations.carrier_scorecard(shipments),
        "shipment_mix": operations.shipment_mix(tables["stg_shipments"], shipments),
        "payment_outcomes": operations.payment_outcomes(payments),
        "payment_health": operations.payment_health(payments),
    }


def build_governance_reports(
    warehouse: Warehouse, views: CatalogViews
) -> dict[str, DataFrame]:
    """Build the quality, anomaly, profile, tag and inventory reports."""
    catalog, tag_references, metric_bindings, metric_results = views
    anomalies = warehouse.anomaly_log.read()
    profiles = warehouse.profile_log.read()
    current_anomalies = logs.current_anomalies(
        anomalies, warehouse.detection_log.read()
    )
    table_inventory = inventory.table_inventory(catalog)
    return {
        "governance_overview": coverage.governance_overview(
            tag_references, catalog, metric_bindings, current_anomalies
        ),
        "metric_inventory": inventory.build_metric_inventory(metric_bindings, catalog),
        "latest_metric_status": monitoring.latest_metric_status(metric_results),
        "metric_scorecard": monitoring.metric_scorecard(metric_results),
        "metric_trend": monitoring.metric_trends(metric_results),
        "anomaly_summary": logs.anomaly_summary(anomalies),
        "anomaly_timeline": logs.anomaly_timeline(anomalies),
        "newest_anomalies": logs.latest_anomalies(anomalies),
        "latest_profile_wide": logs.latest_profile_wide(profiles),
        "null_hotspots": logs.null_hotspots(profiles),
        "run_row_counts": logs.run_row_counts(warehouse.run_summary_log.read()),
        "table_inventory": table_inventory,
        "layer_reconciliation": logs.layer_reconciliation(
            table_inventory.withColumnRenamed("table_schema", "layer")
        ),
        "tag_listing": tags.list_tags(tag_references),
        "tag_coverage": coverage.compute_tag_coverage(catalog, tag_references),
        "tag_distribution": coverage.compute_tag_distribution(tag_references),
        "pii_inventory": coverage.build_pii_inventory(tag_references),
        "pii_propagation": coverage.trace_pii_propagation(tag_references),
    }


def build_analytics_reports(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Build the outlier, duplicate customer, RFM cluster and current-year delivery risk reports."""
    stg_orders = tables["stg_orders"]
    stg_customers = tables["stg_customers"]
    shipments = tables["fact_shipment_performance"]
    year_start = as_of.replace(month=1, day=1)
    return {
        "iterated_outlier_fences": fences.compute_iterative_fences(
            stg_orders, "total_amount"
        ),
        "duplicate_customer_groups": identity.duplicate_customer_groups(stg_customers),
        "rfm_clusters": rfm.rfm_clusters(tables["dim_customers"]),
        "late_delivery_risk": delivery_risk.late_delivery_risk(shipments, year_start),
    }


def build_violation_reports(silver: Tables) -> dict[str, DataFrame]:
    """Build reports of the values and rows that fail the silver column tests."""
    return {
        "unique_violations": column_tests.unique_violations(silver, SILVER_TESTS),
        "not_null_violations": column_tests.find_not_null_violations(
            silver, SILVER_TESTS
        ),
        "accepted_values_violations": column_tests.find_accepted_values_violations(
            silver, SILVER_TESTS
        ),
        "relationship_violations": column_tests.relationship_violations(
            silver, SILVER_TESTS
        ),
    }
