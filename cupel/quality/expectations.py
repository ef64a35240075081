"""Named expectations for bronze tables. Each passes when its violation count is 0."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.quality.measures import (
    Measure,
    Tables,
    duplicate_count,
    evaluate_measures,
    negative_count,
    null_count,
    orphan_count,
)
from cupel.sources.feeds import FEEDS

EXPECTATIONS = {
    **{
        f"NO_NULL_{feed.key.upper()}S": null_count(name, feed.key)
        for name, feed in FEEDS.items()
    },
    **{
        f"NO_DUPLICATE_{FEEDS[name].key.upper()}S": duplicate_count(
            name, FEEDS[name].key
        )
        for name in ("customers", "orders", "order_items", "products", "shipments")
    },
    "ALL_AMOUNTS_POSITIVE": negative_count("orders", "total_amount"),
    "ALL_PAYMENT_AMOUNTS_POSITIVE": negative_count("payments", "amount"),
    "ALL_ORDERS_HAVE_CUSTOMERS": orphan_count("orders", "customer_id", "customers"),
}


def check_expectations(
    tables: Tables, expectations: Mapping[str, Measure] = EXPECTATIONS
) -> DataFrame:
    """Return one row per expectation with its table, violation count and `passed` flag."""
    labeled_measures = [
        (name, measure.view.table.upper(), measure)
        for name, measure in expectations.items()
    ]
    results_df = evaluate_measures(
        tables, labeled_measures, "expectation string, table_name string"
    )
    return results_df.withColumn("passed", col("value") == 0)
