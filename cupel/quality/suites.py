"""Column test suites for the silver and gold models."""

from collections.abc import Mapping, Sequence

from cupel.models import vocabulary
from cupel.models.layers import MODEL_KEYS
from cupel.quality.column_tests import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    Relationship,
    Unique,
)


def build_model_tests(
    model: str,
    required: Sequence[str],
    unique: Sequence[str] = (),
    allowed: Mapping[str, Sequence[str]] | None = None,
    parents: Sequence[str] = (),
) -> list[ColumnTest]:
    """Build the column tests for a model.

    The primary key always gets not-null and unique tests. Required columns that hold derived
    categories also get an accepted-values test. Each foreign key must have the same name as its
    parent's primary key.
    """
    primary_key = MODEL_KEYS[model]
    derived_categories = {
        name: vocabulary.ACCEPTED_VALUES[name]
        for name in required
        if name in vocabulary.ACCEPTED_VALUES
    }
    accepted_values = {**derived_categories, **(allowed or {})}
    return [
        *(NotNull(model, column) for column in (primary_key, *required)),
        *(Unique(model, column) for column in (primary_key, *unique)),
        *(
            AcceptedValues(model, column, values)
            for column, values in accepted_values.items()
        ),
        *(Relationship(model, MODEL_KEYS[parent], parent) for parent in parents),
    ]


SILVER_TESTS = (
    *build_model_tests(
        "stg_customers",
        required=[
            "email",
            "full_name",
            "email_domain",
            "customer_tenure_days",
            "segment",
        ],
        unique=["email"],
        allowed={"segment": vocabulary.SEGMENTS},
    ),
    *build_model_tests(
        "stg_orders",
        required=[
            "customer_id",
            "status",
            "total_amount",
            "days_since_order",
            "order_day_of_week",
        ],
        allowed={"status": vocabulary.ORDER_STATUSES},
        parents=["stg_customers"],
    ),
    *build_model_tests(
        "stg_order_items",
        required=["order_id", "product_id", "quantity", "discount_pct", "line_total"],
        parents=["stg_orders", "stg_products"],
    ),
    *build_model_tests(
        "stg_products", required=["category", "unit_price", "margin_pct", "price_tier"]
    ),
    *build_model_tests(
        "stg_payments",
        required=["order_id", "status", "payment_method_group"],
        allowed={"status": vocabulary.PAYMENT_STATUSES},
        parents=["stg_orders"],
    ),
    *build_model_tests(
        "stg_shipments",
        required=["order_id", "status", "shipping_speed"],
        allowed={"status": vocabulary.SHIPMENT_STATUSES},
        parents=["stg_orders"],
    ),
)

GOLD_TESTS = (
    *build_model_tests(
        "dim_customers",
        required=["email", "full_name", "segment", "loyalty_tier", "cancellation_rate"],
        unique=["email"],
    ),
    *build_model_tests(
        "dim_products", required=["category", "price_tier", "sales_tier"]
    ),
    *build_model_tests("dim_dates", required=["month_num", "year_num"]),
    *build_model_tests(
        "fact_sales",
        required=["customer_id", "order_status", "order_total", "net_revenue"],
        parents=["dim_customers"],
    ),
    *build_model_tests(
        "fact_daily_revenue", required=["total_orders", "gross_revenue", "net_revenue"]
    ),
    *build_model_tests(
        "fact_payment_summary",
        required=["customer_id", "payment_success_rate", "payment_outcome"],
        parents=["dim_customers"],
    ),
    *build_model_tests(
        "fact_shipment_performance",
        required=["order_id", "customer_id", "carrier", "shipping_speed"],
        parents=["dim_customers"],
    ),
)
