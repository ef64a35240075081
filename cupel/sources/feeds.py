"""Definitions of the shop's six feeds: their columns in file order and file path patterns."""

import re
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A feed and the bronze table of the same name. `pattern` must match the entire file path."""

    name: str
    pattern: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        """The feed's ID column, which comes first. Values may be duplicated or null."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The feed's schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def takes(self, file_path: str) -> bool:
        """Return whether a path, relative to the landing folder, matches this feed's pattern."""
        return re.fullmatch(self.pattern, file_path) is not None


CUSTOMERS = Feed(
    "customers",
    ".*customers.*[.]csv",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "segment": "string",
        "created_at": "timestamp_ntz",
    },
)
ORDERS = Feed(
    "orders",
    ".*orders[_v0-9]*[.]csv",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "sales_channel": "string",
        "total_amount": "decimal(12,2)",
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    ".*order_items.*[.]csv",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": "decimal(10,2)",
        "discount": "decimal(10,2)",
    },
)
PRODUCTS = Feed(
    "products",
    ".*products.*[.]csv",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
        "list_price": "decimal(10,2)",
        "cost_price": "decimal(10,2)",
        "stock_quantity": "bigint",
    },
)
PAYMENTS = Feed(
    "payments",
    ".*payments.*[.]csv",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "amount": "decimal(12,2)",
        "payment_date": "date",
        "status": "string",
    },
)
SHIPMENTS = Feed(
    "shipments",
    ".*shipments.*[.]csv",
    {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "carrier": "string",
        "tracking_number": "string",
        "ship_date": "timestamp_ntz",
        "delivery_date": "timestamp_ntz",
        "status": "string",
    },
)

FEEDS = {
    feed.name: feed
    for feed in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS, SHIPMENTS)
}
