"""Business thresholds and categories. In each classification mapping, the first match applies."""

SEGMENTS = ("REGULAR", "VIP", "NEW", "PREMIUM")
ORDER_STATUSES = ("SHIPPED", "CANCELLED", "COMPLETED", "PENDING", "RETURNED")
PAYMENT_STATUSES = ("COMPLETED", "FAILED", "REFUNDED", "PENDING")
SHIPMENT_STATUSES = ("IN_TRANSIT", "DELIVERED", "RETURNED", "OUT_FOR_DELIVERY")

# Order statuses with dedicated revenue and count columns.
FINAL_STATUSES = ("COMPLETED", "CANCELLED", "RETURNED")

# Sales channel -> order count column.
CHANNEL_COLUMNS = {
    "web": "web_orders",
    "mobile": "mobile_orders",
    "in-store": "instore_orders",
    "phone": "phone_orders",
}

ACTIVE_TENURE_DAYS = 365
HIGH_VALUE_AMOUNT = 5000
LOW_STOCK_THRESHOLD = 100
CRITICAL_STOCK_THRESHOLD = 10
ON_TIME_DAYS = 7

# Tier -> exclusive upper bound on list price.
PRICE_TIERS = {"BUDGET": 200, "MID_RANGE": 500, "PREMIUM": 800}
TOP_PRICE_TIER = "LUXURY"

# Group -> payment methods.
METHOD_GROUPS = {
    "CARD": ("credit_card", "debit_card"),
    "DIGITAL": ("paypal", "google_pay"),
    "GIFT_CARD": ("gift_card",),
}
DEFAULT_METHOD_GROUP = "OTHER"

# Shipping speed -> maximum days from dispatch to delivery.
SHIPPING_SPEEDS = {"SAME_DAY": 1, "FAST": 3, "STANDARD": 7}
SLOWEST_SPEED = "SLOW"
UNDELIVERED_SPEED = "PENDING"

# Tier -> (minimum orders, minimum spend). A customer must meet both.
LOYALTY_TIERS = {"PLATINUM": (10, 50_000), "GOLD": (5, 20_000), "SILVER": (2, 5_000)}
DEFAULT_LOYALTY_TIER = "BRONZE"

# Tier -> exclusive lower bound on product revenue.
SALES_TIERS = {"TOP_SELLER": 50_000, "STRONG": 10_000, "ACTIVE": 0}
UNSOLD_TIER = "NO_SALES"

FISCAL_YEAR_FIRST_MONTH = 4

# Derived column -> accepted values.
ACCEPTED_VALUES = {
    "price_tier": (*PRICE_TIERS, TOP_PRICE_TIER),
    "payment_method_group": (*METHOD_GROUPS, DEFAULT_METHOD_GROUP),
    "shipping_speed": (*SHIPPING_SPEEDS, SLOWEST_SPEED, UNDELIVERED_SPEED),
    "loyalty_tier": (*LOYALTY_TIERS, DEFAULT_LOYALTY_TIER),
    "sales_tier": (*SALES_TIERS, UNSOLD_TIER),
    "payment_outcome": ("CLEAN", "RECOVERED", "ALL_FAILED", "REFUNDED", "NO_PAYMENT"),
}
