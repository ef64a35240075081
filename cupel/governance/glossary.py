"""Built-in descriptions of the models and their columns."""

TABLE_DESCRIPTIONS = {
    "stg_customers": "A customer profile that has an id and an email, with clean text.",
    "stg_orders": "An order header that has both ids and a total of at least 0.",
    "stg_order_items": "An order line with a positive quantity, with its total and margin.",
    "stg_products": "A product that has a price and a cost, with its margin and price class.",
    "stg_payments": "One attempt to pay for an order, or one refund.",
    "stg_shipments": "A dispatched parcel and how long it took to arrive.",
    "dim_customers": "A customer with the history of their orders and payments.",
    "dim_products": "A product with its sales, returns and stock cover.",
    "dim_dates": "A calendar day from the first order date to the last.",
    "fact_sales": "An order with its buyer and the totals of its lines, payments and parcels.",
    "fact_daily_revenue": "A day on which orders were placed; undated orders share one row.",
    "fact_payment_summary": "An order and how paying for it went.",
    "fact_shipment_performance": "A parcel of a known order, with its buyer and lead times.",
}

# Column descriptions shared across all models.
COLUMN_DESCRIPTIONS = {
    "customer_id": "The shop's number for the customer.",
    "full_name": "First and last name; null if either is missing.",
    "email": "The contact address, in lower case.",
    "email_domain": "What follows the first @ of the email, up to any second one.",
    "segment": "The marketing class that the shop gave the customer.",
    "customer_tenure_days": "Days from sign-up to the business date of the build.",
    "is_active": "Whether the account is at most a year old. Orders play no part.",
    "lifetime_spend": "The total of the customer's orders, cancelled ones included.",
    "cancellation_rate": "Cancelled orders as a percentage of all the customer's orders.",
    "preferred_channel": "The channel with most of the customer's orders.",
    "loyalty_tier": "BRONZE to PLATINUM, by number of orders and lifetime spend.",
    "net_paid": "The customer's completed payments less refunds.",
    "order_id": "The shop's number for the order.",
    "order_date": "The day on which the order was placed.",
    "order_status": "How far the order has come, in upper case.",
    "channel": "Where the order was placed, in lower case.",
    "total_amount": "What the order header says is due.",
    "order_total": "What the order header says is due.",
    "days_since_order": "Days from the order date to the business date of the build.",
    "order_day_of_week": "The weekday of the order date, in three letters.",
    "is_high_value": "Whether the order's total is above 5,000.",
    "is_repeat_customer": "Whether the buyer has any other order, earlier or later.",
    "is_profitable": "Whether more was paid than refunded. Costs play no part.",
    "order_item_id": "The shop's number for the order line.",
    "quantity": "The units ordered on the line.",
    "discount": "The amount taken off the whole line.",
    "discount_pct": "The discount as a percentage of the line's undiscounted value.",
    "line_total": "Quantity times unit price, less the discount.",
    "item_margin": "The line total less the units' cost, which is 0 if unknown.",
    "product_id": "The shop's number for the product.",
    "category": "The product's top-level group, in upper case.",
    "unit_price": "The list price of one unit.",
    "margin_pct": "List price less cost, as a percentage of the list price.",
    "price_tier": "BUDGET to LUXURY, by list price.",
    "is_low_stock": "Whether fewer than 100 units are in stock.",
    "days_of_stock_remaining": "How long the stock lasts at the pace of past sales.",
    "sales_tier": "NO_SALES to TOP_SELLER, by line revenue.",
    "payment_id": "The shop's number for the attempt or refund.",
    "amount": "The money involved, positive for refunds too.",
    "payment_method_group": "The family of the method: card, digital, gift card or other.",
    "payment_success_rate": "Completed payments as a percentage of the order's attempts.",
    "payment_outcome": "Whether paying went cleanly, recovered, failed, was refunded or is open.",
    "shipment_id": "The shop's number for the parcel.",
    "carrier": "The company that carries the parcel, in upper case.",
    "delivery_days": "Calendar days from dispatch to delivery; null while under way.",
    "is_delayed": "Whether delivery took more than seven days.",
    "shipping_speed": "SAME_DAY to SLOW by delivery days, or PENDING while under way.",
    "slowest_shipping_speed": "The alphabetically last speed class among the order's parcels.",
    "date_key": "The day itself, by which facts are joined.",
    "month_num": "The month, from 1 to 12.",
    "year_num": "The calendar year.",
    "fiscal_quarter": "The quarter of the fiscal year, which begins in April.",
    "revenue_date": "The day on which the orders were placed.",
    "total_orders": "The number of different orders, of any status.",
    "gross_revenue": "The total of the day's orders, of any status.",
}

# Columns whose meaning depends on the model.
MODEL_COLUMN_DESCRIPTIONS = {
    ("stg_orders", "status"): "How far the order has come, in upper case.",
    (
        "stg_payments",
        "status",
    ): "Whether the payment is completed, failed, refunded or pending.",
    ("stg_shipments", "status"): "Where the carrier last reported the parcel to be.",
    (
        "stg_order_items",
        "unit_price",
    ): "The price charged for one unit, before the discount.",
    (
        "fact_sales",
        "net_revenue",
    ): "Cash: the order's completed payments less its refunds.",
    (
        "fact_daily_revenue",
        "net_revenue",
    ): "Gross revenue less cancelled and returned orders.",
}
