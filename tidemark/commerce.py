"""The shop's five entities: fields, keys, partition dates and quality rules."""

from __future__ import annotations

from tidemark.spec import EntitySpec, Rule

CUSTOMERS = EntitySpec(
    name="customers",
    raw_table="shop_customers",
    state_table="customer_state",
    key="customer_id",
    columns=(
        ("customer_id", "text"),
        ("email", "text"),
        ("full_name", "text"),
        ("city", "text"),
        ("state", "text"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
    # Customer rules (name, predicate true for a bad row).
    rules=(
        Rule("missing_customer_id", "customer_id IS NULL"),
        Rule("missing_email", "email IS NULL"),
        Rule("invalid_customer_timestamp", "created_at IS NULL OR updated_at IS NULL"),
    ),
    trim_source_file=True,
)

PRODUCTS = EntitySpec(
    name="products",
    raw_table="shop_products",
    state_table="product_state",
    key="product_id",
    columns=(
        ("product_id", "text"),
        ("sku", "text"),
        ("product_name", "text"),
        ("category", "text"),
        ("unit_price", "money"),
        ("is_active", "bool"),
        ("updated_at", "timestamp"),
    ),
    # Product rules.
    rules=(
        Rule("missing_product_id", "product_id IS NULL"),
        Rule("invalid_unit_price", "unit_price IS NULL OR unit_price <= 0"),
    ),
)

ORDERS = EntitySpec(
    name="orders",
    raw_table="shop_orders",
    state_table="order_state",
    key="order_id",
    columns=(
        ("order_id", "text"),
        ("customer_id", "text"),
        ("product_id", "text"),
        ("order_ts", "timestamp"),
        ("quantity", "int"),
        ("unit_price", "money"),
        ("discount_amount", "money"),
        ("order_status", "text"),
        ("updated_at", "timestamp"),
    ),
    # Order rules; a NULL discount makes the amount undecidable, so it fails.
    rules=(
        Rule("missing_order_id", "order_id IS NULL"),
        Rule("missing_customer_id", "customer_id IS NULL"),
        Rule("invalid_quantity", "quantity IS NULL OR quantity <= 0"),
        Rule("invalid_order_ts", "order_ts IS NULL OR updated_at IS NULL"),
        Rule(
            "invalid_order_amount",
            "unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL OR discount_amount < 0",
        ),
    ),
    date_column="order_date",
    date_source="order_ts",
)

TRANSACTIONS = EntitySpec(
    name="transactions",
    raw_table="shop_payments",
    state_table="payment_state",
    key="transaction_id",
    columns=(
        ("transaction_id", "text"),
        ("order_id", "text"),
        ("transaction_ts", "timestamp"),
        ("payment_method", "text"),
        ("payment_status", "text"),
        ("amount", "money"),
        ("currency", "text"),
        ("updated_at", "timestamp"),
    ),
    # Payment transaction rules; only the exact currency code BRL is valid.
    rules=(
        Rule("missing_transaction_id", "transaction_id IS NULL"),
        Rule("missing_order_id", "order_id IS NULL"),
        Rule("invalid_transaction_ts", "transaction_ts IS NULL OR updated_at IS NULL"),
        Rule("invalid_transaction_amount", "amount IS NULL OR amount <= 0"),
        Rule("invalid_currency", "currency IS NULL OR currency <> 'BRL'"),
    ),
    date_column="transaction_date",
    date_source="transaction_ts",
)

EVENTS = EntitySpec(
    name="events",
    raw_table="shop_events",
    state_table="event_state",
    key="event_id",
    columns=(
        ("event_id", "text"),
        ("customer_id", "text"),
        ("session_id", "text"),
        ("event_ts", "timestamp"),
        ("event_type", "text"),
        ("product_id", "text"),
        ("device_type", "text"),
        ("updated_at", "timestamp"),
    ),
    # Browsing event rules.
    rules=(
        Rule("missing_event_id", "event_id IS NULL"),
        Rule("missing_session_id", "session_id IS NULL"),
        Rule("invalid_event_ts", "event_ts IS NULL OR updated_at IS NULL"),
    ),
    date_column="event_date",
    date_source="event_ts",
)

ENTITIES: dict[str, EntitySpec] = {
    e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, TRANSACTIONS, EVENTS)
}


def entity(name: str) -> EntitySpec:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
