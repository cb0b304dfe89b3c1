"""Source dataset and star schema definitions for the web shop."""

from __future__ import annotations

from pathlib import Path

from cupel.functions import desc
from cupel.operators.history import HistorySpec
from cupel.operators.merge import UpsertByPriority
from cupel.operators.star import DateDimension, Dimension, Fact

SHOP_CONFIG = Path(__file__).with_name("datasets.yaml")

# The columns of each source file, in order. The first is the primary key.
SOURCE_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "state",
        "country",
        "signup_date",
        "updated_at",
    ),
    "products": (
        "product_id",
        "product_name",
        "category",
        "price",
        "created_at",
        "updated_at",
    ),
    "orders": (
        "order_id",
        "customer_id",
        "order_timestamp",
        "status",
        "order_total",
        "updated_at",
    ),
    "order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
    ),
    "payments": (
        "payment_id",
        "order_id",
        "payment_method",
        "payment_status",
        "amount",
        "payment_timestamp",
    ),
}
DATASETS = tuple(SOURCE_COLUMNS)
PRIMARY_KEYS = {dataset: columns[0] for dataset, columns in SOURCE_COLUMNS.items()}

# Maps each dataset's foreign key columns to the datasets they reference.
FOREIGN_KEYS = {
    "orders": {"customer_id": "customers"},
    "order_items": {"order_id": "orders", "product_id": "products"},
    "payments": {"order_id": "orders"},
}

# The monetary amount column used to reconcile each dataset.
AMOUNT_COLUMNS = {
    "products": "price",
    "orders": "order_total",
    "order_items": "line_total",
    "payments": "amount",
}

DIM_CUSTOMER = Dimension(
    name="dim_customer",
    source="customers",
    business_key=["customer_id"],
    attributes=["first_name", "last_name", "email", "city", "state", "country"],
    key="customer_key",
)
DIM_PRODUCT = Dimension(
    name="dim_product",
    source="products",
    business_key=["product_id"],
    attributes=["product_name", "category", "price"],
    key="product_key",
)
DIM_DATE = DateDimension(
    name="dim_date", source="orders", time_column="order_timestamp"
)
FACT_ORDERS = Fact(
    name="fact_orders",
    source="orders",
    grain=["order_id"],
    dimensions=[DIM_CUSTOMER],
    columns=[
        "order_id",
        "customer_key",
        "date_key",
        "order_timestamp",
        "status",
        "order_total",
    ],
    time_column="order_timestamp",
)
FACT_ORDER_ITEMS = Fact(
    name="fact_order_items",
    source="order_items",
    grain=["order_item_id"],
    dimensions=[DIM_PRODUCT],
    columns=[
        "order_item_id",
        "order_id",
        "product_key",
        "quantity",
        "unit_price",
        "line_total",
    ],
)
SHOP_STAR = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_ORDERS, FACT_ORDER_ITEMS)

# Changes are ordered by batch, then by row position within the batch.
ARRIVAL_ORDER_COLUMNS = ("batch_no", "row_id")
LATEST_ORDER_MERGE = UpsertByPriority(
    ["order_id"], desc("updated_at", *ARRIVAL_ORDER_COLUMNS)
)

CUSTOMER_TRACKING = HistorySpec(
    ["customer_id"], DIM_CUSTOMER.attributes, "updated_at", ARRIVAL_ORDER_COLUMNS
)
PRODUCT_TRACKING = HistorySpec(
    ["product_id"], DIM_PRODUCT.attributes, "updated_at", ARRIVAL_ORDER_COLUMNS
)
STATUS_TRACKING = HistorySpec(
    ["order_id"], ["status"], "updated_at", ARRIVAL_ORDER_COLUMNS
)
