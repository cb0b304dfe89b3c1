"""Generate synthetic shop source files of any size, with a known number of data quality defects.

Every value is derived from a hash of the seed and the row number. The output is therefore independent of
partitioning and retries, and related tables are consistent without a join: each order line recomputes its
product's price.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_add,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.concurrency import map_concurrently
from cupel.config import Source, load_configs
from cupel.errors import ConfigError
from cupel.functions import constant
from cupel.functions.calendar import SECONDS_PER_DAY
from cupel.shop.model import DATASETS, SHOP_CONFIG, SOURCE_COLUMNS
from cupel.shop.tables import text_schema
from cupel.sources.files import WRITERS, check_paths_absent, read_source
from cupel.storage.location import Location, unique_name

# The shop's categories, order statuses and payment methods.
CATEGORIES = ("Electronics", "Home", "Books", "Clothing", "Sports")
STATUSES = ("completed", "processing", "shipped", "cancelled")
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "gift_card")

# Sample values for synthetic names, locations and products.
FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chloé",
    "Dev",
    "Elif",
    "Femi",
    "Greta",
    "Hiro",
    "Inés",
    "Jonas",
    "Kavya",
    "Luca",
)
LAST_NAMES = (
    "Abbott",
    "Brandt",
    "Costa",
    "Dubois",
    "Eze",
    "Fujita",
    "García",
    "Holm",
    "Iyer",
    "O'Neill",
)
CITIES = (
    "Ashford",
    "Brookvale",
    "Cedar Falls",
    "Dunmore",
    "Eastport",
    "Fairview",
    "Glenrock",
    "Harlow",
)
STATES = ("CA", "CO", "FL", "IL", "MA", "NY", "OH", "OR", "TX", "WA")
COLOURS = ("Amber", "Cobalt", "Crimson", "Ivory", "Jade", "Slate", "Teal")
PRODUCT_TYPES = ("Atlas", "Backpack", "Jacket", "Kettle", "Lamp", "Racket", "Speaker")

MAX_ORDER_LINES = 4
MAX_UNITS_PER_LINE = 5
PRICES_IN_CENTS = range(500, 50_001)

DEFECTS = (
    "duplicate_customer_rows",
    "duplicate_order_rows",
    "missing_emails",
    "malformed_emails",
    "null_states",
)


@dataclass(frozen=True)
class DemoSpec:
    """The number of distinct customers, products and orders to generate, and the random seed."""

    customers: int = 100
    products: int = 50
    orders: int = 300
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.customers, self.products, self.orders) < 1:
            raise ConfigError(
                "Demo data needs at least one customer, one product and one order"
            )

    def draw(
        self, salt: str, choices: range, key_columns: Sequence[Column | str] = ("id",)
    ) -> Column:
        """Select an integer from ``choices`` deterministically by hashing the seed, ``salt`` and ``key_columns``."""
        return (
            pmod(xxhash64(lit(f"{self.seed} {salt}"), *key_columns), len(choices))
            + choices.start
        )

    def pick(self, salt: str, values: Sequence[str]) -> Column:
        """Select one of ``values`` deterministically for each row."""
        return get(
            constant(list(values), "array<string>"),
            self.draw(salt, range(len(values))).cast("int"),
        )

    def moment(self, salt: str, start_year: int, days: int) -> Column:
        """Return a Unix timestamp, in seconds, within ``days`` after the beginning of ``start_year``."""
        start = int(datetime(start_year, 1, 1, tzinfo=UTC).timestamp())
        return self.draw(salt, range(start, start + days * SECONDS_PER_DAY))


def defect_count(row_count: int, percent: int) -> int:
    """Return ``percent`` of ``row_count``, rounded half to even, with a minimum of one unless there are no rows."""
    return min(row_count, max(1, round(Fraction(row_count * percent, 100))))


def demo_tables(spark: SparkSession, spec: DemoSpec) -> dict[str, DataFrame]:
    """Generate the five datasets with string columns.

    All foreign keys resolve, and line totals sum to the order total and payment amount.
    """
    customers_df = _generate_customers(spark.range(1, spec.customers + 1), spec)
    orders_df = _generate_orders(spark.range(1, spec.orders + 1), spec)
    tables = {
        "customers": _with_duplicates(customers_df, defect_count(spec.customers, 1)),
        "products": _generate_products(spark.range(1, spec.products + 1), spec),
        "orders": _with_duplicates(orders_df, defect_count(spec.orders, 1)),
        "order_items": _generate_order_items(orders_df, spec),
        "payments": _generate_payments(orders_df, spec),
    }
    return {name: df.select(*SOURCE_COLUMNS[name]) for name, df in tables.items()}


def write_demo_sources(
    spark: SparkSession, spec: DemoSpec, output_dir: str, replace_earlier: bool = False
) -> DataFrame:
    """Write the source files that a demo run expects in ``output_dir``, and summarise what was written.

    Existing sources raise an error or, with ``replace_earlier``, are moved to the ``_replaced`` subfolder.
    They are never deleted because they may contain real user data. Other files in the folder are untouched.
    """
    tables = demo_tables(spark, spec)
    sources = {
        name: config.source
        for name, config in load_configs(SHOP_CONFIG, output_dir).items()
    }
    if replace_earlier:
        backup_dir = Location(spark, output_dir) / "_replaced" / unique_name()
        for existing in filter(
            Location.exists,
            (Location(spark, source.path) for source in sources.values()),
        ):
            existing.move_to(backup_dir / existing.name)
    check_paths_absent(spark, (source.path for source in sources.values()))
    map_concurrently(
        spark,
        lambda name: WRITERS[sources[name].format](tables[name], sources[name].path),
        DATASETS,
    )
    return _summarise(spark, sources)


def _summarise(spark: SparkSession, sources: dict[str, Source]) -> DataFrame:
    """Return a single row with the row count of each written dataset and the count of each defect type."""
    tables = {
        name: read_source(spark, replace(source, schema=text_schema(name)))
        for name, source in sources.items()
    }
    customers_df, orders_df = (
        tables[name].groupBy(*SOURCE_COLUMNS[name]).count()
        for name in ("customers", "orders")
    )
    counts_df = customers_df.selectExpr(
        "count AS customers",
        "count - 1 AS duplicate_customer_rows",
        "int(email IS NULL) AS missing_emails",
        "int(NOT contains(email, '@')) AS malformed_emails",
        "int(state IS NULL) AS null_states",
    )
    for dataset_counts_df in (
        orders_df.selectExpr("count AS orders", "count - 1 AS duplicate_order_rows"),
        *(
            tables[name].select(lit(1).alias(name))
            for name in ("products", "order_items", "payments")
        ),
    ):
        counts_df = counts_df.unionByName(dataset_counts_df, allowMissingColumns=True)
    return counts_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in (*DATASETS, *DEFECTS))
    )


def _with_duplicates(df: DataFrame, count: int) -> DataFrame:
    """Duplicate the first ``count`` rows."""
    return df.union(df.filter(col("id") <= count))


def _generate_customers(ids_df: DataFrame, spec: DemoSpec) -> DataFrame:
    """Generate customers. The first rows have null emails, the next malformed emails, and the last null states."""
    row_id = col("id")
    last_missing_id = defect_count(spec.customers, 2)
    last_malformed_id = last_missing_id + defect_count(
        spec.customers - last_missing_id, 1
    )
    last_id_with_state = spec.customers - defect_count(spec.customers, 1)
    domain = when(row_id > last_malformed_id, "@example.com").when(
        row_id > last_missing_id, ".example.com"
    )
    return ids_df.withColumns(
        {
            "customer_id": _id("C", row_id, spec.customers),
            "first_name": spec.pick("first name", FIRST_NAMES),
            "last_name": spec.pick("last name", LAST_NAMES),
            "email": concat(lit("customer"), row_id, domain),
            "city": spec.pick("city", CITIES),
            "state": when(row_id <= last_id_with_state, spec.pick("state", STATES)),
            "country": lit("US"),
            "signup_date": _format_iso_timestamp(spec.moment("signup", 2022, 730)),
            "updated_at": _format_iso_timestamp(
                spec.moment("customer change", 2024, 730)
            ),
        }
    )


def _generate_products(ids_df: DataFrame, spec: DemoSpec) -> DataFrame:
    row_id = col("id")
    return ids_df.withColumns(
        {
            "product_id": _id("P", row_id, spec.products),
            "product_name": concat_ws(
                " ",
                spec.pick("colour", COLOURS),
                spec.pick("good", PRODUCT_TYPES),
                row_id,
            ),
            "category": spec.pick("category", CATEGORIES),
            "price": _format_cents(_price_in_cents(row_id, spec)),
            "created_at": _format_iso_timestamp(spec.moment("listing", 2023, 365)),
            "updated_at": _format_iso_timestamp(
                spec.moment("product change", 2024, 730)
            ),
        }
    )


def _generate_orders(ids_df: DataFrame, spec: DemoSpec) -> DataFrame:
    """Generate orders, including the ``id`` and ``line_nos`` columns used to derive order items and payments."""

    def add_line_total(acc: Column, line_no: Column) -> Column:
        return acc + _units(line_no, spec) * _price_in_cents(
            _product_no(line_no, spec), spec
        )

    placed_at = spec.moment("order", 2024, 723)
    line_count = spec.draw("lines", range(1, MAX_ORDER_LINES + 1))
    return ids_df.withColumn("line_nos", sequence(lit(1), line_count)).withColumns(
        {
            "order_id": _id("O", col("id"), spec.orders),
            "customer_id": _id(
                "C", spec.draw("buyer", range(1, spec.customers + 1)), spec.customers
            ),
            "order_timestamp": _format_iso_timestamp(placed_at),
            "status": spec.pick("status", STATUSES),
            "order_total": _format_cents(
                aggregate("line_nos", lit(0).cast("bigint"), add_line_total)
            ),
            "updated_at": _format_iso_timestamp(
                placed_at + spec.draw("order change", range(7 * SECONDS_PER_DAY))
            ),
        }
    )


def _generate_order_items(orders_df: DataFrame, spec: DemoSpec) -> DataFrame:
    product_no = _product_no(col("line_no"), spec)
    quantity = _units(col("line_no"), spec)
    price_cents = _price_in_cents(product_no, spec)
    return orders_df.withColumn("line_no", explode("line_nos")).withColumns(
        {
            "order_item_id": concat_ws("-", "order_id", "line_no"),
            "product_id": _id("P", product_no, spec.products),
            "quantity": quantity.cast("string"),
            "unit_price": _format_cents(price_cents),
            "line_total": _format_cents(quantity * price_cents),
        }
    )


def _generate_payments(orders_df: DataFrame, spec: DemoSpec) -> DataFrame:
    return orders_df.withColumnsRenamed(
        {"order_total": "amount", "order_timestamp": "payment_timestamp"}
    ).withColumns(
        {
            "payment_id": _id("PAY", col("id"), spec.orders),
            "payment_method": spec.pick("method", PAYMENT_METHODS),
            "payment_status": when(col("status") == "cancelled", "refunded").otherwise(
                "paid"
            ),
        }
    )


def _product_no(line_no: Column, spec: DemoSpec) -> Column:
    return spec.draw("product", range(1, spec.products + 1), ["id", line_no])


def _units(line_no: Column, spec: DemoSpec) -> Column:
    return spec.draw("units", range(1, MAX_UNITS_PER_LINE + 1), ["id", line_no])


def _price_in_cents(product_no: Column, spec: DemoSpec) -> Column:
    return spec.draw("price", PRICES_IN_CENTS, [product_no])


def _id(prefix: str, row_id: Column, row_count: int) -> Column:
    return concat(lit(prefix), lpad(row_id, max(7, len(str(row_count))), "0"))


def _format_cents(cents: Column) -> Column:
    return (cents.cast("int") * lit(Decimal("0.01"))).cast("string")


def _format_iso_timestamp(epoch_seconds: Column) -> Column:
    timestamp = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return F.replace(timestamp.cast("string"), lit(" "), lit("T"))
