"""Synthetic shop data at any scale, for demos and load tests.

Every random value is a hash of the seed and the row ID, so the output is independent of partitioning
and deterministic across task retries. A fixed share of customers have no recent orders, which gives
the churn model a signal to learn.
"""

from datetime import datetime
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import (
    CANCELLED,
    COMPLETED,
    DEFAULT_AS_OF,
    INACTIVE_DAYS,
    OPEN,
    RETURNED,
    SEED,
)
from tillwise.functions.dates import moment
from tillwise.operators.sampling import random_order
from tillwise.operators.windows import SlicedWindow, row_number
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.schemas import RAW_SCHEMAS, get_raw_schema
from tillwise.storage import materialized

# Data distribution: shares in percent, and the maximum lines per order and units per line.
STATUS_PERCENT = {COMPLETED: 75, CANCELLED: 10, OPEN: 10, RETURNED: 5}
ACTIVE_PERCENT = 80
LAPSED_PERCENT = 30
MAX_LINES = 5
MAX_UNITS = 3

# Date ranges, as (min, max) days before the as-of time.
SIGNUP_PERIOD = (30, 730)
RECENT_PERIOD = (1, INACTIVE_DAYS)
LAPSED_PERIOD = (INACTIVE_DAYS + 1, 730)

STATES = ("BA", "CE", "MG", "PE", "PR", "RJ", "RS", "SC", "SP")
CITY_COUNT = 500

# Fictional product names and list prices by category.
DEMO_CATALOG = {
    "Bebidas": {"Cha de hibisco": "24.50", "Suco de uva": "18.00"},
    "Brinquedos": {"Quebra-cabeca": "64.00", "Pipa": "15.50"},
    "Cozinha": {
        "Panela de ferro": "239.00",
        "Jogo de facas": "175.00",
        "Liquidificador": "310.00",
    },
    "Ferramentas": {"Furadeira": "425.00", "Trena": "32.50"},
    "Jardim": {"Regador": "41.00", "Cortador de grama": "1280.00"},
    "Musica": {"Violao": "890.00", "Teclado": "2150.00"},
    "Papelaria": {"Caderno": "27.50", "Caneta tinteiro": "118.00"},
}


def generate_products(spark: SparkSession) -> DataFrame:
    """Generate ``raw_products`` from the demo catalog."""
    entries = [
        (name, category, price)
        for category, prices in DEMO_CATALOG.items()
        for name, price in prices.items()
    ]
    rows = [
        (product_id, name, category, Decimal(price))
        for product_id, (name, category, price) in enumerate(entries, 1)
    ]
    return create_small_dataframe(spark, rows, RAW_SCHEMAS["raw_products"])


def generate_customers(
    spark: SparkSession, count: int, as_of: datetime = DEFAULT_AS_OF, seed: int = SEED
) -> DataFrame:
    """Generate ``raw_customers`` with IDs 1 to ``count``."""
    return spark.range(1, count + 1).select(
        F.col("id").alias("customer_id"),
        F.format_string("Cliente %d", "id").alias("nome"),
        F.format_string("cliente%d@example.com", "id").alias("email"),
        F.format_string(
            "Cidade %d", _random_int(CITY_COUNT, seed, "city", "id") + 1
        ).alias("cidade"),
        F.get(
            F.lit(list(STATES)),
            (_random_int(CITY_COUNT, seed, "city", "id") % len(STATES)).cast("int"),
        ).alias("estado"),
        _random_timestamp(SIGNUP_PERIOD, as_of, seed, "id").alias("signup_date"),
        (_random_int(100, seed, "active", "id") < ACTIVE_PERCENT).alias("is_active"),
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    count: int,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Generate ``raw_orders`` and ``raw_order_items`` for order IDs 1 to ``count``.

    Customers and products with a positive price are sampled uniformly from the given raw tables. An order's
    total is the sum of its item subtotals.
    """
    (indexed_customers, customer_count), (indexed_products, product_count) = (
        run_concurrently(
            customers.sparkSession,
            lambda: _assign_random_index(
                customers.select("customer_id").dropna(), "customer_id", "buyer", seed
            ),
            lambda: _assign_random_index(
                products.where("preco > 0").select("product_id", "preco"),
                "product_id",
                "good",
                seed,
            ),
        )
    )
    if not customer_count or not product_count:
        raise ValueError(
            "Orders need at least one customer and one product with a price"
        )

    line_count = (
        _random_int(min(MAX_LINES, product_count), seed, "lines", "order_id") + 1
    )
    lines = (
        customers.sparkSession.range(1, count + 1)
        .toDF("order_id")
        .select(
            "order_id",
            F.posexplode(_sample_distinct_ints(line_count, product_count, seed)).alias(
                "line", "good"
            ),
        )
        .withColumn("item_id", (F.col("order_id") - 1) * MAX_LINES + F.col("line") + 1)
        .withColumn("quantidade", _random_int(MAX_UNITS, seed, "units", "item_id") + 1)
    )
    items = lines.join(indexed_products, "good").withColumns(
        {"preco_unit": F.col("preco"), "subtotal": F.col("preco") * F.col("quantidade")}
    )

    headers = (
        items.groupBy("order_id")
        .agg(F.sum("subtotal").alias("total"))
        .withColumns(
            {
                "buyer": _random_int(customer_count, seed, "buyer", "order_id"),
                "status": _random_status(seed),
            }
        )
    )
    lapsed_ts, recent_ts = (
        _random_timestamp(period, as_of, seed, "order_id")
        for period in (LAPSED_PERIOD, RECENT_PERIOD)
    )
    created_at = F.when(
        F.col("buyer") < customer_count * LAPSED_PERCENT // 100, lapsed_ts
    ).otherwise(recent_ts)
    orders = headers.withColumn("created_at", created_at).join(
        indexed_customers, "buyer"
    )
    return orders.to(get_raw_schema("raw_orders")), items.to(
        get_raw_schema("raw_order_items")
    )


def _random_int(
    limit: Column | int, seed: int, salt: str, *ids: Column | str
) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, limit)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *ids), F.lit(limit))


def _random_timestamp(
    period: tuple[int, int], as_of: datetime, seed: int, id_column: str
) -> Column:
    min_seconds, max_seconds = (days * 86_400 for days in period)
    seconds = (
        _random_int(max_seconds - min_seconds, seed, f"time of {id_column}", id_column)
        + min_seconds
    )
    return moment(as_of) - F.make_dt_interval(secs=seconds)


def _random_status(seed: int) -> Column:
    percentile = _random_int(100, seed, "status", "order_id")
    status_index = sum(
        (percentile >= threshold).cast("int")
        for threshold in accumulate(STATUS_PERCENT.values())
    )
    return F.get(F.lit(list(STATUS_PERCENT)), status_index)


def _sample_distinct_ints(count: Column, limit: int, seed: int) -> Column:
    """Sample ``count`` distinct integers in ``[0, limit)`` for each order, using Floyd's algorithm."""

    def add_sample(acc: Column, max_value: Column) -> Column:
        candidate = _random_int(max_value + 1, seed, "product", "order_id", max_value)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), max_value).otherwise(candidate),
        )

    return F.aggregate(
        F.sequence(limit - count, F.lit(limit - 1)),
        F.array().cast("array<bigint>"),
        add_sample,
    )


def _assign_random_index(
    df: DataFrame, id_column: str, index_column: str, seed: int
) -> tuple[DataFrame, int]:
    """Add a zero-based index in random order, and return the DataFrame with its row count."""
    ranked = (
        SlicedWindow.over(df, random_order(id_column, seed, index_column))
        .with_columns(**{index_column: row_number()})
        .rows
    )
    indexed = materialized(ranked.withColumn(index_column, F.col(index_column) - 1))
    return indexed, indexed.count()
