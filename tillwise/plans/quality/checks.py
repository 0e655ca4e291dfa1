"""Key, value and foreign-key checks over every raw row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import sum_money, total
from tillwise.operators.unions import union_with_labels
from tillwise.sources.raw import read_core_tables, read_raw
from tillwise.sources.schemas import CORE_TABLES


class EmptyCatalogError(ValueError):
    """Raised when the product catalog is empty, which indicates a broken extract."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to ``parent``; ``amount`` names the child table's monetary column."""

    child: str
    parent: str
    amount: str

    @property
    def column(self) -> str:
        """The join key between the child and parent tables."""
        return CORE_TABLES[self.parent]


FOREIGN_KEYS = {
    "order_customer": ForeignKey("raw_orders", "raw_customers", "total"),
    "item_order": ForeignKey("raw_order_items", "raw_orders", "subtotal"),
    "item_product": ForeignKey("raw_order_items", "raw_products", "subtotal"),
}


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Count the rows whose ``key`` is null or duplicated."""
    return _summarize_check(
        df.groupBy(key).count(),
        F.col(key).isNull() | (F.col("count") > 1),
        F.col("count"),
    )


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Count the rows whose ``column`` is null, zero or negative."""
    return _summarize_check(df, _is_not_positive(column), F.lit(1))


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count the child rows whose ``key`` is null or missing from ``parent_df``."""
    return _summarize_check(
        _aggregate_keys_with_parent_flag(child_df, parent_df, key),
        F.col(key).isNull() | ~F.col("has_parent"),
        F.col("rows"),
    )


def raw_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key, value and foreign-key checks and return one result row per check.

    Failed checks are reported without failing the job. A schema mismatch or an empty catalog raises an
    error, because check results for such an extract would be meaningless.
    """
    customers_df, products_df, orders_df, items_df = read_core_tables(
        spark, data_dir
    ).values()
    if products_df.isEmpty():
        raise EmptyCatalogError(f"raw_products in {data_dir} has no rows")
    check_results = {
        "customer_id_unique": check_unique(customers_df, "customer_id"),
        "product_price_positive": check_positive(products_df, "preco"),
        "order_total_positive": check_positive(orders_df, "total"),
        "order_has_customer": check_foreign_key(orders_df, customers_df, "customer_id"),
        "item_has_order": check_foreign_key(items_df, orders_df, "order_id"),
    }
    return union_with_labels("check_name", check_results)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer, order and item ids, and flag those with conflicting rows."""

    def find_duplicate_keys(table: str) -> DataFrame:
        df = read_raw(spark, data_dir, table)
        key = F.col(CORE_TABLES[table])
        return (
            df.where(key.isNotNull())
            .groupBy(*df.columns)
            .count()
            .groupBy(key.alias("key_value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .withColumn("is_conflict", F.col("distinct_rows") > 1)
        )

    tables = ("raw_customers", "raw_orders", "raw_order_items")
    return union_with_labels(
        "table_name", {table: find_duplicate_keys(table) for table in tables}
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned customer, order and product references, with the row count and total amount for each."""

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        child_df = read_raw(spark, data_dir, foreign_key.child)
        parent_df = read_raw(spark, data_dir, foreign_key.parent)
        return (
            _aggregate_keys_with_parent_flag(
                child_df, parent_df, foreign_key.column, foreign_key.amount
            )
            .where(F.col(foreign_key.column).isNotNull() & ~F.col("has_parent"))
            .select(foreign_key.column, "rows", foreign_key.amount)
            .toDF("missing_id", "row_count", "amount")
        )

    return union_with_labels(
        "relation",
        {name: find_orphans(foreign_key) for name, foreign_key in FOREIGN_KEYS.items()},
    )


def dq_nonpositive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products and orders that fail the value checks because of a null, zero or negative price or total."""

    def find_invalid_amounts(table: str, column: str) -> DataFrame:
        amount = F.col("amount")
        problem = (
            F.when(amount.isNull(), "missing")
            .when(amount == 0, "zero")
            .otherwise("negative")
        )
        df = (
            read_raw(spark, data_dir, table)
            .select(CORE_TABLES[table], column)
            .toDF("key_value", "amount")
        )
        return df.where(_is_not_positive("amount")).withColumn("problem", problem)

    amount_columns = {"raw_products": "preco", "raw_orders": "total"}
    return union_with_labels(
        "table_name",
        {
            table: find_invalid_amounts(table, column)
            for table, column in amount_columns.items()
        },
    )


def _is_not_positive(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) <= 0)


def _aggregate_keys_with_parent_flag(
    child_df: DataFrame, parent_df: DataFrame, key: str, *amount_columns: str
) -> DataFrame:
    """Return the child row count (``rows``), amount totals and ``has_parent`` flag for each key in either table.

    Uses a union and one aggregation instead of a join, so duplicate keys on either side are partially
    aggregated before the shuffle.
    """
    parent_keys_df = parent_df.select(key, F.lit(True).alias("is_parent"))
    child_keys_df = child_df.select(
        key, *amount_columns, F.lit(False).alias("is_parent")
    )
    union_df = child_keys_df.unionByName(parent_keys_df, allowMissingColumns=True)
    return union_df.groupBy(key).agg(
        F.count_if(~F.col("is_parent")).alias("rows"),
        F.bool_or("is_parent").alias("has_parent"),
        *(sum_money(column).alias(column) for column in amount_columns),
    )


def _summarize_check(df: DataFrame, is_violation: Column, weight: Column) -> DataFrame:
    counts_df = df.agg(
        total(weight).alias("rows_checked"),
        total(F.when(is_violation, weight)).alias("violations"),
    )
    return counts_df.withColumn("passed", F.col("violations") == 0)
