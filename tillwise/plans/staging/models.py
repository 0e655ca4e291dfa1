"""The three staging models and the ``Shop`` accessor that downstream jobs use to read them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import COMPLETED
from tillwise.sources.raw import read_raw
from tillwise.sources.schemas import get_raw_schema


@dataclass(frozen=True)
class StagingModel:
    """Staging rules for one raw table. Values are not cleaned and rows are not deduplicated.

    Attributes:
        name: the name of the view.
        source: the raw table.
        required: the two columns that must be non-null for a row to be staged.
        renamed: mapping from raw to staged column names.
        derived: SQL expressions for derived columns, using the staged column names.
    """

    name: str
    source: str
    required: tuple[str, str]
    renamed: Mapping[str, str]
    derived: tuple[str, ...] = ()

    @property
    def condition(self) -> str:
        """SQL predicate that checks that all required columns are non-null."""
        return " AND ".join(f"{column} IS NOT NULL" for column in self.required)

    def shape(self, df: DataFrame) -> DataFrame:
        """Rename raw columns and add derived columns without filtering rows. Unmapped columns pass through."""
        exprs = [
            f"{column} AS {self.renamed[column]}" if column in self.renamed else column
            for column in df.columns
        ]
        return df.selectExpr(*exprs).selectExpr("*", *self.derived)

    def stage(self, df: DataFrame) -> DataFrame:
        """Filter a raw batch or streaming DataFrame and project it to the staging schema."""
        return self.shape(df.where(self.condition))

    def definition(self, database: str) -> str:
        """Return the SQL query that defines this model over the raw table in ``database``."""
        columns = ", ".join(
            f"{name} AS {self.renamed.get(name, name)}"
            for name in get_raw_schema(self.source).names
        )
        filtered_query = (
            f"SELECT {columns} FROM `{database}`.{self.source} WHERE {self.condition}"
        )
        return f"SELECT {', '.join(['*', *self.derived])} FROM ({filtered_query})"


CUSTOMERS = StagingModel(
    name="stg_customers",
    source="raw_customers",
    required=("customer_id", "email"),
    renamed={"nome": "customer_name", "cidade": "city", "estado": "state"},
)
ORDERS = StagingModel(
    name="stg_orders",
    source="raw_orders",
    required=("order_id", "customer_id"),
    renamed={"total": "order_total", "created_at": "order_date"},
    derived=(
        "CAST(trunc(DATE(order_date), 'month') AS TIMESTAMP_NTZ) AS order_month",
        f"status <=> '{COMPLETED}' AS is_completed",
    ),
)
ORDER_ITEMS = StagingModel(
    name="stg_order_items",
    source="raw_order_items",
    required=("item_id", "order_id"),
    renamed={"quantidade": "quantity", "preco_unit": "unit_price"},
)
STAGING_MODELS = (CUSTOMERS, ORDERS, ORDER_ITEMS)


def filter_completed(orders: DataFrame) -> DataFrame:
    """Return delivered orders, filtering directly on ``status`` to allow Parquet predicate pushdown."""
    return orders.where(f"status = '{COMPLETED}'")


class Shop:
    """Lazy accessor for the staged tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without staging it."""
        return read_raw(self.spark, self.data_dir, table)

    def staged(self, model: StagingModel) -> DataFrame:
        """Read the model's source table and apply its staging rules."""
        return model.stage(self.raw(model.source))

    @cached_property
    def customers(self) -> DataFrame:
        """Customers with non-null ``customer_id`` and ``email``."""
        return self.staged(CUSTOMERS)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders of any status with non-null ``order_id`` and ``customer_id``."""
        return self.staged(ORDERS)

    @cached_property
    def dated_orders(self) -> DataFrame:
        """Staged orders with a non-null ``order_date``."""
        return self.orders.where("order_date IS NOT NULL")

    @cached_property
    def items(self) -> DataFrame:
        """Order lines with non-null ``item_id`` and ``order_id``."""
        return self.staged(ORDER_ITEMS)

    @cached_property
    def products(self) -> DataFrame:
        """The full product catalog with standardized column names."""
        column_mapping = {
            "nome": "product_name",
            "categoria": "category",
            "preco": "list_price",
        }
        return self.raw("raw_products").withColumnsRenamed(column_mapping)
