"""Batch and streaming readers for the raw tables in a data directory.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files. A warehouse
that the raw tables were loaded into can also be used as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import map_concurrently
from tillwise.sources.schemas import CORE_TABLES, RAW_SCHEMAS, validate_schema
from tillwise.sources.tables import Table
from tillwise.storage import Folder


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    loaded = _find_loaded_table(spark, data_dir, table)
    return (
        loaded.read()
        if loaded
        else spark.read.schema(RAW_SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )
    )


def read_validated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table after validating its files against the declared schema.

    ``read_raw`` alone would read a missing column as nulls.
    """
    loaded = _find_loaded_table(spark, data_dir, table)
    stored_df = (
        loaded.read()
        if loaded
        else spark.read.parquet(f"{data_dir}/{table}.parquet", mergeSchema=True)
    )
    validate_schema(table, stored_df.schema)
    return read_raw(spark, data_dir, table)


def read_core_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read and validate customers, products, orders and items, and return them keyed by table name."""
    tables = map_concurrently(
        spark, lambda table: read_validated(spark, data_dir, table), CORE_TABLES
    )
    return dict(zip(CORE_TABLES, tables, strict=True))


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream."""
    if _find_loaded_table(spark, data_dir, table):
        raise ValueError(
            f"{data_dir} is a warehouse, in which no files land; stream {table} from its landing folder"
        )
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless the path is a glob pattern; the braces make it a glob.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of all tables in a data directory."""
    folder = Folder(spark, data_dir)
    names = [
        name
        for name in folder.names()
        if name.endswith(".parquet") or Table(folder / name).exists()
    ]
    return [name.removesuffix(".parquet") for name in names]


def _find_loaded_table(spark: SparkSession, data_dir: str, table: str) -> Table | None:
    loaded = Table(Folder(spark, data_dir) / table)
    return loaded if loaded.exists() else None
