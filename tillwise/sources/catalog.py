"""Publish warehouse tables to Spark catalog databases for dashboards and other sessions."""

from pyspark.sql import SparkSession

from tillwise.storage import Folder

TABLE, VIEW, ABSENT = "table", "view", "absent"


class Catalog:
    """Registry of a warehouse's catalog databases, stored as one marker file per database in ``folder``."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._spark = folder.spark

    def register(self, database: str) -> None:
        """Create the database if it does not exist and register it with the warehouse."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if not self._folder.has(database):
            self._folder.create_text(database, "")

    def databases(self) -> list[str]:
        """List the registered databases that exist in this session's catalog."""
        names = [name for name in self._folder.names() if not name.startswith(".")]
        return [name for name in names if self._spark.catalog.databaseExists(name)]

    def objects(self, name: str) -> dict[str, str]:
        """Look up ``name`` in the registered databases and map each qualified name found to ``table`` or ``view``."""
        catalog = self._spark.catalog
        existing = [
            full_name
            for full_name in self._full_names(name)
            if catalog.tableExists(full_name)
        ]
        return {
            full_name: (
                VIEW if catalog.getTable(full_name).tableType == "VIEW" else TABLE
            )
            for full_name in existing
        }

    def point(self, name: str, location: str) -> None:
        """Create or replace a view over the Parquet files at ``location`` in each registered database.

        A view is used because other sessions keep reading a table's stale files until they refresh it.
        """
        if TABLE in self.objects(name).values():
            self.drop(name)
        for full_name in self._full_names(name):
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {full_name} AS SELECT * FROM parquet.`{location}`"
            )

    def drop(self, name: str) -> None:
        """Drop the named table or view from each registered database. Data files are kept, even for managed tables."""
        for full_name, object_type in self.objects(name).items():
            if self._spark.catalog.getTable(full_name).tableType == "MANAGED":
                _make_external(self._spark, full_name)
            self._spark.sql(f"DROP {object_type} IF EXISTS {full_name}")

    def _full_names(self, name: str) -> list[str]:
        return [f"`{database}`.`{name}`" for database in self.databases()]


def _make_external(spark: SparkSession, full_name: str) -> None:
    """Convert a managed table to external so that dropping it keeps its files. SQL has no statement for this."""
    session_state = spark._jsparkSession.sessionState()
    table = session_state.catalog().getTableRawMetadata(
        session_state.sqlParser().parseTableIdentifier(full_name)
    )
    fields = {
        table.productElementName(index): table.productElement(index)
        for index in range(table.productArity())
    }
    fields["tableType"] = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.CatalogTableType"
    ).EXTERNAL()
    session_state.catalog().alterTable(table.copy(*fields.values()))
