"""The warehouse: one folder of tables, models and stream checkpoints, plus its views and catalog entries."""

from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import map_concurrently
from tillwise.sources.catalog import ABSENT, TABLE, VIEW, Catalog
from tillwise.sources.tables import POINTERS, TableManifest, VersionedArtifact, Table
from tillwise.storage import Folder, create_scratch_folder

_CATALOGS_FOLDER = "_catalogs"
_MODELS_FOLDER = "_models"
_STREAMS_FOLDER = "_streams"
_CUTOFF_FILE = "cutoff.txt"


class SavedModel(VersionedArtifact):
    """A fitted MLlib pipeline. Scoring jobs see the previous version until a new one is fully saved."""

    def save(self, model: PipelineModel, cutoff: datetime | None = None) -> None:
        """Save ``model`` as the current version, along with the ``cutoff`` of its training snapshot."""
        name = uuid4().hex
        model.write().session(self.folder.spark).save((self.folder / name).path)
        if cutoff:
            (self.folder / name).create_text(_CUTOFF_FILE, cutoff.isoformat())
        self._switch_to(TableManifest(folders=[name]))

    def cutoff(self) -> datetime | None:
        """Return the training cutoff, or None if there is no model or it was saved without one."""
        folder = self.folder / self._required().folders[0] if self.exists() else None
        return (
            datetime.fromisoformat(folder.read_text(_CUTOFF_FILE))
            if folder and folder.has(_CUTOFF_FILE)
            else None
        )

    def load(self) -> PipelineModel:
        """Load the latest saved model."""
        (name,) = self._required().folders
        return (
            PipelineModel.read()
            .session(self.folder.spark)
            .load((self.folder / name).path)
        )


class Warehouse:
    """The output location for jobs. Without a ``path``, it uses a scratch folder scoped to this application."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path) if path else create_scratch_folder(spark)
        self.catalog = Catalog(self.folder / _CATALOGS_FOLDER)

    @property
    def path(self) -> str:
        """The warehouse's root path."""
        return self.folder.path

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.folder / name, on_change=lambda: self.update_catalog(name))

    def update_catalog(self, name: str) -> None:
        """Sync a table's location to the registered databases. A table with no single location is unregistered."""
        if not self.catalog.databases():
            return
        if location := self.table(name).location():
            self.catalog.point(name, location)
        else:
            self.catalog.drop(name)

    def model(self, name: str) -> SavedModel:
        """Return a handle to the named model, which may not exist yet."""
        return SavedModel(self.folder / _MODELS_FOLDER / name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return (self.folder / _STREAMS_FOLDER / name).path

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their new snapshots, keyed by name."""
        snapshots = map_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, snapshots, strict=True))

    def table_names(self) -> list[str]:
        """Return the names of the existing tables."""
        return [name for name in self.folder.names() if self.table(name).exists()]

    def kind(self, name: str) -> str:
        """Classify a name as ``table``, ``view`` or ``absent`` in the warehouse, session and registered databases."""
        if self.table(name).exists():
            return TABLE
        return (
            VIEW
            if self._is_session_view(name)
            else next(iter(self.catalog.objects(name).values()), ABSENT)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        if not self.table(name).exists():
            for full_name in (
                [name] if self._is_session_view(name) else self.catalog.objects(name)
            ):
                return self.spark.table(full_name)
        return self.table(name).read()

    def drop(self, name: str) -> None:
        """Drop the named table or view from the session, the registered databases and the warehouse."""
        self.spark.catalog.dropTempView(name)
        self.catalog.drop(name)
        self.table(name).drop()

    def expose_tables(self) -> None:
        """Register each table's current snapshot as a temp view of the same name, for use in ``spark.sql``."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the folders left by overwrites, drops and incomplete writes, for external cleanup."""
        tables = [
            self.table(name)
            for name in self.folder.names()
            if (self.folder / name).has(POINTERS)
        ]
        models = [self.model(name) for name in (self.folder / _MODELS_FOLDER).names()]
        return [
            path
            for artifact in [*tables, *models]
            for path in artifact.unused_folders()
        ]

    def _is_session_view(self, name: str) -> bool:
        return (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).isTemporary
        )
