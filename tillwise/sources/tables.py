"""Parquet tables with atomic commits.

Every write goes to a new folder and, once complete, is committed by a small pointer file listing the table's
current folders. A job that fails midway therefore leaves the previous version visible, a job can read the
table it replaces, and no write overwrites or deletes a file. Each table supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.joins import lookup_join
from tillwise.session import create_small_dataframe
from tillwise.storage import Folder, remove_if_owned

POINTERS = "_pointers"
IS_REMOVAL = "_is_removal"
# Tiered compaction: this many appended folders are merged into one, then this many of those, and so on. Upserts,
# which are stored as deltas and merged on read, are compacted the same way, avoiding full table rewrites.
APPENDS_PER_MERGE = 32
UPSERTS_PER_MERGE = 16
# Keep pages small, because a point lookup in sorted data reads a whole Parquet page.
_SMALL_PAGES = {"parquet.page.row.count.limit": 256}


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one table version, stored in a pointer file.

    Attributes:
        schema: the table schema, as DDL.
        folders: the base data folders.
        appends: the number of appends committed.
        key: the merge key column for ``upserts``.
        upserts: the upsert delta folders, oldest first.
        upsert_count: the number of upserts committed.
        partition_by: the partition column.
        partitions: a mapping from each partition value to the folder that holds its current rows.
        batch: the ID of the last committed micro-batch.
    """

    schema: str = ""
    folders: list[str] = field(default_factory=list)
    appends: int = 0
    key: str | None = None
    upserts: list[str] = field(default_factory=list)
    upsert_count: int = 0
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    batch: int | None = None


class VersionedArtifact:
    """A warehouse artifact whose versions are committed through numbered pointer files."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the artifact has been written and not dropped since."""
        return self._current() is not None

    def drop(self) -> None:
        """Drop the artifact from the warehouse. As with an external table, its files are kept."""
        if self.exists():
            self._switch_to(None)

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference. They can be deleted once no job is running."""
        manifest = self._current() or TableManifest()
        referenced = {
            POINTERS,
            *manifest.folders,
            *manifest.upserts,
            *manifest.partitions.values(),
        }
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in referenced
        ]

    def purge(self) -> list[str]:
        """Delete the unused folders that this application wrote, and return the remaining unused paths."""
        return [
            path
            for path in self.unused_folders()
            if not remove_if_owned(path.rpartition("/")[2])
        ]

    def _pointer_count(self) -> int:
        """Count pointer files by binary search, because a long-running stream creates too many to list."""
        pointers = self.folder / POINTERS
        low, high = 0, 1
        while pointers.has(f"{high}.json"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if pointers.has(f"{mid}.json") else (low, mid)
        return low

    def _current(self) -> TableManifest | None:
        version = self._pointer_count()
        fields = (
            json.loads((self.folder / POINTERS).read_text(f"{version}.json"))
            if version
            else None
        )
        return TableManifest(**fields) if fields else None

    def _required(self) -> TableManifest:
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"Nothing is stored at {self.folder.path}")
        return manifest

    def _switch_to(self, manifest: TableManifest | None) -> None:
        text = json.dumps(asdict(manifest) if manifest else None)
        (self.folder / POINTERS).create_text(f"{self._pointer_count() + 1}.json", text)


class Table(VersionedArtifact):
    """A warehouse table. ``on_change`` is called after each committed write or drop."""

    def __init__(self, folder: Folder, on_change: Callable[[], None] = lambda: None):
        super().__init__(folder)
        self._on_change = on_change

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._required())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_small_dataframe(self.folder.spark, [], schema)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        manifest = TableManifest(_schema_to_ddl(rows), [self._write(rows)])
        self._switch_to(manifest)
        return self._rows(manifest)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving its partitioning and last committed batch ID."""
        manifest = self._required()
        if manifest.partition_by:
            self.replace_partitions(
                rows, manifest.partition_by, cleared=manifest.partitions
            )
        else:
            self._switch_to(
                TableManifest(
                    manifest.schema, [self._write(rows)], batch=manifest.batch
                )
            )

    def create_if_absent(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Create the table from ``build_initial_df()`` unless it already exists."""
        if not self.exists():
            self.replace(build_initial_df())

    def append(
        self, rows: DataFrame, batch: int | None = None, sorted_by: str | None = None
    ) -> None:
        """Append rows, creating the table if needed. The write is idempotent for a given streaming ``batch``."""
        if batch is not None and not self.lacks_batch(batch):
            return
        manifest = self._current() or TableManifest(_schema_to_ddl(rows))

        def write(df: DataFrame) -> str:
            return (
                self._write(df.sortWithinPartitions(sorted_by), **_SMALL_PAGES)
                if sorted_by
                else self._write(df)
            )

        folders = [*manifest.folders, write(rows)]
        append_count = manifest.appends + 1
        folders = _compact_folders(
            folders,
            append_count,
            APPENDS_PER_MERGE,
            lambda names: write(self._scan(manifest.schema, names)),
        )
        self._switch_to(
            replace(manifest, folders=folders, appends=append_count, batch=batch)
        )

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        cleared: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows whose key appears in ``rows`` or ``cleared``.

        Only the changed rows are written. Keys must be non-null and should have few rows each. A row with a true
        ``IS_REMOVAL`` column is a tombstone for its key. The write is idempotent for a given streaming ``batch``.
        """
        if batch is not None and not self.lacks_batch(batch):
            return
        changes = (
            rows
            if IS_REMOVAL in rows.columns
            else rows.withColumn(IS_REMOVAL, F.lit(False))
        )
        manifest = self._current()
        if manifest is None:
            self.append(changes.where(f"NOT {IS_REMOVAL}").drop(IS_REMOVAL), batch)
            return
        if cleared is not None:
            tombstones = cleared.select(key, F.lit(True).alias(IS_REMOVAL))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        manifest = replace(
            manifest, key=key, upsert_count=manifest.upsert_count + 1, batch=batch
        )

        def merge_deltas(names: list[str]) -> str:
            return self._write(self._latest(manifest, names))

        upserts = _compact_folders(
            [*manifest.upserts, self._write(changes)],
            manifest.upsert_count,
            UPSERTS_PER_MERGE,
            merge_deltas,
        )
        self._switch_to(replace(manifest, upserts=upserts))

    def replace_partitions(
        self, rows: DataFrame, column: str, cleared: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``cleared``.

        All remaining partitions are left untouched. Partition values are formatted as in folder names.
        """
        manifest = self._current() or TableManifest(
            _schema_to_ddl(rows), partition_by=column
        )
        folder = self._write(rows, column)
        written = [
            name.split("=", 1)[1]
            for name in (self.folder / folder).names()
            if name.startswith(f"{column}=")
        ]
        retained = {
            value: manifest.partitions[value]
            for value in manifest.partitions.keys() - set(cleared)
        }
        self._switch_to(
            replace(manifest, partitions=retained | dict.fromkeys(written, folder))
        )

    def location(self) -> str | None:
        """Return the table's path if it is a single folder of plain Parquet files, otherwise None."""
        manifest = self._current() or TableManifest()
        is_single_folder = len(manifest.folders) == 1 and not manifest.upserts
        return (self.folder / manifest.folders[0]).path if is_single_folder else None

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted((self._current() or TableManifest()).partitions)

    def lacks_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is uncommitted. False when Spark replays a committed one after a restart."""
        committed = (self._current() or TableManifest()).batch
        expected = 0 if committed is None else committed + 1
        if batch not in (committed, expected):
            raise RuntimeError(
                f"{self.folder.path} awaits batch {expected}, but its stream is at batch {batch}"
            )
        return batch == expected

    def _switch_to(self, manifest: TableManifest | None) -> None:
        super()._switch_to(manifest)
        self._on_change()

    def _write(
        self, rows: DataFrame, partition_by: str | None = None, **options: int
    ) -> str:
        name = self.folder.new_name()
        # Rebalance to avoid small files: otherwise every task would write a file to every partition.
        output_df = rows.hint("rebalance", partition_by) if partition_by else rows
        output_df.write.options(**options).parquet(
            (self.folder / name).path, partitionBy=partition_by
        )
        return name

    def _rows(self, manifest: TableManifest) -> DataFrame:
        if manifest.partition_by:
            return self._partitioned_rows(manifest)
        base_df = self._scan(manifest.schema, manifest.folders)
        return self._with_upserts(base_df, manifest) if manifest.upserts else base_df

    def _partitioned_rows(self, manifest: TableManifest) -> DataFrame:
        paths_by_folder = defaultdict(list)
        for value, name in manifest.partitions.items():
            paths_by_folder[name].append(f"{name}/{manifest.partition_by}={value}")
        scans = (
            self._scan(manifest.schema, paths, base=name)
            for name, paths in paths_by_folder.items()
        )
        return reduce(
            DataFrame.unionByName,
            scans,
            create_small_dataframe(self.folder.spark, [], manifest.schema),
        )

    def _with_upserts(self, rows: DataFrame, manifest: TableManifest) -> DataFrame:
        changed_keys = self._scan(manifest.schema, manifest.upserts).select(
            manifest.key
        )
        changes = (
            self._latest(manifest, manifest.upserts)
            .where(f"NOT {IS_REMOVAL}")
            .select(*rows.columns)
        )
        return changes.unionByName(
            lookup_join(rows, changed_keys, manifest.key, "left_anti")
        )

    def _latest(self, manifest: TableManifest, names: list[str]) -> DataFrame:
        """Return each key's rows from the latest of the given delta folders that contains the key."""
        schema = f"{manifest.schema}, {IS_REMOVAL} boolean"
        deltas = [
            self._scan(schema, [name]).withColumn("_turn", F.lit(index))
            for index, name in enumerate(names)
        ]
        changes = reduce(DataFrame.unionByName, deltas)
        if len(deltas) > 1:
            latest_index = F.max("_turn").over(Window.partitionBy(manifest.key))
            changes = changes.withColumn("_last", latest_index).where(
                F.col("_turn") == F.col("_last")
            )
        return changes.drop("_turn", "_last")

    def _scan(
        self, schema: str, names: list[str], base: str | None = None
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        if base:
            reader = reader.option("basePath", (self.folder / base).path)
        return reader.parquet(*((self.folder / name).path for name in names))


def _compact_folders(
    names: list[str], write_count: int, fan_in: int, merge: Callable[[list[str]], str]
) -> list[str]:
    """Run one merge per trailing zero of ``write_count`` in base ``fan_in``, and return the resulting folders."""
    while write_count % fan_in == 0:
        names = [*names[:-fan_in], merge(names[-fan_in:])]
        write_count = write_count // fan_in
    return names


def _schema_to_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
