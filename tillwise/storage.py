"""File system helpers for any storage Spark supports, and intermediate results that survive executor loss."""

from collections import OrderedDict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import get_shared_folder

# Folders created by this application, by name. A long-running stream evicts the oldest entries; their files remain.
MAX_OWNED_FOLDERS = 100_000
_OWNED_FOLDERS: OrderedDict[str, "Folder"] = OrderedDict()
_SCRATCH_NAMES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        file_system, path = _resolve_hadoop_path(self)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains the named file or subfolder."""
        file_system, path = _resolve_hadoop_path(self / name)
        return file_system.exists(path)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        file_system, path = _resolve_hadoop_path(self / name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file with the same guarantees as ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid4().hex}.draft"
        file_system, path = _resolve_hadoop_path(self / temp_name)
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename the fully written ``temp_name`` to ``name`` in this folder, never overwriting an existing target."""
        (file_system, source), (_, target) = _resolve_hadoop_path(
            self / temp_name
        ), _resolve_hadoop_path(self / name)
        if file_system.exists(target) or not file_system.rename(source, target):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def new_name(self) -> str:
        """Generate a unique subfolder name and register it as owned by this application."""
        name = uuid4().hex
        _OWNED_FOLDERS[name] = self / name
        if len(_OWNED_FOLDERS) > MAX_OWNED_FOLDERS:
            _OWNED_FOLDERS.popitem(last=False)
        return name


def remove_if_owned(name: str) -> bool:
    """Delete a subfolder only if this application registered it via ``new_name``. Return whether it was deleted."""
    if name not in _OWNED_FOLDERS:
        return False
    file_system, path = _resolve_hadoop_path(_OWNED_FOLDERS.pop(name))
    return file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which goes away when the application ends."""
    root = _get_scratch_root(spark, get_shared_folder(spark))
    return root / root.new_name()


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the result survives executor loss.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives Spark accurate
    size statistics for join planning.
    """
    path = create_scratch_folder(rows.sparkSession).path
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_NAMES[materialized_df] = path.rpartition("/")[2]
    return materialized_df


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then delete any scratch table backing ``previous_df``, which must not be read again."""
    materialized_df = materialized(rows)
    remove_if_owned(_SCRATCH_NAMES.pop(previous_df, ""))
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache ``rows`` for a block and yield it with its count. Leaves no files, so it suits long-running streams."""
    count = rows.persist().count()
    try:
        yield rows, count
    finally:
        rows.unpersist()


@cache
def _get_scratch_root(spark: SparkSession, parent: str) -> Folder:
    root = Folder(spark, parent) / f"tillwise-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(root)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return root


def _resolve_hadoop_path(folder: Folder) -> tuple:
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
