"""Distribute the library to Python workers, for the few jobs that run Python code on executors."""

from functools import cache
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillwise.storage import create_scratch_folder

ARCHIVE_NAME = "tillwise-tasks.zip"

_SHIPPING_LOCK = Lock()


def ship_library() -> None:
    """Ship the library's source to the executors once per application, so it does not have to be installed there."""
    with _SHIPPING_LOCK:
        _ship_archive(SparkSession.active().sparkContext)


@cache
def _ship_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    buffer = BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive already submitted with the application.
    with ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = create_scratch_folder(SparkSession.active())
    folder.create_bytes(ARCHIVE_NAME, buffer.getvalue())
    context.addPyFile((folder / ARCHIVE_NAME).path)
