"""Distribution of this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tallygate.runtime.scratch import allocate_scratch_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-modules.zip"
_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
        folder = allocate_scratch_folder(spark, "modules")
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile((folder / _ARCHIVE_NAME).uri)
        _shipped_applications.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
