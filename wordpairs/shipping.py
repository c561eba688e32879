"""Makes this library importable in the executors' Python workers."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wordpairs.sources.filesystem import TemporaryFolder, write_bytes
from wordpairs.sources.scratch import shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def _upload_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{TemporaryFolder(spark, shared_folder(spark)).path}/{package_dir.name}-modules.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to current and future executors, once per application. Thread-safe."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive already distributed via `--py-files`.
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            _upload_package(spark, package_dir)
        _shipped_contexts.add(spark.sparkContext)
