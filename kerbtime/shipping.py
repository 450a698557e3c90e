"""Distribute the library to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kerbtime.sources.filesystem import Folder
from kerbtime.sources.scratch import new_scratch_path

_ARCHIVE_NAME = "kerbtime-sources.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's source files to the executors, once per application.

    Skipped if the library was imported from an archive, as `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.publish_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")
