"""Makes the library importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallygrid.session import new_temporary_path
from tallygrid.sources.files import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to current and future executors via the shared folder, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_temporary_path(spark, "code"))
        sc.addPyFile(
            folder.write_bytes(f"{_PACKAGE_DIR.name}-source.zip", buffer.getvalue())
        )
        _shipped_app_ids.add(sc.applicationId)
