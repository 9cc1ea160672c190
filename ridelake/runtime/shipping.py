"""Make the library importable by Python workers on nodes where it is not installed."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ridelake.runtime.scratch import new_scratch_location, unique_name

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to the executors, once per application.

    Does nothing when running from an archive, which ``--py-files`` has already distributed.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive = (
            new_scratch_location(spark, "library")
            / f"{unique_name(_PACKAGE_DIR.name)}.zip"
        )
        archive.write_bytes(_zip_modules())
        sc.addPyFile(archive.uri)
        _shipped_contexts.add(sc)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
