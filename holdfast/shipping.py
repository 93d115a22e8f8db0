"""Ship this package to the executors so that it does not need to be installed on them."""

import tempfile
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package() -> None:
    """Ship this package once per application. Call before defining a task that uses it."""
    sc = SparkSession.active().sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        path = Path(
            tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
            f"{_PACKAGE_DIR.name}.zip",
        )
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(str(path))
        _shipped_contexts.add(sc)
