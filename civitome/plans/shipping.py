"""Make this package importable in the executors' Python workers."""

import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package's sources once per application, as ``--py-files`` would.

    Spark serves the archive to every executor, including those added later. This is a no-op if the
    package runs from an archive, since it was already submitted that way.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive_path = (
            Path(SparkFiles.getRootDirectory())
            / "outgoing"
            / f"{_PACKAGE_DIR.name}-sources.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    zipfile.ZipInfo(path.relative_to(_PACKAGE_DIR.parent).as_posix()),
                    path.read_bytes(),
                )
        sc.addPyFile(str(archive_path))
        _shipped_contexts.add(sc)
