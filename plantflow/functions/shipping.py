"""Making this package importable by Python workers on every executor.

Operators that run Python code inside tasks (``mapInPandas``) call
``ship_package`` first; it adds a zip of the package to the SparkContext
once per application, the standard ``addPyFile`` route.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix="plantflow-pyfiles-")
    archive = os.path.join(folder, "plantflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, path.relative_to(package.parent).as_posix())
        for path in sorted(package.rglob("*.sql")):
            zf.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(archive)
    _shipped.add(app)
