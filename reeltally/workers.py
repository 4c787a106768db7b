"""Distribute the library to executors so their Python workers can import it."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reeltally.session import get_scratch_root
from reeltally.sources.folders import StorageDirectory

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, unless it was submitted as an archive."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = StorageDirectory(spark, get_scratch_root(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_file(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.absolute_path()}/{zip_name}")
    _shipped_contexts.add(context)
