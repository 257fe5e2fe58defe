"""Distribute this library to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from twinledger.sources.folder import TemporaryFolder
from twinledger.sources.scratch import get_shared_folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it with ``addPyFile``, unless it already runs from a zip."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(zip_name))
