"""Makes this library importable in the tasks of a Spark application."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import cohortlens

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors, once per application.

    Tasks import it to keep automata and vocabularies between batches, which code
    that travels with each task couldn't.  Spark serves the file to executors.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(cohortlens.__file__).resolve().parent
    target = os.path.join(os.path.realpath(tempfile.mkdtemp()), "cohortlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(target)
    _shipped.add(context.applicationId)
