"""Stored stage outputs: Parquet tables and MLlib models under one folder.

An output lies under ``<store root>/<state of its sources>/<name>``.  The state
covers the size and modification time of exactly the tables that the output is
made from, so new scoring requests leave models alone and a changed source is
noticed by the next job, also within one application.

Every write goes to a version folder of its own and counts once Spark's
``_SUCCESS`` marker is there.  Readers take the newest finished version; earlier
results stay readable, a job that stops half way leaves nothing that counts, and
two jobs at once can't damage each other's output.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import file_system, is_folder, store_root
from cohortlens.sources.tables import SOURCE_TABLES, table_path

# Raise this when outputs change for the same sources.
FORMAT = 2

NOTE_TABLES = ("clinical_notes",)
FEATURE_TABLES = ("patients", "encounters", "conditions", "medications", "observations")

# Tables behind each output, by the beginning of its name; all others are made
# from the feature and the note tables.
SOURCES = {
    "clinical_notes_clean": NOTE_TABLES,
    "note_terms": NOTE_TABLES,
    "validation_clinical_notes": NOTE_TABLES,
    "text_": ("patients", *NOTE_TABLES),
    "models/text": ("patients", *NOTE_TABLES),
    "patient_features": FEATURE_TABLES,
    "patient_feature_export": FEATURE_TABLES,
    "validation_patient_features": FEATURE_TABLES,
    "landmark_cohort": FEATURE_TABLES,
    "mortality_hazard": FEATURE_TABLES,
    "category_codes": FEATURE_TABLES,
    "model_": FEATURE_TABLES,
    "boosted_": FEATURE_TABLES,
    "models/boosted": FEATURE_TABLES,
    "models/logistic": FEATURE_TABLES,
    "models/forest": FEATURE_TABLES,
    "mean_abs_attribution": FEATURE_TABLES,
    "fairness_": FEATURE_TABLES,
    "orphans/": SOURCE_TABLES,
}


def table_state(spark: SparkSession, path: str) -> list:
    """Size, number of files and modification time of a stored table, in two calls."""
    folder, fs = file_system(spark, path)
    if not fs.exists(folder):
        return [path]
    size = fs.getContentSummary(folder)
    return [path, size.getLength(), size.getFileCount(), fs.getFileStatus(folder).getModificationTime()]


def digest(*parts) -> str:
    """A short name for any JSON values."""
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]


class Store:
    """Named tables and models made from the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.base = (root or store_root(spark)).rstrip("/")
        self._states: dict[tuple[str, ...], str] = {}

    def path(self, name: str) -> str:
        """The folder of all versions of an output."""
        tables = next((t for start, t in SOURCES.items() if name.startswith(start)), (*FEATURE_TABLES, *NOTE_TABLES))
        if tables not in self._states:
            states = [table_state(self.spark, table_path(self.data_dir, t)) for t in tables]
            self._states[tables] = digest(FORMAT, states)
        return f"{self.base}/{self._states[tables]}/{name}"

    def new_version(self, name: str) -> str:
        """A folder that no other write uses; later ones sort behind it."""
        return f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def newest(self, name: str) -> str | None:
        """The newest finished version of an output."""
        folder, fs = file_system(self.spark, self.path(name))
        if not fs.exists(folder):
            return None
        versions = sorted((s.getPath().toString() for s in fs.listStatus(folder)
                           if s.getPath().getName().startswith("v")), reverse=True)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return next((v for v in versions if fs.exists(path(f"{v}/_SUCCESS"))), None)

    def has_table(self, name: str) -> bool:
        return self.newest(name) is not None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the newest version of table ``name`` and return the stored table."""
        path = self.new_version(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.newest(name) or self.path(name))

    def table(self, name: str, build) -> DataFrame:
        """The stored table ``name``, building and writing it first if needed."""
        found = self.newest(name)
        return self.spark.read.parquet(found) if found else self.write(name, build())

    def save_model(self, name: str, model, info: dict | None = None) -> None:
        """Save a model with facts about it; it counts once the facts are written."""
        path = self.new_version(name)
        model.write().save(path)
        rows = [(k, None if v is None else str(v)) for k, v in sorted({**(info or {}), "path": path}.items())]
        self.write(f"{name}.info", self.spark.createDataFrame(rows, "key string, value string"))

    def model_path(self, name: str) -> str:
        """Where the newest finished version of a model lies."""
        return self.read(f"{name}.info").where("key = 'path'").first()["value"]

    def model_info(self, name: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.read(f"{name}.info").collect()}

    def has_model(self, name: str) -> bool:
        return self.has_table(f"{name}.info")


class StreamStore(Store):
    """Outputs of a stream, which keeps adding to them while its sources grow.

    They belong to the data folder and ``parts``, so new files and changes elsewhere
    leave them alone.  A table that is a single file can't receive more rows; another
    version of it is another stream.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: tuple[str, ...], *parts: str):
        super().__init__(spark, data_dir)
        sources = []
        for path in (table_path(data_dir, t) for t in tables):
            sources += [path] if is_folder(spark, path) else table_state(spark, path)
        self.base = f"{self.base}/streams/{digest(sources, *parts)}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"
