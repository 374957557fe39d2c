"""Source tables that arrive in deliveries, and the event summary kept over them.

The running sums per patient live in the stream's state.  A delivery is read once,
changes the sums of the patients it mentions and is never opened again.  Nothing
expires, so an event counts however late it comes, even before its patient.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.features import patient_event_summary
from cohortlens.session import is_folder
from cohortlens.sources.tables import schema_of, table_path

# In the order that the event summary takes them.
EVENT_TABLES = ("encounters", "conditions", "medications", "observations")


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` as its files arrive.

    ``source`` is a folder that receives Parquet files, or a single file, in
    which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, source):
        source, file = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", file)
    return reader.parquet(source)


def follow_events(spark: SparkSession, data_dir: str, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  max_files_per_trigger: int | None = None) -> None:
    """Take in all new event files; ``handle`` gets every patient's summary after each delivery.

    A delivery that failed half way is handled again, with the same summary.
    """
    events = [table_stream(spark, table_path(data_dir, t), t, max_files_per_trigger) for t in EVENT_TABLES]
    patient_event_summary(*events).writeStream.outputMode("complete").foreachBatch(handle) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
