"""Streaming validation and scoring of scoring requests, exactly once.

The request table is read with the file stream source.  Redelivered copies
are removed by a stateful ``dropDuplicates(request_id)`` without a watermark,
so a copy arriving days late is still recognised and no late row is ever
dropped; the key state lives in the RocksDB state store under the query's
checkpoint.  Each micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` partition with a partition overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it.  Together
with the checkpointed offsets and state this writes every request id once,
across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.requests import parse_requests
from cohortlens.session import path_exists
from cohortlens.streaming.deliveries import table_stream


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Requests as a stream, de-duplicated by id."""
    return table_stream(spark, source, "score_requests", max_files_per_trigger).dropDuplicates(["request_id"])


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_stream(spark: SparkSession, source_dir: str, checkpoint: str,
               handle: Callable[[DataFrame, int], None], *, available_now: bool = True,
               max_files_per_trigger: int | None = None, query_name: str | None = None):
    """Start the de-duplicated request stream with ``handle`` per micro-batch.

    With ``available_now`` the query processes what has arrived and stops
    (returns after completion); otherwise it returns the running query.
    """
    stream = request_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def validation_handler(valid_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: parse; good rows to ``valid_path``, bad rows to ``quarantine_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(batch).persist()
        _write_partition(parsed.where("valid"), valid_path, batch_id)
        _write_partition(parsed.where(~F.col("valid")), quarantine_path, batch_id)
        parsed.unpersist()
    return handle


def scoring_handler(scorer, scores_path: str, quarantine_path: str
                    ) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: parse, score the good rows, quarantine the bad ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(batch).persist()
        _write_partition(scorer.score(parsed.where("valid")), scores_path, batch_id)
        _write_partition(parsed.where(~F.col("valid")), quarantine_path, batch_id)
        parsed.unpersist()
    return handle


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch partitions of an output table, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[f.name for f in schema.fields])
