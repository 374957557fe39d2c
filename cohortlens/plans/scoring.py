"""Jobs that validate and score scoring requests, in batches and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.ml.scoring import RequestScorer
from cohortlens.operators.requests import distinct_requests, parse_requests
from cohortlens.plans import modeling
from cohortlens.plans.cohort import source
from cohortlens.plans.store import Store, StreamStore
from cohortlens.sources.tables import table_path
from cohortlens.streaming import requests as stream


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated request rows, one per request id, with defaults filled."""
    return parse_requests(distinct_requests(source(spark, data_dir, "score_requests")))


def _scorer(spark: SparkSession, data_dir: str) -> tuple[Store, RequestScorer]:
    store = modeling.ensure_stacker(spark, data_dir)
    feature_list = [r["feature"] for r in
                    store.read("boosted_features").orderBy("position").collect()]
    scorer = RequestScorer(store.model_path(modeling.BOOSTED), store.model_path(modeling.TEXT),
                           store.model_path(modeling.STACKER), feature_list)
    return store, scorer


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the stored models; answers keyed by request id."""
    store, scorer = _scorer(spark, data_dir)
    parsed = parse_score_requests(spark, data_dir)
    return store.write("request_scores", scorer.score(parsed.where("valid")))


def _stream_folder(store: Store, *parts: str) -> str:
    """Where a stream of requests keeps its progress and output."""
    return StreamStore(store.spark, store.data_dir, ("score_requests",), *parts).base


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as a stream (resumable); returns all answers written so far."""
    store, scorer = _scorer(spark, data_dir)
    folder = _stream_folder(store, "scores", store.model_path(modeling.STACKER))
    stream.run_stream(spark, table_path(data_dir, "score_requests"), f"{folder}/checkpoint",
                      stream.scoring_handler(scorer, f"{folder}/scores", f"{folder}/quarantine"))
    schema = scorer.score(parse_score_requests(spark, data_dir).limit(0)).schema
    return stream.read_output(spark, f"{folder}/scores", schema)


def validate_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests as a stream: good rows to the scoring input, bad to quarantine."""
    folder = _stream_folder(Store(spark, data_dir), "validation")
    valid, quarantine = f"{folder}/valid", f"{folder}/quarantine"
    stream.run_stream(spark, table_path(data_dir, "score_requests"), f"{folder}/checkpoint",
                      stream.validation_handler(valid, quarantine))
    schema = parse_score_requests(spark, data_dir).limit(0).schema
    return (stream.read_output(spark, valid, schema)
            .unionByName(stream.read_output(spark, quarantine, schema)))
